"""Column-level building blocks: parsing, number guards, cell encoding, line formats."""

from tessera.functions.encoding import (
    CELL_FAMILY,
    CELL_QUALIFIER,
    int32_key_bytes,
    int32_key_hex,
    record_bytes,
    record_json,
    row_line,
    tuple_line,
)
from tessera.functions.numbers import parse_bigint, parse_int32
from tessera.functions.text import before_first, field, split_all, split_strict, strip_cr

__all__ = [
    "CELL_FAMILY",
    "CELL_QUALIFIER",
    "before_first",
    "field",
    "int32_key_bytes",
    "int32_key_hex",
    "parse_bigint",
    "parse_int32",
    "record_bytes",
    "record_json",
    "row_line",
    "split_all",
    "split_strict",
    "strip_cr",
    "tuple_line",
]
