"""Key-value cell encoding and report-line formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every client cell lives in this column family and qualifier.
CELL_FAMILY = "data"
CELL_QUALIFIER = "cliente"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_key_hex(value: Column | str) -> Column:
    """A 32-bit int as 4-byte big-endian two's complement, in 8 upper-case hex digits.

    7 gives ``00000007`` and -2 gives ``FFFFFFFE``, so negative keys sort last,
    as they do in a byte-ordered store. The mask keeps the value to 32 bits;
    without it ``hex`` would print the 64-bit form of a negative number.
    """
    masked = _col(value).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.lpad(F.upper(F.hex(masked)), 8, "0")


def int32_key_bytes(value: Column | str) -> Column:
    """The 4-byte row key of ``int32_key_hex`` as BINARY."""
    return F.unhex(int32_key_hex(value))


def record_json(*columns: str) -> Column:
    """The record as a JSON object of the named columns, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def record_bytes(*columns: str) -> Column:
    """The whole record as UTF-8 bytes of its JSON form: the stored cell value."""
    return F.encode(record_json(*columns), "UTF-8")


def tuple_line(key: Column | str, count: Column | str) -> Column:
    """``(key,count)``, the text form of a key-count pair; NULL prints as ``null``."""
    return F.format_string("(%s,%d)", _col(key), _col(count))


def row_line(key: Column | str, count: Column | str) -> Column:
    """``[key,count]``, the text form of a two-column row; NULL prints as ``null``."""
    return F.format_string("[%s,%d]", _col(key), _col(count))
