"""Column expressions for strict delimited-text parsing.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
parsing stays inside whole-stage code generation and never leaves the JVM.

The rules follow plain delimited files written by hand or by old exporters:

* a line ends at ``\\n``; one trailing carriage return is not part of the line;
* fields are split on every occurrence of a literal delimiter, with no quoting,
  escaping or trimming;
* trailing empty fields are dropped before fields are counted, so ``7|20|M||``
  has three fields, while an empty field in the middle is kept as ``''``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (``\\r\\n`` endings)."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def before_first(line: Column | str, delimiter: str) -> Column:
    """Text before the first ``delimiter``; the whole line when there is none."""
    return F.substring_index(_col(line), delimiter, 1)


def split_all(line: Column | str, delimiter: str) -> Column:
    """Split on every literal ``delimiter`` and keep every field, empty ones included."""
    return F.split(_col(line), re.escape(delimiter), -1)


def split_strict(line: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty fields.

    A blank line gives ``['']`` and a line of delimiters only gives ``['']``
    too, so both count as one (empty) field.
    """
    escaped = re.escape(delimiter)
    if len(delimiter) == 1:
        trimmed = F.rtrim(_col(line), F.lit(delimiter))
    else:
        trimmed = F.regexp_replace(_col(line), f"(?:{escaped})+\\z", "")
    return F.split(trimmed, escaped, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, or NULL when it is missing."""
    return F.get(fields, index)

