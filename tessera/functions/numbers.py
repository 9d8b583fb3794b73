"""Strict number parsing as Column expressions.

Spark's casts are lenient (they trim spaces and accept some non-ASCII digits),
so every cast here sits behind an ASCII-only pattern guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint(text: Column | str) -> Column:
    """``text`` as BIGINT when it is a sign plus ASCII digits within range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def parse_int32(text: Column | str) -> Column:
    """``text`` as a 32-bit INT when it is a sign plus ASCII digits within range, else NULL.

    ``+7`` and ``007`` give 7; `` 7``, ``7.0`` and ``2147483648`` give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))

