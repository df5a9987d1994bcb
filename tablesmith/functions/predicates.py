"""Row predicates used by profiling, quarantine and the row-listing jobs.

Each returns a boolean ``Column`` (NULL counts as false in ``where`` and
``count_if``). The test is chosen from the column's type, so no predicate ever
calls ``isnan`` on text or a boolean, which ANSI mode rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.parse import DECIMAL_NUMBER

# Day 1-31, '/', month 1-12, '/', two-digit year, between word boundaries, no calendar check.
DAY_FIRST_SHAPE = r"\b(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/[0-9]{2}\b"
# Four-digit year, '-', month 1-12, '-', day 1-31, between word boundaries, no calendar check.
ISO_DATE_SHAPE = r"\b[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\b"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """NULL, plus NaN for floating columns and text that trims to ``nan`` in any case.

    Empty text, ``unknown`` and ``n/a`` are present values.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.lower(F.trim(c)) == "nan")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def has_day_first_shape(c: Column | str) -> Column:
    """Text contains a ``d/M/yy`` shape (leading zeros optional, no calendar check)."""
    return _col(c).cast("string").rlike(DAY_FIRST_SHAPE)


def has_iso_shape(c: Column | str) -> Column:
    """Text contains a ``yyyy-M-d`` shape (leading zeros optional, no calendar check)."""
    return _col(c).cast("string").rlike(ISO_DATE_SHAPE)


def is_negative(c: Column | str, dtype: T.DataType, symbols: str = "$,") -> Column:
    """Numbers below zero; text below zero once ``symbols`` are removed and it is trimmed.

    Unparseable text, ``-0`` and NULL are not negative.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        t = F.trim(F.translate(c, symbols, ""))
        return t.rlike(DECIMAL_NUMBER) & (t.try_cast("double") < 0)
    if isinstance(dtype, NUMERIC_TYPES):
        return c < 0
    raise ValueError(f"negative check needs a numeric or text column, not {dtype.simpleString()}")
