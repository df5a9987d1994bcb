"""Column expressions that turn raw text into typed warehouse values.

Every function here returns a built-in Spark ``Column`` expression, so a whole
mapping stays inside one generated projection and no row ever leaves the JVM.
All of them are ANSI-safe: bad text becomes NULL through ``try_*`` functions
instead of failing the job, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: day and month of one or two digits, two- or four-digit year.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z"
# Clock time written as a number of at most six digits (HHMMSS, leading zeros lost).
CLOCK_DIGITS = r"^[0-9]{1,6}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole-dollar text once currency symbols are gone: optional sign, digits, optional fraction.
WHOLE_NUMBER = r"^[+-]?[0-9]+([.][0-9]*)?\z"
WHOLE_PART = r"^([+-]?[0-9]+)"

# Two-digit years up to and including this value belong to the 2000s, the rest to the 1900s.
DEFAULT_CENTURY_PIVOT = 25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """``d/M/yy`` or ``d/M/yyyy`` text to a date.

    The text is trimmed and must match the whole shape. A two-digit year up to
    ``pivot`` means 20yy and a later one 19yy; a four-digit year is taken as is.
    Impossible calendar dates, other shapes, empty text and NULL give NULL.

    Each step below uses the one before it only once: Spark repeats an expression wherever it is used,
    and the JVM does not compile generated methods that have grown too long.
    """
    t = F.trim(_col(c))
    early = "|".join(f"{yy:02}" for yy in range(pivot + 1)) or "(?!)"
    iso = F.regexp_replace(t, rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({early})\z", "20$3-$2-$1")
    iso = F.regexp_replace(iso, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", "19$3-$2-$1")
    iso = F.regexp_replace(iso, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(t.rlike(DAY_FIRST_DATE), iso.try_cast("date"))


def parse_clock_time(c: Column | str) -> Column:
    """``HHMMSS`` digits (leading zeros possibly lost) to ``HH:MM:SS`` text.

    Trimmed text of one to six digits is left-padded to six; it becomes a clock
    time when the hour is below 24 and minutes and seconds below 60. Anything
    else, including longer digit strings, gives NULL.
    """
    t = F.trim(_col(c))
    padded = F.lpad(t, 6, "0")
    return F.when(t.rlike(CLOCK_DIGITS) & padded.rlike(CLOCK_TIME), F.regexp_replace(padded, CLOCK_TIME, "$1:$2:$3"))


def parse_decimal_text(c: Column | str) -> Column:
    """Money text to a double at full precision.

    Trimmed text that is a decimal number gives that double; ``nan`` in any
    case gives NaN; anything else (thousands separators included) gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).when(
        t.rlike(DECIMAL_NUMBER), t.try_cast("double")
    )


def parse_whole_dollars(c: Column | str, symbols: str = "$,") -> Column:
    """Currency text such as ``$-1,200.50`` to its integer part as a 32-bit int.

    Every character of ``symbols`` is removed and the rest trimmed. An optional
    sign, digits and an optional fraction give the integer part, truncated
    toward zero; a value beyond 32 bits or any other text gives NULL.
    """
    t = F.trim(F.translate(_col(c), symbols, ""))
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, WHOLE_PART, 1).try_cast("int"))


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact, case-sensitive recoding; unmatched values and NULL give ``default``."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when if out is None else out.when)(c == source, F.lit(target))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def floor_bucket(c: Column | str, width: int) -> Column:
    """``floor(c / width)`` as an int, rounding negative values down (``-1`` gives ``-1``)."""
    return F.floor(_col(c) / F.lit(width)).cast("int")


def clean_text(c: Column | str) -> Column:
    """Trim white space at both ends and lowercase."""
    return F.lower(F.trim(_col(c)))


def format_slash_date(c: Column | str) -> Column:
    """Render a date as ``yyyy/MM/dd`` text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy/MM/dd")


def moment_of(date_col: Column, clock_col: Column) -> Column:
    """UTC instant of a parsed date plus a parsed ``HH:MM:SS`` clock; midnight when the clock is NULL.

    The text of the instant names UTC, so the result does not depend on the session time zone.
    """
    return F.concat(date_col.cast("string"), F.lit("T"), F.coalesce(clock_col, F.lit("00:00:00")), F.lit("Z")).try_cast("timestamp")
