"""Row-level validation of the feed: every reason a line cannot load cleanly.

The same rules drive the batch quarantine job and the streaming quarantine, so
a line is set aside for the same reasons whichever way it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions import (
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
)
from tablesmith.operators.mapping import col
from tablesmith.plans.loads import reasons_column

QUARANTINE_COLUMNS = ["TransactionID", "CustomerID", "landed_at", "reasons"]


def blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def not_a_number_text(c: Column) -> Column:
    return F.lower(F.trim(c)) == "nan"


def feed_row_reasons(feed: DataFrame) -> Column:
    """Sorted reasons a feed line cannot load cleanly; empty when it can."""
    amount = parse_decimal_text(col("TransactionAmountINR"))

    def present(c: str) -> Column:
        return col(c).isNotNull() & ~not_a_number_text(col(c))

    return reasons_column([
        ("no_transaction_id", blank(col("TransactionID"))),
        ("no_customer_id", blank(col("CustomerID"))),
        ("bad_transaction_date", parse_day_first_date(col("TransactionDate")).isNull()),
        ("bad_transaction_time", parse_clock_time(col("TransactionTime")).isNull()),
        ("bad_amount", ~F.coalesce(F.nanvl(amount, F.lit(-1.0)) >= 0, F.lit(False))),
        ("bad_birth_date", present("CustomerDOB") & parse_day_first_date(col("CustomerDOB")).isNull()),
        ("bad_balance", present("CustAccountBalance")
         & parse_decimal_text(col("CustAccountBalance")).isNull()),
    ])


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed lines with at least one reason, repeats kept: ``TransactionID, CustomerID, landed_at, reasons``.

    ``inline`` keeps the filter behind the reasons; pushed below them it would work them out a second time.
    """
    reasons = F.struct(feed_row_reasons(feed).alias("reasons"))
    flagged = feed.select("TransactionID", "CustomerID", "landed_at", F.inline(F.array(reasons)))
    return flagged.where(F.size("reasons") > 0)
