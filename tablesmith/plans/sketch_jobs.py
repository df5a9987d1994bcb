"""One-pass, bounded-memory estimates over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import parse_decimal_text
from tablesmith.operators.mapping import col
from tablesmith.operators.sketches import approx_distinct_counts, approx_quantiles, heavy_hitters
from tablesmith.plans import bank
from tablesmith.plans.sources import source

AMOUNT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
HEAVY_SHARE = 0.01


def approx_distinct_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of each feed text column (about 1% standard error)."""
    return approx_distinct_counts(source(spark, source_dir, bank.BANK_FEED), bank.FEED_TEXT_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quantiles of parsed transaction amounts, NULL and NaN left out."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    amounts = feed.select(parse_decimal_text(col("TransactionAmountINR")).alias("amount")) \
        .where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    return approx_quantiles(amounts, "amount", AMOUNT_QUANTILES)


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least one percent of all feed rows, with estimated row counts."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    total = feed.count()
    hitters = heavy_hitters(feed, "CustomerID", HEAVY_SHARE, total)
    return hitters.select(F.col("CustomerID").alias("customer_id"), "approx_rows")
