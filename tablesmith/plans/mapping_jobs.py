"""Mapping jobs: raw sources to typed warehouse rows, and the value-by-value parse reports.

The parse reports group the raw text first and parse each distinct text once,
so the regex work is proportional to the number of distinct values, not rows,
and the grouping is pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import (
    floor_bucket,
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_dollars,
    recode,
)
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.sources import source


def map_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed line as a typed transactions row; repeats kept, row count unchanged."""
    return apply_mapping(source(spark, source_dir, bank.BANK_FEED), bank.transaction_mapping())


def map_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed line as a typed customers row, before deduplication."""
    return apply_mapping(source(spark, source_dir, bank.BANK_FEED), bank.customer_mapping())


def map_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """The education lookup in warehouse columns."""
    return apply_mapping(source(spark, source_dir, bank.EDUCATION_RAW),
                         bank.lookup_mapping("education_id"))


def map_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marital lookup in warehouse columns."""
    return apply_mapping(source(spark, source_dir, bank.MARITAL_RAW),
                         bank.lookup_mapping("marital_id"))


def map_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign contacts in warehouse columns and order: whole-dollar balance, duration in
    years after the duration, renames."""
    return apply_mapping(source(spark, source_dir, bank.CAMPAIGN_RAW),
                         bank.campaign_mapping(warehouse_order=True))


def _text_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Occurrences of each distinct text over ``columns`` together (NULL is one value)."""
    values = df.select(F.explode(F.array(*[col(c) for c in columns])).alias("raw_text"))
    return values.groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))


def parse_feed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct birth or transaction date text of the feed and the date it parses to."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    counts = _text_counts(feed, ["CustomerDOB", "TransactionDate"])
    return counts.select("raw_text", parse_day_first_date("raw_text").alias("parsed"), "rows")


def parse_feed_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct transaction time text and the clock time it parses to."""
    counts = _text_counts(source(spark, source_dir, bank.BANK_FEED), ["TransactionTime"])
    return counts.select("raw_text", parse_clock_time("raw_text").alias("clock"), "rows")


def recode_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct gender code and the warehouse label it recodes to."""
    counts = _text_counts(source(spark, source_dir, bank.BANK_FEED), ["CustGender"])
    label = recode("raw_text", bank.GENDER_CODES, bank.GENDER_OTHER)
    return counts.select("raw_text", label.alias("gender"), "rows")


def parse_money_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct balance or amount text and the double it parses to."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    counts = _text_counts(feed, ["CustAccountBalance", "TransactionAmountINR"])
    return counts.select("raw_text", parse_decimal_text("raw_text").alias("value"), "rows")


def parse_campaign_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct campaign balance text and its whole-dollar value."""
    counts = _text_counts(source(spark, source_dir, bank.CAMPAIGN_RAW), ["balance"])
    return counts.select("raw_text", parse_whole_dollars("raw_text").alias("balance"), "rows")


def duration_year_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts per whole year of contact duration, rounding down."""
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    bucketed = campaign.select("duration",
                               floor_bucket("duration", bank.DAYS_PER_YEAR).alias("duration_in_year"))
    return bucketed.groupBy("duration_in_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

MAP_TRANSACTIONS_SQL = (
    f"SELECT TransactionID AS transaction_id, CustomerID AS customer_id, "
    f"{d.day_first_date('TransactionDate')} AS transaction_date, "
    f"{d.clock_time('TransactionTime')} AS transaction_time, "
    f"{d.decimal_text('TransactionAmountINR')} AS transaction_amount FROM bank_feed"
)

MAP_CUSTOMERS_SQL = (
    f"SELECT CustomerID AS customer_id, {d.day_first_date('CustomerDOB')} AS birth_date, "
    f"{d.gender('CustGender')} AS gender, CustLocation AS location, "
    f"{d.decimal_text('CustAccountBalance')} AS account_balance FROM bank_feed"
)

MAP_EDUCATION_SQL = "SELECT education_id, value FROM education_raw"
MAP_MARITAL_SQL = "SELECT marital_id, value FROM marital_raw"

MAP_CAMPAIGN_SQL = (
    f"SELECT loan_data_id, age, job, marital_id, education_id, \"default\", "
    f"{d.whole_dollars('balance')} AS balance, housing, loan, contact, day, month, duration, "
    f"{d.year_bucket('duration')} AS duration_in_year, "
    f"campaign, pdays AS days_since_last_campaign, previous AS previous_campaign_contacts, "
    f"poutcome AS previous_campaign_outcome, subscribed_deposit FROM campaign_raw"
)

PARSE_FEED_DATES_SQL = (
    f"SELECT raw_text, {d.day_first_date('raw_text')} AS parsed, count(*) AS rows FROM ("
    f"SELECT CustomerDOB AS raw_text FROM bank_feed UNION ALL "
    f"SELECT TransactionDate FROM bank_feed) GROUP BY raw_text"
)

PARSE_FEED_TIMES_SQL = (
    f"SELECT TransactionTime AS raw_text, {d.clock_time('TransactionTime')} AS clock, "
    f"count(*) AS rows FROM bank_feed GROUP BY TransactionTime"
)

RECODE_GENDER_SQL = (
    f"SELECT CustGender AS raw_text, {d.gender('CustGender')} AS gender, count(*) AS rows "
    f"FROM bank_feed GROUP BY CustGender"
)

PARSE_MONEY_TEXT_SQL = (
    f"SELECT raw_text, {d.decimal_text('raw_text')} AS value, count(*) AS rows FROM ("
    f"SELECT CustAccountBalance AS raw_text FROM bank_feed UNION ALL "
    f"SELECT TransactionAmountINR FROM bank_feed) GROUP BY raw_text"
)

PARSE_CAMPAIGN_BALANCE_SQL = (
    f"SELECT raw_text, {d.whole_dollars('raw_text')} AS balance, count(*) AS rows "
    f"FROM (SELECT balance AS raw_text FROM campaign_raw) GROUP BY raw_text"
)

DURATION_YEAR_BUCKETS_SQL = (
    f"SELECT {d.year_bucket('duration')} AS duration_in_year, count(*) AS rows, "
    f"min(duration) AS min_duration, max(duration) AS max_duration FROM campaign_raw GROUP BY 1"
)
