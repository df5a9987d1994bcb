"""Profiling jobs over the warehouse sources, and the row-listing checks behind them.

Each profile reads its table at most twice and saves its JSON report under the
session's shared work folder, named by table and run day. The listing jobs are
plain filters that Spark pushes into the Parquet scan where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import (
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_dollars,
)
from tablesmith.functions.predicates import (
    has_day_first_shape,
    has_iso_shape,
    is_missing,
    is_negative,
)
from tablesmith.operators.mapping import col, preview_rows
from tablesmith.operators.profile import Checks, missing_counts, percent, profile_table, schema_rows
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.sources import source
from tablesmith.session import RunClock, run_dir
from tablesmith.sinks.reports import read_profile_json, write_profile_json
from tablesmith.sources.files import read_table

PROFILE_COLUMNS = ["table_name", "column_name", "ordinal", "data_type", "distinct_values",
                   "missing_pct", "valid_date_pct", "negative_count"]


def checks_for(selection: bank.ProfileSelection) -> Checks:
    return Checks(selection.distinct, selection.missing, selection.valid_date,
                  selection.negative, selection.date_shape)


def profile_and_report(spark: SparkSession, df: DataFrame, table_name: str,
                       selection: bank.ProfileSelection, report_dir: str,
                       clock: RunClock, keep: bool = True) -> DataFrame | None:
    """Profile ``df`` and save its JSON report; with ``keep``, also return the profile.

    The profile is computed once (two scans at most). When it is kept, it is
    first written to ``report_dir`` and the JSON document and the returned
    frame both read that copy; otherwise the document is written straight
    from the profile.
    """
    profile = profile_table(df, table_name, checks_for(selection))
    if not keep:
        write_profile_json(profile, f"{report_dir}/reports", table_name, clock.run_day)
        return None
    stored = f"{report_dir}/profiles/{table_name}"
    profile.coalesce(1).write.mode("overwrite").parquet(stored)
    kept = spark.read.parquet(stored)
    write_profile_json(kept, f"{report_dir}/reports", table_name, clock.run_day)
    return kept


def _profile_source(spark: SparkSession, source_dir: str, name: str, job: str) -> DataFrame:
    df = source(spark, source_dir, name)
    return profile_and_report(spark, df, name, bank.SOURCE_PROFILES[name], run_dir(spark, job),
                              RunClock())


def profile_bank_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw feed: types, gender codes, missing shares, day-first dates, negatives."""
    return _profile_source(spark, source_dir, bank.BANK_FEED, "profile_bank_feed")


def profile_campaign_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the campaign source: types, job and contact values, missing shares, negatives."""
    return _profile_source(spark, source_dir, bank.CAMPAIGN_RAW, "profile_campaign_source")


def profile_campaign_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the campaign change extract, with the campaign source's selections."""
    df = source(spark, source_dir, bank.CAMPAIGN_UPDATES)
    return profile_and_report(spark, df, bank.CAMPAIGN_UPDATES, bank.CAMPAIGN_PROFILE,
                              run_dir(spark, "profile_campaign_updates"), RunClock())


def profile_lookup_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles of both lookups: types and the distinct values of each value column."""
    folder = run_dir(spark, "profile_lookup_sources")
    clock = RunClock()
    parts = [profile_and_report(spark, source(spark, source_dir, name), name,
                                bank.SOURCE_PROFILES[name], folder, clock)
             for name in (bank.MARITAL_RAW, bank.EDUCATION_RAW)]
    return parts[0].unionByName(parts[1])


def write_profile_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the feed profile as its JSON document and read the document back as rows."""
    folder = run_dir(spark, "write_profile_json")
    clock = RunClock()
    df = source(spark, source_dir, bank.BANK_FEED)
    profile_and_report(spark, df, bank.BANK_FEED, bank.FEED_PROFILE, folder, clock)
    return read_profile_json(spark, f"{folder}/reports/{bank.BANK_FEED}_{clock.run_day}")


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each source the refresh reads; Parquet answers these from file footers."""
    parts = [source(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name in (bank.BANK_FEED, bank.CAMPAIGN_RAW, bank.MARITAL_RAW, bank.EDUCATION_RAW)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of every input table as stored, read from file metadata only."""
    rows = []
    for name in (bank.BANK_FEED, bank.CAMPAIGN_RAW, bank.CAMPAIGN_UPDATES, bank.MARITAL_RAW,
                 bank.EDUCATION_RAW, bank.ETL_AUDIT, bank.WH_CUSTOMERS):
        rows.extend(schema_rows(read_table(spark, source_dir, name), name))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


def distinct_values_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct value of each feed text column with its occurrences, NULL included."""
    feed = source(spark, source_dir, bank.BANK_FEED).select(*bank.FEED_TEXT_COLUMNS)
    long = feed.unpivot([], bank.FEED_TEXT_COLUMNS, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def missing_pct_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of missing values in every column of the feed and the campaign source."""
    parts = []
    for name in (bank.BANK_FEED, bank.CAMPAIGN_RAW):
        counts = missing_counts(source(spark, source_dir, name), name)
        parts.append(counts.select("table_name", "column_name",
                                   percent(F.col("missing"), F.col("rows")).alias("missing_pct")))
    return parts[0].unionByName(parts[1])


def valid_date_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of feed date values with the ISO shape and with the day-first shape."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    cols = ["CustomerDOB", "TransactionDate"]
    counts = feed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(has_iso_shape(col(c))).alias(f"_iso{i}") for i, c in enumerate(cols)],
        *[F.count_if(has_day_first_shape(col(c))).alias(f"_dmy{i}") for i, c in enumerate(cols)],
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 percent(F.col(f"_iso{i}"), F.col("_rows")).alias("iso_pct"),
                 percent(F.col(f"_dmy{i}"), F.col("_rows")).alias("dmy_pct"))
        for i, c in enumerate(cols)
    ])))


NEGATIVE_COLUMNS = {
    bank.BANK_FEED: ["CustAccountBalance", "TransactionAmountINR"],
    bank.CAMPAIGN_RAW: ["balance", "age", "duration", "pdays"],
}


def negative_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative values in the money and count columns of the feed and campaign source."""
    parts = []
    for name, cols in NEGATIVE_COLUMNS.items():
        df = source(spark, source_dir, name)
        types = {f.name: f.dataType for f in df.schema.fields}
        counts = df.agg(*[F.count_if(is_negative(col(c), types[c])).alias(f"_n{i}")
                          for i, c in enumerate(cols)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").alias("negative_count"))
            for i, c in enumerate(cols)
        ]))))
    return parts[0].unionByName(parts[1])


def compare_campaign_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing share of every campaign column in the full source against the change extract."""
    def shares(name: str, alias: str) -> DataFrame:
        counts = missing_counts(source(spark, source_dir, name), name)
        return counts.select("column_name",
                             percent(F.col("missing"), F.col("rows")).alias(alias))

    raw = shares(bank.CAMPAIGN_RAW, "raw_missing_pct")
    upd = shares(bank.CAMPAIGN_UPDATES, "updates_missing_pct")
    return raw.join(upd, "column_name").select(
        "column_name", "raw_missing_pct", "updates_missing_pct",
        (F.col("updates_missing_pct") - F.col("raw_missing_pct")).alias("delta"))


def preview_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty feed rows by landing time, then transaction id, then every other column."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    ordered = preview_rows(feed, ["landed_at", "TransactionID"], 20)
    return ordered.select(*bank.FEED_TEXT_COLUMNS, "landed_at")


def feed_rows_missing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose account balance is NULL or reads as not-a-number."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    return feed.where(is_missing(col("CustAccountBalance"), feed.schema["CustAccountBalance"].dataType)) \
        .select("TransactionID", "CustomerID", "CustAccountBalance", "landed_at")


def feed_rows_dmy_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose birth date text holds a day-first, two-digit-year shape."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    return feed.where(has_day_first_shape(col("CustomerDOB"))) \
        .select("TransactionID", "CustomerDOB", "landed_at")


def feed_rows_iso_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose birth date text holds an ISO year-month-day shape."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    return feed.where(has_iso_shape(col("CustomerDOB"))) \
        .select("TransactionID", "CustomerDOB", "landed_at")


def feed_negative_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose account balance text is a negative number."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    return feed.where(is_negative(col("CustAccountBalance"), feed.schema["CustAccountBalance"].dataType)) \
        .select("TransactionID", "CustAccountBalance", "landed_at")


def campaign_negative_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows whose money-text balance is negative, wherever the minus stands."""
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    return campaign.where(is_negative(col("balance"), campaign.schema["balance"].dataType)) \
        .select("loan_data_id", "balance")


# Mapped warehouse columns whose cleaning can turn a present value into NULL:
# (source table, target table, target column, source column, cleaning rule).
CLEANED_COLUMNS = [
    (bank.BANK_FEED, bank.CUSTOMERS, "birth_date", "CustomerDOB", "date"),
    (bank.BANK_FEED, bank.CUSTOMERS, "account_balance", "CustAccountBalance", "money"),
    (bank.BANK_FEED, bank.TRANSACTIONS, "transaction_date", "TransactionDate", "date"),
    (bank.BANK_FEED, bank.TRANSACTIONS, "transaction_time", "TransactionTime", "clock"),
    (bank.BANK_FEED, bank.TRANSACTIONS, "transaction_amount", "TransactionAmountINR", "money"),
    (bank.CAMPAIGN_RAW, bank.CAMPAIGN_DEPOSIT, "balance", "balance", "dollars"),
]


def cleaning_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mapped column, present source values and how many of them cleaning turns into NULL."""
    rules = {"date": parse_day_first_date, "money": parse_decimal_text, "clock": parse_clock_time,
             "dollars": parse_whole_dollars}
    parts = []
    for name in (bank.BANK_FEED, bank.CAMPAIGN_RAW):
        cols = [c for c in CLEANED_COLUMNS if c[0] == name]
        df = source(spark, source_dir, bank.BANK_FEED) if name == bank.BANK_FEED else source(spark, source_dir, name)
        counts = df.agg(*[
            agg for i, (_, _, _, src, rule) in enumerate(cols) for agg in (
                F.count(col(src)).alias(f"_p{i}"),
                F.count_if(col(src).isNotNull() & rules[rule](col(src)).isNull()).alias(f"_l{i}"))])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(target).alias("column_name"),
                     F.col(f"_p{i}").alias("present"), F.col(f"_l{i}").alias("lost"),
                     percent(F.col(f"_l{i}"), F.col(f"_p{i}")).alias("lost_pct"))
            for i, (_, table, target, _, _) in enumerate(cols)]))))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("bank_feed", "campaign_raw", "marital_raw", "education_raw"))

DISTINCT_VALUES_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {d.q(c)} AS value, count(*) AS rows FROM bank_feed GROUP BY 2"
    for c in d.FEED_TEXT)

_FEED_COLS = d.FEED_TEXT + ["landed_at"]
_CAMPAIGN_TEXT = ["job", "balance", "contact", "month", "poutcome"]
_CAMPAIGN_COLS = ["loan_data_id", "age", "job", "marital_id", "education_id", "default", "balance",
                  "housing", "loan", "contact", "day", "month", "duration", "campaign", "pdays",
                  "previous", "poutcome", "subscribed_deposit", "created_at", "updated_at"]


def _missing_sql(table: str, cols: list[str], text: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"{d.pct('count_if(' + (d.missing_text(d.q(c)) if c in text else d.q(c) + ' IS NULL') + ')', 'count(*)')} "
        f"AS missing_pct FROM {table}"
        for c in cols)


MISSING_PCT_PER_COLUMN_SQL = (_missing_sql("bank_feed", _FEED_COLS, d.FEED_TEXT) + " UNION ALL "
                              + _missing_sql("campaign_raw", _CAMPAIGN_COLS, _CAMPAIGN_TEXT))

VALID_DATE_PCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {d.pct('count_if(' + d.iso_shape(c) + ')', 'count(*)')} AS iso_pct, "
    f"{d.pct('count_if(' + d.dmy_shape(c) + ')', 'count(*)')} AS dmy_pct FROM bank_feed"
    for c in ("CustomerDOB", "TransactionDate"))

NEGATIVE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'bank_feed' AS table_name, '{c}' AS column_name, "
     f"CAST(count_if({d.negative_text(c)}) AS BIGINT) AS negative_count FROM bank_feed"
     for c in ("CustAccountBalance", "TransactionAmountINR")]
    + [f"SELECT 'campaign_raw', 'balance', CAST(count_if({d.negative_text('balance')}) AS BIGINT) "
       f"FROM campaign_raw"]
    + [f"SELECT 'campaign_raw', '{c}', CAST(count_if({c} < 0) AS BIGINT) FROM campaign_raw"
       for c in ("age", "duration", "pdays")])

COMPARE_CAMPAIGN_PROFILES_SQL = (
    "SELECT r.column_name, r.missing_pct AS raw_missing_pct, u.missing_pct AS updates_missing_pct, "
    "u.missing_pct - r.missing_pct AS delta FROM ("
    + _missing_sql("campaign_raw", _CAMPAIGN_COLS, _CAMPAIGN_TEXT) + ") r JOIN ("
    + _missing_sql("campaign_updates", _CAMPAIGN_COLS, _CAMPAIGN_TEXT)
    + ") u USING (column_name)"
)

PREVIEW_FEED_ROWS_SQL = (
    "SELECT " + ", ".join(d.q(c) for c in _FEED_COLS) + " FROM bank_feed ORDER BY landed_at NULLS FIRST, "
    + ", ".join(f"{d.q(c)} NULLS FIRST" for c in d.FEED_TEXT) + " LIMIT 20"
)

FEED_ROWS_MISSING_BALANCE_SQL = (
    "SELECT TransactionID, CustomerID, CustAccountBalance, landed_at FROM bank_feed "
    f"WHERE {d.missing_text('CustAccountBalance')}"
)

FEED_ROWS_DMY_BIRTH_DATES_SQL = (
    f"SELECT TransactionID, CustomerDOB, landed_at FROM bank_feed WHERE {d.dmy_shape('CustomerDOB')}"
)

FEED_ROWS_ISO_BIRTH_DATES_SQL = (
    f"SELECT TransactionID, CustomerDOB, landed_at FROM bank_feed WHERE {d.iso_shape('CustomerDOB')}"
)

FEED_NEGATIVE_BALANCES_SQL = (
    "SELECT TransactionID, CustAccountBalance, landed_at FROM bank_feed "
    f"WHERE {d.negative_text('CustAccountBalance')}"
)

CAMPAIGN_NEGATIVE_BALANCES_SQL = (
    f"SELECT loan_data_id, balance FROM campaign_raw WHERE {d.negative_text('balance')}"
)


def _scalar(expr: str, table: str) -> str:
    return expr if expr.startswith("NULL::") else f"(SELECT {expr} FROM {table})"


def _profile_sql(table: str, cols: list[str], types: dict[str, str], distinct: list[str],
                 missing: list[str], text: list[str], dates: list[str], negative: list[str]) -> str:
    parts = []
    for i, c in enumerate(cols):
        dv = "NULL::VARCHAR[]"
        if c in distinct:
            dv = (f"(SELECT list(v ORDER BY v ASC NULLS LAST) FROM "
                  f"(SELECT DISTINCT CAST({d.q(c)} AS VARCHAR) AS v FROM {table}))")
        mp = (d.pct("count_if(" + (d.missing_text(d.q(c)) if c in text else d.q(c) + " IS NULL") + ")",
                    "count(*)") if c in missing else "NULL::DOUBLE")
        vp = d.pct("count_if(" + d.dmy_shape(d.q(c)) + ")", "count(*)") if c in dates else "NULL::DOUBLE"
        ng = ("NULL::BIGINT" if c not in negative else
              f"CAST(count_if({d.negative_text(d.q(c)) if c in text else d.q(c) + ' < 0'}) AS BIGINT)")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i + 1} AS ordinal, "
                     f"'{types[c]}' AS data_type, {dv} AS distinct_values, "
                     f"{_scalar(mp, table)} AS missing_pct, {_scalar(vp, table)} AS valid_date_pct, "
                     f"{_scalar(ng, table)} AS negative_count")
    return " UNION ALL ".join(parts)


_CAMPAIGN_TYPES = {
    "loan_data_id": "LongType()", "age": "IntegerType()", "job": "StringType()",
    "marital_id": "IntegerType()", "education_id": "IntegerType()", "default": "BooleanType()",
    "balance": "StringType()", "housing": "BooleanType()", "loan": "BooleanType()",
    "contact": "StringType()", "day": "IntegerType()", "month": "StringType()",
    "duration": "IntegerType()", "campaign": "IntegerType()", "pdays": "IntegerType()",
    "previous": "IntegerType()", "poutcome": "StringType()", "subscribed_deposit": "BooleanType()",
    "created_at": "TimestampType()", "updated_at": "TimestampType()",
}

PROFILE_BANK_FEED_SQL = _profile_sql(
    "bank_feed", _FEED_COLS,
    {**{c: "StringType()" for c in d.FEED_TEXT}, "landed_at": "TimestampType()"},
    ["CustGender"], d.FEED_TEXT, d.FEED_TEXT, ["CustomerDOB", "TransactionDate"],
    ["CustAccountBalance", "TransactionAmountINR"])

PROFILE_CAMPAIGN_SOURCE_SQL = _profile_sql(
    "campaign_raw", _CAMPAIGN_COLS, _CAMPAIGN_TYPES, ["job", "contact"],
    list(bank.CAMPAIGN_PROFILE.missing), _CAMPAIGN_TEXT, [], ["balance", "age"])

PROFILE_CAMPAIGN_UPDATES_SQL = _profile_sql(
    "campaign_updates", _CAMPAIGN_COLS, _CAMPAIGN_TYPES, ["job", "contact"],
    list(bank.CAMPAIGN_PROFILE.missing), _CAMPAIGN_TEXT, [], ["balance", "age"])

PROFILE_LOOKUP_SOURCES_SQL = " UNION ALL ".join(
    _profile_sql(t, [k, "value", "created_at", "updated_at"],
                 {k: "IntegerType()", "value": "StringType()", "created_at": "TimestampType()",
                  "updated_at": "TimestampType()"}, ["value"], [], [], [], [])
    for t, k in (("marital_raw", "marital_id"), ("education_raw", "education_id")))


_DUCK_RULES = {"date": d.day_first_date, "money": d.decimal_text, "clock": d.clock_time,
               "dollars": d.whole_dollars}

CLEANING_LOSS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{target}' AS column_name, count({d.q(src)}) AS present, "
    f"CAST(count_if({d.q(src)} IS NOT NULL AND ({_DUCK_RULES[rule](d.q(src))}) IS NULL) AS BIGINT) AS lost, "
    f"{d.pct(f'count_if({d.q(src)} IS NOT NULL AND ({_DUCK_RULES[rule](d.q(src))}) IS NULL)', f'count({d.q(src)})')} "
    f"AS lost_pct FROM {name}"
    for name, table, target, src, rule in CLEANED_COLUMNS)
