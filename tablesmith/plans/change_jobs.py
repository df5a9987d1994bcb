"""Incremental and corrective jobs: merges, watermark appends, partitioned writes, deletes, quarantine.

Each job writes its result under a fresh folder of the session's shared work
folder and answers from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.integrity import cascade_delete, fill_defaults
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.operators.merge import newest_version, upsert_with_change
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.check_jobs import clean_value
from tablesmith.plans.load_jobs import DEFAULT_LOAD_TIME
from tablesmith.plans.loads import (
    build_customers,
    build_transactions,
    campaign_row_reasons,
    customer_winners,
    transaction_winners,
)
from tablesmith.plans.quarantine import quarantined_feed_rows
from tablesmith.plans.sources import source
from tablesmith.session import run_dir, timestamp_literal
from tablesmith.sinks.warehouse import FileWarehouse, with_stamps

# Saved watermark used when a transactions table has none yet.
DEFAULT_WATERMARK = dt.datetime(2025, 1, 1, 0, 0, 0)


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dedupe_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed line that represents each customer, and how many lines the customer has."""
    winners = customer_winners(source(spark, source_dir, bank.BANK_FEED))
    return winners.select(F.col("CustomerID").alias("customer_id"),
                          F.col("TransactionID").alias("transaction_id"), "landed_at", "rows")


def quarantine_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines that cannot load cleanly, each with all its reasons, written beside the load."""
    held = quarantined_feed_rows(source(spark, source_dir, bank.BANK_FEED))
    return _staged(spark, held, f"{run_dir(spark, 'quarantine_feed_rows')}/quarantine/bank_feed")


def quarantine_campaign_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows failing lookup, balance or length rules, each with all its reasons."""
    reasons = campaign_row_reasons(source(spark, source_dir, bank.CAMPAIGN_RAW),
                                   source(spark, source_dir, bank.MARITAL_RAW),
                                   source(spark, source_dir, bank.EDUCATION_RAW))
    held = reasons.where(F.size("reasons") > 0)
    return _staged(spark, held, f"{run_dir(spark, 'quarantine_campaign_rows')}/quarantine/campaign")


def upsert_campaign_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change extract into the campaign source, newest version per contact."""
    raw = source(spark, source_dir, bank.CAMPAIGN_RAW)
    updates = source(spark, source_dir, bank.CAMPAIGN_UPDATES)
    merged = newest_version(raw, updates, "loan_data_id",
                            F.coalesce(F.col("updated_at"), F.col("created_at")))
    store = FileWarehouse(spark, run_dir(spark, "upsert_campaign_changes"),
                          {bank.CAMPAIGN_RAW: bank.CAMPAIGN_SCHEMA})
    store.publish({bank.CAMPAIGN_RAW: merged})
    return store.read(bank.CAMPAIGN_RAW)


CUSTOMER_VALUES = ["birth_date", "gender", "location", "account_balance"]


def upsert_customers_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge deduplicated feed customers into the warehouse customers, labelling each change.

    The merged rows are written once as the new version of the customers table
    (readers take its declared columns; the ``change`` label rides along).
    """
    feed_customers = build_customers(source(spark, source_dir, bank.BANK_FEED)).loaded
    existing = source(spark, source_dir, bank.WH_CUSTOMERS)
    merged = upsert_with_change(existing, feed_customers, "customer_id", CUSTOMER_VALUES,
                                timestamp_literal(DEFAULT_LOAD_TIME))
    store = FileWarehouse(spark, f"{run_dir(spark, 'upsert_customers_from_feed')}/warehouse",
                          {bank.CUSTOMERS: with_stamps(bank.CUSTOMERS_SPEC.schema)})
    path = store.version_path(bank.CUSTOMERS)
    merged.write.mode("errorifexists").parquet(path)
    store.commit({bank.CUSTOMERS: path})
    return spark.read.parquet(path).select("customer_id", *CUSTOMER_VALUES, "change")


def transactions_since(feed: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Typed transactions first landed after ``watermark``.

    A transaction counts as new only if none of its lines landed at or before
    the watermark; among its new lines the transaction load's tie-breaking
    picks one. Both sides are reduced to one row per transaction id before
    they meet, so many copies of one line never reach a single join task.
    """
    mark = timestamp_literal(watermark)
    seen = feed.where(F.col("landed_at") <= mark).select("TransactionID") \
        .where(F.col("TransactionID").isNotNull()).distinct()
    fresh = transaction_winners(feed.where(F.col("landed_at") > mark))
    return apply_mapping(fresh.join(seen, "TransactionID", "left_anti"), bank.transaction_mapping())


WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType()),
                                 T.StructField("batch_path", T.StringType())])


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(WATERMARK_SCHEMA).parquet(f"{table_path}/_commits")
    except AnalysisException:
        return None


def saved_watermark(spark: SparkSession, table_path: str) -> dt.datetime | None:
    """The newest landing time committed to the table, or None before the first append."""
    log = _commits(spark, table_path)
    return None if log is None else log.agg(F.max("watermark")).first()[0]


def read_committed(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The rows of every committed batch; batches written by a run that stopped before its
    commit are not part of the table."""
    log = _commits(spark, table_path)
    paths = [] if log is None else [r[0] for r in log.select("batch_path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def append_since_watermark(spark: SparkSession, feed: DataFrame, table_path: str,
                           default: dt.datetime) -> DataFrame:
    """Append transactions landed after the saved watermark, then commit the new watermark.

    Each run writes its batch to a new folder and then appends one commit row
    (new watermark, batch folder) to the table's commit log. Readers take only
    committed batches, so a run that stops between the two leaves nothing
    visible and its restart appends the batch once. A rerun from the saved
    watermark finds no new lines and commits nothing. Returns the rows this
    run appended.
    """
    start = saved_watermark(spark, table_path) or default
    batch = transactions_since(feed, start)
    batch_path = f"{table_path}/rows/{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(batch_path)
    appended = spark.read.schema(bank.TRANSACTIONS_SPEC.schema).parquet(batch_path)
    newest = feed.where(F.col("landed_at") > timestamp_literal(start)).agg(F.max("landed_at")).first()[0]
    if newest is not None:
        spark.createDataFrame([(newest, batch_path)], WATERMARK_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{table_path}/_commits")
    return appended


def append_transactions_since_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load feed transactions landed after the saved watermark into transactions."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    table = f"{run_dir(spark, 'append_transactions_since_watermark')}/transactions"
    return append_since_watermark(spark, feed, table, DEFAULT_WATERMARK)


def write_transactions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write loadable transactions partitioned by ``yyyy-MM`` month; read back rows per folder."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    loaded = build_transactions(feed, build_customers(feed).loaded).loaded
    path = f"{run_dir(spark, 'write_transactions_by_month')}/transactions"
    # Gathered by month, so that a task writes few files; Spark splits months that are too large for one.
    by_month = loaded.withColumn("month", F.date_format("transaction_date", "yyyy-MM")) \
        .hint("rebalance", F.col("month"))
    (by_month.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("month").parquet(path))
    schema = T.StructType(list(bank.TRANSACTIONS_SPEC.schema.fields)
                          + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).groupBy("month") \
        .agg(F.count(F.lit(1)).alias("rows"))


def append_by_column_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append mapped change rows to a campaign table by column name, filling the row stamps."""
    path = f"{run_dir(spark, 'append_by_column_name')}/{bank.CAMPAIGN_DEPOSIT}"
    schema = with_stamps(bank.CAMPAIGN_SPEC.schema)
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    stamp = timestamp_literal(DEFAULT_LOAD_TIME)
    stamps = {"created_at": stamp, "updated_at": stamp}
    initial = apply_mapping(source(spark, source_dir, bank.CAMPAIGN_RAW),
                            bank.campaign_mapping(warehouse_order=True))
    fill_defaults(initial, columns, stamps).write.mode("errorifexists").parquet(path)
    changes = apply_mapping(source(spark, source_dir, bank.CAMPAIGN_UPDATES), bank.campaign_mapping())
    append_by_name(changes, path, columns, stamps)
    return spark.read.schema(schema).parquet(path).select(*bank.CAMPAIGN_SPEC.columns)


def append_by_name(df: DataFrame, path: str, columns: list[tuple[str, str]], defaults: dict) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name and filling omitted ones."""
    fill_defaults(df, columns, defaults).write.mode("append").parquet(path)


def cascade_delete_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete lookup rows that duplicate a smaller id once cleaned, and the campaign rows using them."""
    root = run_dir(spark, "cascade_delete_lookups")
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    counts = []
    kept_campaign = campaign
    for name, key, target in ((bank.MARITAL_RAW, "marital_id", bank.MARITAL_STATUS),
                              (bank.EDUCATION_RAW, "education_id", bank.EDUCATION_STATUS)):
        lookup = source(spark, source_dir, name)
        cleaned = lookup.withColumn("_clean", clean_value(F.col("value")))
        first = cleaned.where(F.col("_clean").isNotNull()).groupBy("_clean") \
            .agg(F.min(key).alias("_first"))
        marked = cleaned.join(first, "_clean", "left")
        doomed = F.coalesce(col(key) != F.col("_first"), F.lit(False))
        deleted = marked.where(doomed).select(key)
        kept = marked.where(~doomed).select(*lookup.columns)
        kept = _staged(spark, kept, f"{root}/{target}")
        counts.append(_delete_counts(target, lookup, kept))
        kept_campaign, _ = cascade_delete(kept_campaign, key, deleted, key)
    kept_campaign = _staged(spark, kept_campaign, f"{root}/{bank.CAMPAIGN_DEPOSIT}")
    counts.append(_delete_counts(bank.CAMPAIGN_DEPOSIT, campaign, kept_campaign))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(F.sum("deleted").alias("deleted"), F.sum("kept").alias("kept"))


def _delete_counts(table: str, before: DataFrame, kept: DataFrame) -> DataFrame:
    total = before.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.col("n").alias("deleted"), F.lit(0).cast("bigint").alias("kept"))
    left = kept.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), (-F.col("n")).alias("deleted"), F.col("n").alias("kept"))
    return total.unionByName(left)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEDUPE_CUSTOMERS_SQL = (
    "SELECT w.CustomerID AS customer_id, w.TransactionID AS transaction_id, w.landed_at, c.n AS rows "
    f"FROM ({d.customer_winners()}) w JOIN (SELECT CustomerID, count(*) AS n FROM bank_feed "
    "GROUP BY CustomerID) c USING (CustomerID)"
)


def _reasons_sql() -> str:
    amount = d.decimal_text("TransactionAmountINR")

    def blank(c):
        return f"({c} IS NULL OR regexp_replace({c}, '\\s', '', 'g') = '')"

    def present(c):
        return f"({c} IS NOT NULL AND lower(trim({c})) <> 'nan')"

    flags = [
        ("bad_amount", f"({amount}) IS NULL OR isnan({amount}) OR ({amount}) < 0"),
        ("bad_balance", f"{present('CustAccountBalance')} AND ({d.decimal_text('CustAccountBalance')}) IS NULL"),
        ("bad_birth_date", f"{present('CustomerDOB')} AND ({d.day_first_date('CustomerDOB')}) IS NULL"),
        ("bad_transaction_date", f"({d.day_first_date('TransactionDate')}) IS NULL"),
        ("bad_transaction_time", f"({d.clock_time('TransactionTime')}) IS NULL"),
        ("no_customer_id", blank("CustomerID")),
        ("no_transaction_id", blank("TransactionID")),
    ]
    return ("list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in flags)
            + "], lambda x: x IS NOT NULL)")


QUARANTINE_FEED_ROWS_SQL = (
    f"SELECT TransactionID, CustomerID, landed_at, reasons FROM (SELECT *, {_reasons_sql()} AS reasons "
    "FROM bank_feed) WHERE len(reasons) > 0"
)

QUARANTINE_CAMPAIGN_ROWS_SQL = (
    "SELECT loan_data_id, reasons FROM (SELECT loan_data_id, list_filter(["
    f"CASE WHEN balance IS NOT NULL AND ({d.whole_dollars('balance')}) IS NULL THEN 'bad_balance' END, "
    "CASE WHEN education_id IS NOT NULL AND education_id NOT IN (SELECT education_id FROM education_raw "
    "WHERE education_id IS NOT NULL) THEN 'orphan_education_id' END, "
    "CASE WHEN marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM marital_raw "
    "WHERE marital_id IS NOT NULL) THEN 'orphan_marital_id' END, "
    "CASE WHEN NOT coalesce(length(rtrim(job)) <= 100, true) OR NOT coalesce(length(rtrim(contact)) <= 50, true) "
    "OR NOT coalesce(length(rtrim(month)) <= 10, true) OR NOT coalesce(length(rtrim(poutcome)) <= 50, true) "
    "THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons FROM campaign_raw) WHERE len(reasons) > 0"
)

_CAMPAIGN_COLS = ", ".join(d.q(c) for c in (
    "loan_data_id", "age", "job", "marital_id", "education_id", "default", "balance", "housing", "loan",
    "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
    "subscribed_deposit", "created_at", "updated_at"))

UPSERT_CAMPAIGN_CHANGES_SQL = (
    f"SELECT {_CAMPAIGN_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY loan_data_id ORDER BY "
    "coalesce(updated_at, created_at) DESC NULLS LAST, is_change DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _CAMPAIGN_COLS.split(", "))
    + f") AS rn FROM (SELECT {_CAMPAIGN_COLS}, false AS is_change FROM campaign_raw UNION ALL "
    f"SELECT {_CAMPAIGN_COLS}, true FROM campaign_updates)) WHERE rn = 1"
)

UPSERT_CUSTOMERS_FROM_FEED_SQL = (
    "SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, "
    + ", ".join(f"CASE WHEN n.customer_id IS NOT NULL THEN n.{c} ELSE o.{c} END AS {c}"
                for c in CUSTOMER_VALUES)
    + ", CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'untouched' "
    "WHEN " + " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in CUSTOMER_VALUES)
    + " THEN 'same' ELSE 'update' END AS change "
    f"FROM ({d.loaded_customers()}) n FULL OUTER JOIN wh_customers o ON n.customer_id = o.customer_id"
)

_W = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

APPEND_TRANSACTIONS_SINCE_WATERMARK_SQL = (
    "SELECT TransactionID AS transaction_id, CustomerID AS customer_id, "
    f"{d.day_first_date('TransactionDate')} AS transaction_date, "
    f"{d.clock_time('TransactionTime')} AS transaction_time, "
    f"{d.decimal_text('TransactionAmountINR')} AS transaction_amount FROM ("
    + d.transaction_winners(f"landed_at > {_W} AND TransactionID NOT IN (SELECT TransactionID FROM "
                            f"bank_feed WHERE landed_at <= {_W} AND TransactionID IS NOT NULL)")
    + ")"
)

WRITE_TRANSACTIONS_BY_MONTH_SQL = (
    "SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS rows "
    f"FROM ({d.loaded_transactions()}) GROUP BY 1"
)

APPEND_BY_COLUMN_NAME_SQL = " UNION ALL ".join(
    f"SELECT loan_data_id, age, job, marital_id, education_id, \"default\", "
    f"{d.whole_dollars('balance')} AS balance, housing, loan, contact, day, month, duration, "
    f"{d.year_bucket('duration')} AS duration_in_year, campaign, pdays AS days_since_last_campaign, "
    f"previous AS previous_campaign_contacts, poutcome AS previous_campaign_outcome, subscribed_deposit "
    f"FROM {t}" for t in ("campaign_raw", "campaign_updates"))


def _cascade_sql() -> str:
    def deleted(table, key):
        clean = r"lower(regexp_replace(value, '^\s+|\s+$', '', 'g'))"
        return (f"SELECT {key} FROM (SELECT {key}, {clean} AS c, min({key}) OVER (PARTITION BY {clean}) AS f "
                f"FROM {table}) WHERE c IS NOT NULL AND {key} <> f")

    return (
        f"SELECT 'marital_status' AS table_name, (SELECT count(*) FROM ({deleted('marital_raw', 'marital_id')})) "
        f"AS deleted, (SELECT count(*) FROM marital_raw) - (SELECT count(*) FROM "
        f"({deleted('marital_raw', 'marital_id')})) AS kept "
        f"UNION ALL SELECT 'education_status', (SELECT count(*) FROM ({deleted('education_raw', 'education_id')})), "
        f"(SELECT count(*) FROM education_raw) - (SELECT count(*) FROM ({deleted('education_raw', 'education_id')})) "
        f"UNION ALL SELECT 'marketing_campaign_deposit', count_if(gone), count_if(NOT gone) FROM ("
        f"SELECT coalesce(marital_id IN ({deleted('marital_raw', 'marital_id')}), false) OR "
        f"coalesce(education_id IN ({deleted('education_raw', 'education_id')}), false) AS gone FROM campaign_raw)"
    )


CASCADE_DELETE_LOOKUPS_SQL = (
    "SELECT table_name, CAST(deleted AS BIGINT) AS deleted, CAST(kept AS BIGINT) AS kept FROM ("
    + _cascade_sql() + ")"
)
