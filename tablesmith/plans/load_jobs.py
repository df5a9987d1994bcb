"""Warehouse load jobs: each runs part or all of an audited refresh and returns what it wrote.

Every job writes into a fresh warehouse folder under the session's shared work
folder and answers from the published tables, so the returned rows are the
rows a reader of the warehouse would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import format_slash_date
from tablesmith.operators.integrity import fill_defaults
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.loads import build_campaign, build_customers, build_lookup, build_transactions
from tablesmith.plans.refresh import Refresh
from tablesmith.plans.sources import source
from tablesmith.session import RunClock, run_dir, timestamp_literal
from tablesmith.sinks.audit import read_audit

# The load time stamped on rows that a load adds, for repeatable runs.
DEFAULT_LOAD_TIME = dt.datetime(2025, 4, 8, 16, 0, 0)


def _refresh(spark: SparkSession, source_dir: str, job: str) -> Refresh:
    return Refresh(spark, source_dir, run_dir(spark, job), RunClock(DEFAULT_LOAD_TIME))


def _load(spark: SparkSession, source_dir: str, job: str, targets: list[str]) -> Refresh:
    run = _refresh(spark, source_dir, job)
    for target in targets:
        run.load(target)
    return run


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate feed customers, map, check and fully refresh the customers table."""
    return _load(spark, source_dir, "load_customers", [bank.CUSTOMERS]).table(bank.CUSTOMERS)


def load_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh customers, then transactions: one row per transaction whose customer was loaded."""
    run = _load(spark, source_dir, "load_transactions", [bank.CUSTOMERS, bank.TRANSACTIONS])
    return run.table(bank.TRANSACTIONS)


def load_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the marital lookup to the warehouse after checking key, uniqueness and length."""
    return _load(spark, source_dir, "load_marital_status", [bank.MARITAL_STATUS]) \
        .table(bank.MARITAL_STATUS)


def load_education_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the education lookup to the warehouse after checking key, uniqueness and length."""
    return _load(spark, source_dir, "load_education_status", [bank.EDUCATION_STATUS]) \
        .table(bank.EDUCATION_STATUS)


def load_campaign_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh both lookups, then the campaign table, quarantining orphan and over-long rows."""
    run = _load(spark, source_dir, "load_campaign_deposit",
                [bank.MARITAL_STATUS, bank.EDUCATION_STATUS, bank.CAMPAIGN_DEPOSIT])
    return run.table(bank.CAMPAIGN_DEPOSIT)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole audited refresh; rows held by each of the five warehouse tables afterwards."""
    return _refresh(spark, source_dir, "refresh_warehouse").run()


def audit_refresh_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows a clean refresh appends: one per extract, transform and load."""
    run = _refresh(spark, source_dir, "audit_refresh_events")
    run.run(profile=False)
    return read_audit(spark, run.audit_path).select(
        "step", "process", "status", "source", "table_name", "error_msg")


def full_refresh_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customers and transactions, refresh customers again: transactions is left empty."""
    run = _load(spark, source_dir, "full_refresh_cascade", [bank.CUSTOMERS, bank.TRANSACTIONS])
    again = Refresh(spark, source_dir, run.root, run.clock)
    again.load(bank.CUSTOMERS)
    return again.warehouse.row_counts([bank.CUSTOMERS, bank.TRANSACTIONS])


def reconcile_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows of each target split into loaded, quarantined and merged rows."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    marital = source(spark, source_dir, bank.MARITAL_RAW)
    education = source(spark, source_dir, bank.EDUCATION_RAW)
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    customers = build_customers(feed)
    transactions = build_transactions(feed, customers.loaded)

    def counts(df: DataFrame, table: str, source_rows=None, loaded=None, held=None) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        return df.agg(*[(e if e is not None else zero).cast("bigint").alias(n) for n, e in (
            ("source_rows", source_rows), ("loaded_rows", loaded), ("quarantined", held))]) \
            .select(F.lit(table).alias("table_name"), "source_rows", "loaded_rows", "quarantined")

    one = F.count(F.lit(1))
    ok = F.count_if(F.size("reasons") == 0)
    held_rows = F.sum(F.when(F.size("reasons") > 0, F.col("rows")))
    campaign_built = build_campaign(campaign, marital, education)
    parts = [
        counts(feed, bank.CUSTOMERS, one, None, F.count_if(col("CustomerID").isNull())),
        counts(customers.rows, bank.CUSTOMERS, None, ok, held_rows),
        counts(feed, bank.TRANSACTIONS, one, None, F.count_if(col("TransactionID").isNull())),
        counts(transactions.rows, bank.TRANSACTIONS, None, ok, held_rows),
        counts(marital, bank.MARITAL_STATUS, one),
        counts(build_lookup(marital, bank.MARITAL_SPEC).rows, bank.MARITAL_STATUS, None, ok),
        counts(education, bank.EDUCATION_STATUS, one),
        counts(build_lookup(education, bank.EDUCATION_SPEC).rows, bank.EDUCATION_STATUS, None, ok),
        counts(campaign, bank.CAMPAIGN_DEPOSIT, one),
        counts(campaign_built.rows, bank.CAMPAIGN_DEPOSIT, None, ok, F.count_if(F.size("reasons") > 0)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("source_rows", "loaded_rows", "quarantined")])
    return out.withColumn("merged", F.col("source_rows") - F.col("loaded_rows") - F.col("quarantined"))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows each load sets aside, per target and reason, with their share of the source.

    Feed targets count every source line behind a set-aside key, and lines
    without a key under ``no_key``; a row with several reasons counts under each.
    """
    feed = source(spark, source_dir, bank.BANK_FEED)
    marital = source(spark, source_dir, bank.MARITAL_RAW)
    education = source(spark, source_dir, bank.EDUCATION_RAW)
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    customers = build_customers(feed)
    transactions = build_transactions(feed, customers.loaded)
    campaign_rows = build_campaign(campaign, marital, education).rows.withColumn("rows", F.lit(1))
    parts = []
    for table, rows, key, src in ((bank.CUSTOMERS, customers.rows, "CustomerID", feed),
                                  (bank.TRANSACTIONS, transactions.rows, "TransactionID", feed),
                                  (bank.CAMPAIGN_DEPOSIT, campaign_rows, None, campaign)):
        held = rows.select(F.explode("reasons").alias("reason"), F.col("rows").cast("bigint").alias("n"))
        if key is not None:
            held = held.unionByName(src.where(col(key).isNull()).select(
                F.lit("no_key").alias("reason"), F.lit(1).cast("bigint").alias("n")))
        total = src.count()
        counts = held.groupBy("reason").agg(F.sum("n").alias("rows"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), "reason", "rows",
            (F.col("rows") / F.lit(max(total, 1)) * F.lit(100)).alias("pct_of_source")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def format_transaction_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable transactions with the date rendered as ``yyyy/MM/dd`` text."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    loaded = build_transactions(feed, build_customers(feed).loaded).loaded
    return loaded.withColumn("transaction_date", format_slash_date("transaction_date"))


def fill_load_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped campaign rows shaped to the target table, with row stamps set to the load time."""
    mapping = bank.campaign_mapping(warehouse_order=True)
    mapped = apply_mapping(source(spark, source_dir, bank.CAMPAIGN_RAW), mapping)
    stamp = timestamp_literal(DEFAULT_LOAD_TIME)
    columns = [(n, mapped.schema[n].dataType.simpleString()) for n, _ in mapping]
    return fill_defaults(mapped, columns + [("created_at", "timestamp"), ("updated_at", "timestamp")],
                         {"created_at": stamp, "updated_at": stamp})


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_CUSTOMERS_SQL = d.loaded_customers()
LOAD_TRANSACTIONS_SQL = d.loaded_transactions()
LOAD_MARITAL_STATUS_SQL = "SELECT marital_id, value FROM marital_raw"
LOAD_EDUCATION_STATUS_SQL = "SELECT education_id, value FROM education_raw"

_CAMPAIGN_OK = (
    "(marital_id IS NULL OR marital_id IN (SELECT marital_id FROM marital_raw WHERE marital_id IS NOT NULL)) "
    "AND (education_id IS NULL OR education_id IN (SELECT education_id FROM education_raw "
    "WHERE education_id IS NOT NULL)) "
    "AND coalesce(length(rtrim(job)) <= 100, true) AND coalesce(length(rtrim(contact)) <= 50, true) "
    "AND coalesce(length(rtrim(month)) <= 10, true) AND coalesce(length(rtrim(poutcome)) <= 50, true)"
)

LOAD_CAMPAIGN_DEPOSIT_SQL = (
    f"SELECT loan_data_id, age, job, marital_id, education_id, \"default\", "
    f"{d.whole_dollars('balance')} AS balance, housing, loan, contact, day, month, duration, "
    f"{d.year_bucket('duration')} AS duration_in_year, campaign, pdays AS days_since_last_campaign, "
    f"previous AS previous_campaign_contacts, poutcome AS previous_campaign_outcome, "
    f"subscribed_deposit FROM campaign_raw WHERE {_CAMPAIGN_OK}"
)

REFRESH_WAREHOUSE_SQL = (
    f"SELECT 'customers' AS table_name, count(*) AS rows_loaded FROM ({d.loaded_customers()}) "
    f"UNION ALL SELECT 'transactions', count(*) FROM ({d.loaded_transactions()}) "
    f"UNION ALL SELECT 'marital_status', count(*) FROM marital_raw "
    f"UNION ALL SELECT 'education_status', count(*) FROM education_raw "
    f"UNION ALL SELECT 'marketing_campaign_deposit', count(*) FROM campaign_raw WHERE {_CAMPAIGN_OK}"
)

FULL_REFRESH_CASCADE_SQL = (
    f"SELECT 'customers' AS table_name, count(*) AS rows FROM ({d.loaded_customers()}) "
    f"UNION ALL SELECT 'transactions', 0::BIGINT"
)

AUDIT_REFRESH_EVENTS_SQL = (
    "SELECT * FROM (VALUES "
    "('extract_csv', 'extraction', 'success', 'csv', 'bank_feed', NULL::VARCHAR), "
    "('extract_db', 'extraction', 'success', 'source_db', 'marital_raw', NULL), "
    "('extract_db', 'extraction', 'success', 'source_db', 'education_raw', NULL), "
    "('extract_db', 'extraction', 'success', 'source_db', 'campaign_raw', NULL), "
    "('Transform_Data', 'Transform', 'success', 'csv', 'customers', NULL), "
    "('Transform_Data', 'Transform', 'success', 'csv', 'transactions', NULL), "
    "('Transform_Data', 'Transform', 'success', 'database', 'marital_status', NULL), "
    "('Transform_Data', 'Transform', 'success', 'database', 'education_status', NULL), "
    "('Transform_Data', 'Transform', 'success', 'database', 'marketing_campaign_deposit', NULL), "
    "('Load_DB', 'Load', 'success', 'source_db', 'customers', NULL), "
    "('Load_DB', 'Load', 'success', 'source_db', 'transactions', NULL), "
    "('Load_DB', 'Load', 'success', 'source_db', 'marital_status', NULL), "
    "('Load_DB', 'Load', 'success', 'source_db', 'education_status', NULL), "
    "('Load_DB', 'Load', 'success', 'source_db', 'marketing_campaign_deposit', NULL)) "
    "AS t(step, process, status, source, table_name, error_msg) "
    "WHERE (SELECT count(*) FROM bank_feed) >= 0"
)

FORMAT_TRANSACTION_DATES_SQL = (
    "SELECT transaction_id, customer_id, strftime(transaction_date, '%Y/%m/%d') AS transaction_date, "
    f"transaction_time, transaction_amount FROM ({d.loaded_transactions()})"
)

FILL_LOAD_DEFAULTS_SQL = (
    "SELECT *, TIMESTAMP '2025-04-08 16:00:00' AS created_at, TIMESTAMP '2025-04-08 16:00:00' AS updated_at "
    "FROM (" + (
        f"SELECT loan_data_id, age, job, marital_id, education_id, \"default\", "
        f"{d.whole_dollars('balance')} AS balance, housing, loan, contact, day, month, duration, "
        f"{d.year_bucket('duration')} AS duration_in_year, campaign, "
        f"pdays AS days_since_last_campaign, previous AS previous_campaign_contacts, "
        f"poutcome AS previous_campaign_outcome, subscribed_deposit FROM campaign_raw") + ")"
)


def _reconcile_sql() -> str:
    cust_winners = d.customer_winners()
    cust_rows = ("SELECT CustomerID, count(*) AS n FROM bank_feed WHERE CustomerID IS NOT NULL "
                 "GROUP BY CustomerID")
    long_customers = (f"SELECT w.CustomerID FROM ({cust_winners}) w "
                      "WHERE coalesce(length(rtrim(w.CustLocation)), 0) > 255")
    tx_rows = ("SELECT TransactionID, count(*) AS n FROM bank_feed WHERE TransactionID IS NOT NULL "
               "GROUP BY TransactionID")
    loaded_tx = d.loaded_transactions()
    tx_held = (f"SELECT TransactionID FROM ({d.transaction_winners()}) w WHERE TransactionID NOT IN "
               f"(SELECT transaction_id FROM ({loaded_tx}))")
    return (
        "SELECT 'customers' AS table_name, (SELECT count(*) FROM bank_feed) AS source_rows, "
        f"(SELECT count(*) FROM ({d.loaded_customers()})) AS loaded_rows, "
        "(SELECT count(*) FROM bank_feed WHERE CustomerID IS NULL) + "
        f"(SELECT coalesce(sum(n), 0) FROM ({cust_rows}) WHERE CustomerID IN ({long_customers})) AS quarantined "
        "UNION ALL SELECT 'transactions', (SELECT count(*) FROM bank_feed), "
        f"(SELECT count(*) FROM ({loaded_tx})), "
        "(SELECT count(*) FROM bank_feed WHERE TransactionID IS NULL) + "
        f"(SELECT coalesce(sum(n), 0) FROM ({tx_rows}) WHERE TransactionID IN ({tx_held})) "
        "UNION ALL SELECT 'marital_status', (SELECT count(*) FROM marital_raw), "
        "(SELECT count(*) FROM marital_raw), 0 "
        "UNION ALL SELECT 'education_status', (SELECT count(*) FROM education_raw), "
        "(SELECT count(*) FROM education_raw), 0 "
        "UNION ALL SELECT 'marketing_campaign_deposit', (SELECT count(*) FROM campaign_raw), "
        f"(SELECT count(*) FROM campaign_raw WHERE {_CAMPAIGN_OK}), "
        f"(SELECT count(*) FROM campaign_raw WHERE NOT ({_CAMPAIGN_OK}))"
    )


RECONCILE_LOAD_COUNTS_SQL = (
    "SELECT table_name, source_rows, loaded_rows, CAST(quarantined AS BIGINT) AS quarantined, "
    "CAST(source_rows - loaded_rows - quarantined AS BIGINT) AS merged FROM (" + _reconcile_sql() + ")"
)
