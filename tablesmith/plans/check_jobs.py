"""Integrity checks over the sources, before anything is loaded.

Each job returns the offending keys or rows; an empty result means the rule
holds. Keys are grouped with map-side partial aggregation, so a key that
holds a large share of the feed is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.integrity import (
    assign_serial_ids,
    repeated_keys,
    orphan_counts,
    too_long,
)
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.plans import bank
from tablesmith.plans import duck as d
from tablesmith.plans.sources import source

# Canonical audit labels, exact text.
AUDIT_STEPS = ["extract_csv", "extract_db", "Transform_Data", "Load_DB", "Truncate_Table"]
AUDIT_PROCESSES = ["extraction", "Transform", "Load"]
AUDIT_STATUSES = ["success", "failed"]


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_value(c: Column) -> Column:
    """Lookup value with surrounding white space removed and letters lowercased."""
    return F.lower(strip_space(c))


def check_feed_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected feed column names that are missing, and present names that are not expected."""
    stored = source_schema_names(spark, source_dir, bank.BANK_FEED)
    return header_differences(spark, stored, bank.FEED_TEXT_COLUMNS)


def source_schema_names(spark: SparkSession, source_dir: str, name: str) -> list[str]:
    from tablesmith.sources.files import read_table

    return read_table(spark, source_dir, name).columns


def header_differences(spark: SparkSession, present: list[str], expected: list[str]) -> DataFrame:
    """``column_name, status`` for each missing (expected, absent) or extra (present, unexpected) name."""
    rows = [(c, "missing") for c in expected if c not in present]
    rows += [(c, "extra") for c in present if c not in expected]
    return spark.createDataFrame(rows, "column_name string, status string")


def check_transaction_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids that are NULL or repeated, with their rows and distinct row versions."""
    return repeated_keys(source(spark, source_dir, bank.BANK_FEED), ["TransactionID"], "TransactionID")


def check_campaign_change_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-extract keys (contact, update stamp) reported more than once, or with no stamp."""
    return repeated_keys(source(spark, source_dir, bank.CAMPAIGN_UPDATES), ["loan_data_id", "updated_at"], "updated_at")


def _lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both lookups as ``table_name, id, value``."""
    parts = [source(spark, source_dir, name).select(F.lit(name).alias("table_name"),
                                                    col(key).alias("id"), "value")
             for name, key in ((bank.MARITAL_RAW, "marital_id"), (bank.EDUCATION_RAW, "education_id"))]
    return parts[0].unionByName(parts[1])


def check_lookup_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup values unique as stored that collide once trimmed and lowercased."""
    rows = _lookups(spark, source_dir).withColumn("clean_value", clean_value(F.col("value")))
    groups = rows.where(F.col("clean_value").isNotNull()).groupBy("table_name", "clean_value").agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("value").alias("_values"),
    )
    return groups.where(F.col("_rows") > 1).select(
        "table_name", "clean_value", "ids", (F.col("_values") < F.col("_rows")).alias("exact_repeat"))


def normalize_lookup_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lookup row with its cleaned value and the smallest id sharing that cleaned value."""
    rows = _lookups(spark, source_dir).withColumn("clean_value", clean_value(F.col("value")))
    canonical = rows.where(F.col("clean_value").isNotNull()).groupBy("table_name", "clean_value") \
        .agg(F.min("id").alias("canonical_id"))
    return rows.join(canonical, ["table_name", "clean_value"], "left").select(
        "table_name", "id", "value", "clean_value", "canonical_id")


def check_campaign_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign marital and education ids with no lookup row, with the rows holding each."""
    campaign = source(spark, source_dir, bank.CAMPAIGN_RAW)
    parts = []
    for column, lookup in (("marital_id", bank.MARITAL_RAW), ("education_id", bank.EDUCATION_RAW)):
        parent = source(spark, source_dir, lookup)
        parts.append(orphan_counts(campaign, column, parent, column)
                     .select(F.lit(column).alias("column_name"), "value", "rows"))
    return parts[0].unionByName(parts[1])


def check_feed_customers_in_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed customers the warehouse customer table does not hold, with their feed rows."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    warehouse = source(spark, source_dir, bank.WH_CUSTOMERS)
    counts = feed.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID") \
        .agg(F.count(F.lit(1)).alias("rows"))
    held = warehouse.select(F.col("customer_id").alias("CustomerID"))
    return counts.join(held, "CustomerID", "left_anti")


def check_gender_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender codes other than exactly M or F, NULL reported as its own row."""
    feed = source(spark, source_dir, bank.BANK_FEED)
    known = list(bank.GENDER_CODES)
    return feed.where(F.col("CustGender").isNull() | ~F.col("CustGender").isin(known)) \
        .groupBy(F.col("CustGender").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_audit_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows whose step, process or status is NULL or not a canonical label."""
    audit = source(spark, source_dir, bank.ETL_AUDIT)
    bad = [
        (name, F.coalesce(~F.col(name).isin(allowed), F.lit(True)))
        for name, allowed in (("step", AUDIT_STEPS), ("process", AUDIT_PROCESSES),
                              ("status", AUDIT_STATUSES))
    ]
    empty = F.array().cast("array<string>")
    flags = F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in bad])
    return audit.select("log_id", "step", "process", "status", flags.alias("bad_columns")) \
        .where(F.size("bad_columns") > 0)


# Warehouse text limits checked on mapped values: (table, column, limit).
TEXT_LIMITS = [
    (bank.CUSTOMERS, "customer_id", 50), (bank.CUSTOMERS, "gender", 10),
    (bank.CUSTOMERS, "location", 255),
    (bank.MARITAL_STATUS, "value", 50), (bank.EDUCATION_STATUS, "value", 50),
    (bank.CAMPAIGN_DEPOSIT, "job", 100), (bank.CAMPAIGN_DEPOSIT, "contact", 50),
    (bank.CAMPAIGN_DEPOSIT, "month", 10), (bank.CAMPAIGN_DEPOSIT, "previous_campaign_outcome", 50),
]


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped values over each warehouse text column's limit, one count per rule."""
    mapped = {
        bank.CUSTOMERS: apply_mapping(source(spark, source_dir, bank.BANK_FEED), bank.customer_mapping()),
        bank.MARITAL_STATUS: apply_mapping(source(spark, source_dir, bank.MARITAL_RAW),
                                           bank.lookup_mapping("marital_id")),
        bank.EDUCATION_STATUS: apply_mapping(source(spark, source_dir, bank.EDUCATION_RAW),
                                             bank.lookup_mapping("education_id")),
        bank.CAMPAIGN_DEPOSIT: apply_mapping(source(spark, source_dir, bank.CAMPAIGN_RAW),
                                             bank.campaign_mapping()),
    }
    parts = []
    for table, df in mapped.items():
        rules = [(c, n) for t, c, n in TEXT_LIMITS if t == table]
        counts = df.agg(*[F.count_if(too_long(col(c), n)).alias(f"_v{i}")
                          for i, (c, n) in enumerate(rules)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(n).alias("max_length"), F.col(f"_v{i}").alias("violations"))
            for i, (c, n) in enumerate(rules)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_job_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A serial id for each distinct cleaned job label of the campaign source and change extract."""
    jobs = [source(spark, source_dir, name).select(clean_value(F.col("job")).alias("clean_job"))
            for name in (bank.CAMPAIGN_RAW, bank.CAMPAIGN_UPDATES)]
    distinct_jobs = jobs[0].unionByName(jobs[1]).where(F.col("clean_job").isNotNull()).distinct()
    return assign_serial_ids(distinct_jobs, ["clean_job"], id_column="job_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FEED_ALL = ", ".join(d.q(c) for c in d.FEED_TEXT + ["landed_at"])
_CAMPAIGN_ALL = ", ".join(d.q(c) for c in (
    "loan_data_id", "age", "job", "marital_id", "education_id", "default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
    "subscribed_deposit", "created_at", "updated_at"))


def _clean(c: str) -> str:
    return rf"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"


CHECK_TRANSACTION_KEY_SQL = (
    f"SELECT TransactionID, count(*) AS rows, count(DISTINCT ({_FEED_ALL})) AS versions "
    f"FROM bank_feed GROUP BY TransactionID HAVING TransactionID IS NULL OR count(*) > 1"
)

CHECK_CAMPAIGN_CHANGE_KEYS_SQL = (
    f"SELECT loan_data_id, updated_at, count(*) AS rows, count(DISTINCT ({_CAMPAIGN_ALL})) AS versions "
    f"FROM campaign_updates GROUP BY loan_data_id, updated_at "
    f"HAVING updated_at IS NULL OR count(*) > 1"
)

_LOOKUPS_SQL = ("SELECT 'marital_raw' AS table_name, marital_id AS id, value FROM marital_raw "
                "UNION ALL SELECT 'education_raw', education_id, value FROM education_raw")

CHECK_LOOKUP_UNIQUE_VALUES_SQL = (
    f"SELECT table_name, {_clean('value')} AS clean_value, list(id ORDER BY id) AS ids, "
    f"count(DISTINCT value) < count(*) AS exact_repeat FROM ({_LOOKUPS_SQL}) "
    f"WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"
)

NORMALIZE_LOOKUP_VALUES_SQL = (
    f"SELECT table_name, id, value, {_clean('value')} AS clean_value, "
    f"CASE WHEN value IS NULL THEN NULL ELSE min(id) OVER (PARTITION BY table_name, {_clean('value')}) END "
    f"AS canonical_id FROM ({_LOOKUPS_SQL})"
)

CHECK_CAMPAIGN_FOREIGN_KEYS_SQL = (
    "SELECT 'marital_id' AS column_name, marital_id AS value, count(*) AS rows FROM campaign_raw "
    "WHERE marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM marital_raw "
    "WHERE marital_id IS NOT NULL) GROUP BY 2 UNION ALL "
    "SELECT 'education_id', education_id, count(*) FROM campaign_raw WHERE education_id IS NOT NULL "
    "AND education_id NOT IN (SELECT education_id FROM education_raw WHERE education_id IS NOT NULL) "
    "GROUP BY 2"
)

CHECK_FEED_CUSTOMERS_IN_WAREHOUSE_SQL = (
    "SELECT CustomerID, count(*) AS rows FROM bank_feed WHERE CustomerID IS NOT NULL AND "
    "CustomerID NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL) "
    "GROUP BY CustomerID"
)

CHECK_GENDER_DOMAIN_SQL = (
    "SELECT CustGender AS value, count(*) AS rows FROM bank_feed "
    "WHERE CustGender IS NULL OR CustGender NOT IN ('M', 'F') GROUP BY 1"
)


def _bad(c: str, allowed: list[str]) -> str:
    vals = ", ".join(f"'{v}'" for v in allowed)
    return f"coalesce({c} NOT IN ({vals}), true)"


CHECK_AUDIT_LABELS_SQL = (
    "SELECT log_id, step, process, status, list_filter(["
    f"CASE WHEN {_bad('step', AUDIT_STEPS)} THEN 'step' END, "
    f"CASE WHEN {_bad('process', AUDIT_PROCESSES)} THEN 'process' END, "
    f"CASE WHEN {_bad('status', AUDIT_STATUSES)} THEN 'status' END], lambda x: x IS NOT NULL) AS bad_columns "
    f"FROM etl_audit WHERE {_bad('step', AUDIT_STEPS)} OR {_bad('process', AUDIT_PROCESSES)} "
    f"OR {_bad('status', AUDIT_STATUSES)}"
)

_LEN_SOURCES = {
    bank.CUSTOMERS: ("bank_feed", {"customer_id": "CustomerID", "gender": d.gender("CustGender"),
                                   "location": "CustLocation"}),
    bank.MARITAL_STATUS: ("marital_raw", {"value": "value"}),
    bank.EDUCATION_STATUS: ("education_raw", {"value": "value"}),
    bank.CAMPAIGN_DEPOSIT: ("campaign_raw", {"job": "job", "contact": "contact", "month": "month",
                                             "previous_campaign_outcome": "poutcome"}),
}

CHECK_TEXT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"CAST(count_if(coalesce(length(rtrim({_LEN_SOURCES[t][1][c]})) > {n}, false)) AS BIGINT) "
    f"AS violations FROM {_LEN_SOURCES[t][0]}"
    for t, c, n in TEXT_LIMITS)

ASSIGN_SERIAL_IDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY clean_job) AS INTEGER) AS job_id, clean_job FROM "
    f"(SELECT DISTINCT {_clean('job')} AS clean_job FROM (SELECT job FROM campaign_raw UNION ALL "
    f"SELECT job FROM campaign_updates) WHERE job IS NOT NULL)"
)
