"""Profile reports saved as one JSON document per table and day.

The document keeps the report keys downstream readers expect:
``{"created_at": "yyyy-MM-dd", "report": {column: {metric: value}}}``, where a
metric key is present only when that check ran on that column. Writing uses
Spark's JSON writer with overwrite, so a rerun the same day replaces the
document and a rerun another day adds a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Report keys of a saved profile, in the order they are written.
METRIC_KEYS = {
    "data_type": "data_type",
    "distinct_values": "unique_value",
    "missing_pct": "percentage_missing_value",
    "valid_date_pct": "percentage_valid_date",
    "negative_count": "Total Negative Values",
}

METRICS_TYPE = T.StructType([
    T.StructField("data_type", T.StringType()),
    T.StructField("unique_value", T.ArrayType(T.StringType())),
    T.StructField("percentage_missing_value", T.DoubleType()),
    T.StructField("percentage_valid_date", T.DoubleType()),
    T.StructField("Total Negative Values", T.LongType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("report", T.MapType(T.StringType(), METRICS_TYPE)),
])


def report_path(folder: str, table_name: str, day: str) -> str:
    return f"{folder.rstrip('/')}/{table_name}_{day}"


def write_profile_json(profile: DataFrame, folder: str, table_name: str, day: str) -> str:
    """Write ``profile`` (one row per column) as the table's JSON document for ``day``.

    The profile has one row per column, so folding it into one document is a
    bounded, single-row aggregate. Returns the document's folder.
    """
    metrics = F.struct(*[F.col(src).alias(dst) for src, dst in METRIC_KEYS.items()])
    entries = F.array_sort(F.collect_list(F.struct("ordinal", F.col("column_name"),
                                                   metrics.alias("m"))))
    doc = profile.agg(
        F.map_from_arrays(F.transform(entries, lambda e: e["column_name"]),
                          F.transform(entries, lambda e: e["m"])).alias("report")
    ).select(F.lit(day).alias("created_at"), "report")
    path = report_path(folder, table_name, day)
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", True).json(path)
    return path


def read_profile_json(spark: SparkSession, path: str) -> DataFrame:
    """A saved document as rows: ``column_name, metric, value_text, value_number``.

    ``value_text`` carries the type (as a one-element list) or the distinct
    values; ``value_number`` the percentages and counts. Absent keys give no row.
    """
    doc = spark.read.schema(DOCUMENT_SCHEMA).json(path)
    cols = doc.select(F.explode("report").alias("column_name", "m"))
    text = T.ArrayType(T.StringType())
    metric_rows = [
        F.struct(F.lit("data_type").alias("metric"),
                 F.when(F.col("m.data_type").isNotNull(), F.array(F.col("m.data_type")))
                 .cast(text).alias("value_text"),
                 F.lit(None).cast("double").alias("value_number"),
                 F.col("m.data_type").isNotNull().alias("present")),
        F.struct(F.lit("unique_value").alias("metric"),
                 F.col("m.unique_value").alias("value_text"),
                 F.lit(None).cast("double").alias("value_number"),
                 F.col("m.unique_value").isNotNull().alias("present")),
    ] + [
        F.struct(F.lit(key).alias("metric"), F.lit(None).cast(text).alias("value_text"),
                 F.col(f"m.`{key}`").cast("double").alias("value_number"),
                 F.col(f"m.`{key}`").isNotNull().alias("present"))
        for key in ("percentage_missing_value", "percentage_valid_date", "Total Negative Values")
    ]
    rows = cols.select("column_name", F.inline(F.array(*metric_rows)))
    return rows.where("present").select("column_name", "metric", "value_text", "value_number")
