"""The feed rules applied to a stream of landed files.

The stream source is a folder that the landing process adds feed files to;
each micro-batch takes at most ``files_per_batch`` new files, oldest first.
Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed batch: file sinks record their commits there, and
running counts keep their state store there too.

* ``stream_transactions`` emits each transaction once, at its first arrival;
* ``stream_quarantine`` sets aside bad lines with all their reasons;
* ``stream_missing_counts`` keeps running row and missing-value counts;
* ``stream_late_arrivals`` flags lines landed over a week after their moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import parse_day_first_date
from tablesmith.functions.predicates import is_missing
from tablesmith.operators.keyed import least_per_key
from tablesmith.operators.mapping import apply_mapping, col
from tablesmith.plans import bank
from tablesmith.plans.analysis_jobs import LATE_AFTER_SECONDS, delay_seconds, transaction_moment
from tablesmith.plans.quarantine import quarantined_feed_rows
from tablesmith.sinks.warehouse import Buckets

DEFAULT_FILES_PER_BATCH = 1
# Folders of the first-arrival table, by a hash of the transaction id.
DEFAULT_ID_BUCKETS = 16
ID_BUCKET = "id_bucket"

# Tie-break of lines of one transaction: earliest landing, then least texts (NULL lowest).
FIRST_ARRIVAL_ORDER = ["landed_at", "TransactionAmountINR", "CustomerID", "CustomerDOB",
                       "CustGender", "CustLocation", "CustAccountBalance", "TransactionDate",
                       "TransactionTime"]


def read_landed(spark: SparkSession, landing_dir: str,
                files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """The landed feed files as a stream with the feed's declared schema."""
    return (spark.readStream.schema(bank.BANK_FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_transactions(lines: DataFrame, table: DataFrame) -> DataFrame:
    """The first line of each transaction that ``table`` does not hold yet, as typed transactions.

    Lines of one transaction are ordered by landing time and then by their texts.
    """
    first = least_per_key(lines.where(col("TransactionID").isNotNull()), ["TransactionID"], FIRST_ARRIVAL_ORDER)
    return apply_mapping(first, bank.transaction_mapping()) \
        .join(table.select("transaction_id"), "transaction_id", "left_anti").select(*bank.TRANSACTIONS_SPEC.columns)


def stream_transactions(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = DEFAULT_FILES_PER_BATCH, buckets: int = DEFAULT_ID_BUCKETS) -> DataFrame:
    """Append each transaction, typed, to ``table_dir`` at its first arrival; returns the table.

    The table lies in ``buckets`` folders by a hash of the id, and a batch looks for its ids only in the folders
    they belong to. More buckets suit small batches into a large table; the number stays fixed for a table.
    A batch that is replayed after a restart finds its transactions in the table and adds only those that are missing.
    """
    schema = bank.TRANSACTIONS_SPEC.schema
    stored = T.StructType([*schema.fields, T.StructField(ID_BUCKET, T.IntegerType())])
    spec = Buckets("transaction_id", buckets)
    spark.createDataFrame([], stored).write.partitionBy(ID_BUCKET).mode("ignore").parquet(table_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        touched = batch.agg(F.collect_set(spec.of(col("TransactionID")))).first()[0]
        table = batch.sparkSession.read.schema(stored).parquet(table_dir).where(F.col(ID_BUCKET).isin(touched))
        new_transactions(batch, table).withColumn(ID_BUCKET, spec.of(col("transaction_id"))) \
            .hint("rebalance", F.col(ID_BUCKET)).write.partitionBy(ID_BUCKET).mode("append").parquet(table_dir)

    query = (read_landed(spark, landing_dir, files_per_batch).writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(stored).parquet(table_dir).select(*schema.fieldNames())


def stream_quarantine(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Write each arriving bad line, with all its reasons, to ``table_dir``; returns the table."""
    held = quarantined_feed_rows(read_landed(spark, landing_dir, files_per_batch))
    query = (held.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(table_dir))
    _run(query)
    return spark.read.schema(held.schema).parquet(table_dir)


MISSING_COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("missing", T.LongType()),
])


def stream_missing_counts(spark: SparkSession, landing_dir: str, table_dir: str,
                          checkpoint_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Running rows and missing values per feed text column; returns the latest counts.

    The counts live in the streaming aggregate's state. After each batch the
    full counts are appended to ``table_dir`` under the batch id; a batch
    replayed after a restart appends the same counts again, and readers take
    the newest batch only, so nothing is lost or counted twice.
    """
    lines = read_landed(spark, landing_dir, files_per_batch)
    columns = bank.FEED_TEXT_COLUMNS
    counts = lines.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(is_missing(col(c), T.StringType())).alias(f"_m{i}")
                         for i, c in enumerate(columns)])

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.inline(F.array(*[
            F.struct(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"))
            for i, c in enumerate(columns)])))
        rows.write.mode("append").parquet(table_dir)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)
    return latest_counts(spark, table_dir)


def latest_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts of the newest committed batch: ``column_name, rows, missing``."""
    snapshots = spark.read.schema(MISSING_COUNTS_SCHEMA).parquet(table_dir)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).groupBy("column_name") \
        .agg(F.max("rows").alias("rows"), F.max("missing").alias("missing"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines landed more than seven days after the moment they record (no moment: skipped)."""
    moment = transaction_moment(lines)
    delay = delay_seconds(F.col("landed_at"), moment)
    return lines.select(
        "TransactionID", parse_day_first_date(col("TransactionDate")).alias("transaction_date"),
        "landed_at", (delay / F.lit(86400)).alias("delay_days"), delay.alias("_delay"),
    ).where(F.col("transaction_date").isNotNull() & (F.col("_delay") > LATE_AFTER_SECONDS)) \
        .drop("_delay")


def stream_late_arrivals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Write each arriving late line to ``table_dir``; returns the table."""
    late = late_lines(read_landed(spark, landing_dir, files_per_batch))
    query = (late.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(table_dir))
    _run(query)
    return spark.read.schema(late.schema).parquet(table_dir)
