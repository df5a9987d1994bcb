"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash. A document finishes at the
source's tokens up to and including it, divided by the source's target, so every
source reaches its target at time one. Reading documents of all sources in order of
finishing time and stopping at the total budget gives the mix. A source that is
smaller than its target is read again, up to three times.

Running sums cover slots of a few thousand documents, whose offsets come
from the slots' sums, so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import run_dir

MAX_REPEATS = 3
SLOT_ROWS = 5_000
DRAW_SEED = 7


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; NULL counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight`` 1, 2, 3, 1, ... to sources in code point order, the NULL source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total of ``source_size``, shared by ``weight``, at most ``max_repeats`` sizes each.

    What a capped source cannot take is shared among the others by weight. Sources
    are capped in ascending order of cap per weight; the first one that its
    share does not fill sets the share per weight of all that follow.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    shares = sources.withColumn("cap", cap).withColumn("level", level)
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return shares.withColumn("open", open_level.over(everything)["level"]).select(
        "source", "source_size", "source_rows", "weight",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("open") * F.col("weight"), F.col("cap"))).alias("target"))


def _running(rows: DataFrame, keys: list[str], slot: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the running sum of ``value`` within ``keys``, in the order of ``slot`` and then ``order``."""
    sums = rows.groupBy(*keys, slot).agg(F.sum(value).alias("_sum"))
    past = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*(F.col(k).alias(f"_{k}") for k in (*keys, slot)),
                          F.coalesce(F.sum("_sum").over(past), F.lit(0)).alias("_offset"))
    same = F.lit(True)
    for k in (*keys, slot):
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, F.sum(value).over(within)).join(offsets, same).withColumn(
        out, F.col(out) + F.col("_offset")).drop("_offset", *(f"_{k}" for k in (*keys, slot)))


def _draw() -> Column:
    """The hash that shuffles documents within their source."""
    return F.xxhash64(F.lit(DRAW_SEED), "doc_id")


def _slot(draw: Column, source_rows: Column) -> Column:
    """The slot of its source in which a document stands."""
    return F.floor((F.shiftrightunsigned(draw, 11) / F.lit(float(2**53))) * F.ceil(source_rows / SLOT_ROWS))


def _queue(docs: DataFrame, folder: str, max_repeats: int) -> DataFrame:
    """Each document's place in its source (slot, draw), its finishing time and how often it is taken."""
    spark = docs.sparkSession
    docs.select("doc_id", "source", word_count().alias("size"), _draw().alias("draw")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    sources = cyclic_weights(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")))
    targets = source_targets(sources, max_repeats).withColumnRenamed("source", "_source")
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "slot", _slot(F.col("draw"), F.col("source_rows")))
    _running(placed, ["source"], "slot", ["draw", "doc_id", "size"], "size", "reached").write.parquet(f"{folder}/queue")
    queue = spark.read.parquet(f"{folder}/queue")

    def finish(turn: Column | int) -> Column:
        return F.when(F.col("target") > 0, (turn * F.col("source_size") + F.col("reached")) / F.col("target"))

    budget, rows = queue.agg(F.sum("size"), F.count("*")).first()
    copies = queue.where("size > 0").select(
        "size", F.explode(F.array(*(finish(t) for t in range(max_repeats)))).alias("finish")).where("finish < 2")
    copies = copies.withColumn("slot", F.floor(F.col("finish") * F.lit(rows // SLOT_ROWS + 1))).withColumn("all", F.lit(0))
    sums = copies.groupBy("slot").agg(F.sum("size").alias("size")).withColumn(
        "upto", F.sum("size").over(Window.orderBy("slot")))
    last = sums.where(F.col("upto") > F.lit(budget or 0)).orderBy("slot").first()
    stop = float("inf")
    if last:
        order = Window.orderBy("finish", "size")
        stop = copies.where(F.col("slot") == last["slot"]).withColumn(
            "upto", F.sum("size").over(order) + F.lit(last["upto"] - last["size"])).where(
            F.col("upto") <= F.lit(budget)).agg(F.max("finish")).first()[0]
        stop = last["slot"] / (rows // SLOT_ROWS + 1) if stop is None else stop
    taken = sum((F.coalesce(finish(t) <= F.lit(stop), F.lit(False)).cast("int") for t in range(max_repeats)), F.lit(0))
    return queue.withColumn("copies", taken).withColumn("finish_time", finish(0))


def mix_plan(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted), copies and finish_time (of the first copy), in order of finishing
    time. The same rows give the same plan in every run. Empty and NULL texts have
    size 0 and take nothing; NULL is a source like any other; repeated rows count each.
    """
    queue = _queue(docs, run_dir(docs.sparkSession, "source-mix"), max_repeats)
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", "finish_time").orderBy("finish_time", "doc_id")


def mixed_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, all columns, each as often as it is taken.

    ``docs`` has each doc_id once. Copies never increase along a source's queue, so the last place
    that is taken once, twice and so on tells every document's copies. Only these few places per
    source meet the documents, and the texts are not shuffled.
    """
    folder = run_dir(docs.sparkSession, "source-mix")
    place = F.struct("slot", "draw", "doc_id")
    ends = _queue(docs, folder, max_repeats).groupBy("source").agg(
        F.first("source_rows").alias("source_rows"),
        *[F.max(F.when(F.col("copies") > t, place)).alias(f"end_{t}") for t in range(max_repeats)])
    # Stored, so that Spark knows how small the table is when it plans the join.
    ends.select(F.struct("*").alias("_ends")).write.parquet(f"{folder}/ends")
    ends = docs.sparkSession.read.parquet(f"{folder}/ends")
    here = F.struct(_slot(_draw(), F.col("_ends.source_rows")).alias("slot"), _draw().alias("draw"), "doc_id")
    copies = sum((F.coalesce(here <= F.col(f"_ends.end_{t}"), F.lit(False)).cast("int") for t in range(max_repeats)),
                 F.lit(0))
    return docs.join(ends, docs["source"].eqNullSafe(F.col("_ends.source"))).select(
        *docs.columns, F.explode(F.array_repeat(F.lit(1), copies)).alias("_turn")).drop("_turn")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents, with sources weighing 1, 2, 3, repeating."""
    return mix_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
