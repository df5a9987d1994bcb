"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for one sequence of turns that at least one conversation begins with. Nodes are
found by grouping the running hashes of all conversations, and totals over subtrees come from
``subtree_totals``. A conversation of any length and an opening shared by any number of
conversations are spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.subtree_totals import subtree_totals
from tablesmith.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation, and ids in a list, that one row group of a task holds at once, as powers of two.
_TURNS_LOG, _IDS_LOG = 10, 12
_PARTITION_LOG = 33  # Spark's increasing ids hold the number of the partition above this bit
_PREFIX = ["depth", "a", "b"]


def number_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """Each conversation's turns with their ``position``, from 1: rows (conv_id, position, columns).

    ``columns`` are made from ``role`` and ``text``, where NULL counts as empty. Turns are ordered by number, NULL
    first, then by role and text. Rows without a conv_id are left out.
    """
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "numbered-turns")
    order = ["conv_id", "turn", "role", "text", "row"]
    turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                 F.monotonically_increasing_id().alias("row")).where("conv_id IS NOT NULL").repartitionByRange(*order) \
        .sortWithinPartitions(*order).select("conv_id", F.monotonically_increasing_id().alias("place"),
                                             *[c.alias(name) for name, c in columns.items()]).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("place", _PARTITION_LOG))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(starts, ["conv_id", "part"]).select("conv_id", (F.col("place") + F.col("shift")).alias("position"), *columns)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, its depth and hash (a, b), its parent's hash and the words of its last turn."""
    both = {name: F.xxhash64(F.lit(seed), "role", "text") for seed, name in enumerate("ab")}
    numbered = number_turns(turns, **both, words=F.regexp_count("text", F.lit(WORD)).cast("long"))
    steps = numbered.select("conv_id", F.col("position").alias("depth"), F.shiftright("position", _TURNS_LOG).alias("block"), "words",
                            *[F.xxhash64("position", name).alias(f"step_{name}") for name in both])
    # Running hashes within blocks of turns, and then those of the blocks before.
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(*[F.bit_xor(f"step_{n}").alias(n) for n in both]).select(
        "conv_id", "block", *[F.bit_xor(n).over(earlier).alias(f"before_{n}") for n in both]).where("block > 0")
    reached = steps.withColumns({n: F.bit_xor(f"step_{n}").over(within) for n in both}).join(blocks, ["conv_id", "block"], "left")
    full = {n: F.col(n).bitwiseXOR(F.coalesce(f"before_{n}", F.lit(0).cast("long"))) for n in both}
    return reached.select("conv_id", "depth", "words", *[c.alias(n) for n, c in full.items()],
                          *[c.bitwiseXOR(F.col(f"step_{n}")).alias(f"parent_{n}") for n, c in full.items()])


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids, joined by commas, that end at each prefix. Lists are joined in blocks and hashed as they come."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for first in range(0, batch.num_rows, 1024)
                for row in zip(*(c.to_pylist() for c in batch.slice(first, 1024).columns)))
        held: list[tuple] = []
        for key, group in groupby(rows, key=lambda row: row[:3]):
            total = hashlib.sha256(next(group)[4].encode())
            for row in group:
                total.update(b"," + row[4].encode())
            held.append((*key, total.hexdigest()))
            if len(held) == 10_000:
                yield _digest_batch(held)
                held = []
        yield _digest_batch(held)

    listed = ends.groupBy(*_PREFIX, F.shiftright("conv_id", _IDS_LOG).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return listed.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "block").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(name, pa.int64()) for name in _PREFIX] + [("ends_sha256", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    A node is named by the smallest conv_id that begins with it and its ``depth`` in turns; the root, depth 0, holds all
    conversations. Further columns: parent_conv_id (NULL for the root), n_convs (conversations that begin with it), n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (words that need not be read again if each node of the subtree
    is read once) and ends_sha256 (digest of the ids that end here, ascending and joined by commas).
    ``conversations`` lists further conv_ids, whose conversations may have no turns. Without any conversation the result is empty.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-trie")
    _prefixes(turns).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    zero = F.lit(0).cast("long")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("last")).select("conv_id", *[F.col(f"last.{c}") for c in _PREFIX])
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        without = listed.join(last, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in _PREFIX])
        last = last.unionAll(without)
    last.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")

    nodes = prefixes.groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                           F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in _PREFIX], "conv_id", "n_convs", zero.alias("words"), zero.alias("parent_a"), zero.alias("parent_b"))
    nodes.unionAll(root).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").write.parquet(f"{folder}/tree")
    tree = spark.read.parquet(f"{folder}/tree")

    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
    totals = subtree_totals(counted.select(
        "node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return counted.join(totals, "node").join(_id_digests(ends), _PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix trie of all conversations as they are stored."""
    return prefix_trie(spark.read.parquet(f"{source_dir}/conversations.parquet"))
