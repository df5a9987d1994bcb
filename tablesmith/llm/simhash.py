"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ in
a few bits. Two fingerprints that differ in at most four bits share at least
four of their eight bytes, position by position. The index therefore lists each
distinct fingerprint under triples of its positional bytes, chosen so that any
four shared bytes include one of the triples. Pairs that meet there are kept if
they share enough positional bytes, and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablesmith.llm.components import connected_components
from tablesmith.llm.text_arrays import releasing
from tablesmith.session import run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
#: Runs of more fingerprints than this are indexed by one more byte before pairs are compared.
LONG_RUN = 4096
#: A fingerprint is frequent if it has more than one in so many rows.
FREQUENT = 1000


def byte_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four of the eight positions contain one of them.

    The positions form three groups in a ring; a triple lies within one group,
    or has two positions in a group and one in the next. Four positions always hold one.
    """
    where = {p: g for g, group in enumerate(_GROUPS) for p in group}
    ring = ([0, 0, 1], [1, 1, 2], [0, 2, 2])
    return [t for t in combinations(range(8), 3) if len({*map(where.get, t)}) == 1 or [where[p] for p in t] in ring]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of the shingles' XXH64 values have it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, text_hash, fingerprint), all long, one for each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([*batch.columns[:2], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        releasing(scan), "doc_id long, text_hash long, fingerprint long")


def _roots(label: np.ndarray) -> np.ndarray:
    while not np.array_equal(label, jumped := label[label]):
        label = jumped
    return label


def link_run(prints: np.ndarray, used: tuple[int, ...], max_bits: int) -> np.ndarray:
    """For fingerprints that share the bytes ``used``, the index of the first one each is connected to.

    Long runs are cut by each further byte position in turn: at most four of the
    other bytes can differ, so a near pair shares one of the five. That cut is
    made once; shorter runs compare each fingerprint with all that follow.
    """
    label = np.arange(len(prints))
    if len(prints) > LONG_RUN and len(used) == 3 and max_bits < 5:
        for position in set(range(8)) - {*used}:
            values = (prints >> np.uint64(8 * position)) & np.uint64(255)
            order = np.argsort(values, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
                label = _union(label, part, part[link_run(prints[part], (*used, position), max_bits)])
        return label
    least_shared = 8 - max_bits
    for i in range(len(prints) - 1):
        other = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        differing = prints[other] ^ prints[i]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        other = other[shared >= least_shared]
        other = other[np.bitwise_count(prints[other] ^ prints[i]) <= max_bits]
        if len(other):
            label = _union(label, np.full(len(other), i), other)
    return label


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        label = label.copy()
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        label = _roots(label)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ``node`` ids that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` values and their ``node`` ids. Within a
    list of the index only links that join two groups are returned, so a list of n
    fingerprints gives fewer than n rows, however many pairs are near.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index finds pairs that differ in at most four bits")

    def key(number: int, triple: tuple[int, ...]):
        value = F.lit(number)
        for position in triple:
            byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255).cast("long"))
            value = F.shiftleft(value.cast("long"), 8).bitwiseOR(byte)
        return value

    triples = byte_triples()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = tuple(np.array(c) for c in batch.columns)
            held.append(columns)
            if columns[0][0] == columns[0][-1] == held[0][0][0]:
                continue  # the run may go on
            rows = tuple(map(np.concatenate, zip(*held)))
            open_from = np.searchsorted(rows[0], rows[0][-1])
            held = [tuple(c[open_from:].copy() for c in rows)]
            yield links(*(c[:open_from] for c in rows))
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    def links(keys: np.ndarray, found: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        left, right = [], []
        for start, end in zip(*(x[ends - starts > 1] for x in (starts, ends))):
            label = link_run(found[start:end].view(np.uint64), triples[int(keys[start]) >> 24], max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            left.append(nodes[start:end][moved])
            right.append(nodes[start:end][label[moved]])
        join = lambda parts: pa.array(np.concatenate([*parts, np.empty(0, np.int64)]), pa.int64())
        return pa.record_batch([join(left), join(right)], ["a", "b"])

    listed = prints.select(
        F.explode(F.array(*(key(n, t) for n, t in enumerate(triples)))).alias("key"), "fingerprint", "node")
    return listed.repartition("key").sortWithinPartitions("key").mapInArrow(releasing(scan), "a long, b long").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``with_fingerprints`` and the ``component`` of each row, named by its smallest doc_id (or a fingerprint, if it has none)."""
    spark = docs.sparkSession
    path = run_dir(spark, "simhash")
    with_fingerprints(docs, shingle_words).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    prints.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    roots = connected_components(near_links(prints.select("fingerprint", "node"), max_bits))
    linked = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("component"))
    linked.join(smallest, "root").select("fingerprint", "n", "root", "component").write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    # Fingerprints with over a thousandth of all rows are fewer than a thousand: their rows stay where they are.
    frequent = groups.where(F.col("n") * FREQUENT > rows.count()).drop("n")
    others = rows.join(F.broadcast(frequent.select("fingerprint")), "fingerprint", "left_anti").join(groups.drop("n"), "fingerprint")
    return others.unionByName(rows.join(F.broadcast(frequent), "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group (NULL if none of its rows has one). Texts that are NULL, empty or
    white space have fingerprint zero and form groups like any other. Rows that
    repeat a doc_id each get a row. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, all columns: the one with the smallest doc_id, rows without one last.

    Texts that are no near copies of each other all stay, whatever their doc_id. Only the keys of the rows that go, and rows
    that repeat both doc_id and text, are compared with the documents.
    """
    path, spark = run_dir(docs.sparkSession, "one-of-each-group"), docs.sparkSession
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    keys = _grouped(docs, shingle_words, max_bits).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    keys.write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    kept = keys.groupBy("root").agg(F.min(order).alias("kept"))
    keys.join(kept, "root").select("doc_id", "text_hash", "n", (order == F.col("kept")).alias("stays")).where("NOT stays OR n > 1").write.parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "stays")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    repeated = docs.join(known.where("stays"), same, "left_semi")
    return docs.join(known, same, "left_anti").unionByName(
        repeated.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).select(docs.columns))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
