"""Interpolated modified Kneser-Ney language model over bytes, and word statistics beside it.

Spark counts the byte n-grams of all training texts. The highest order keeps these
counts; each lower order counts how many different bytes come before a gram. Three
discounts an order, from the numbers of grams seen once to four times, leave
probability for bytes that a context has not seen. All orders share one table of
sorted 64-bit keys that workers map into memory.

The model reads a text as its bytes with A-Z in lower case and white space as spaces,
then one end. Every text therefore has a probability, with no unknown words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.storage import SortedArrays, write_sorted_arrays
from tablesmith.llm.text_arrays import WHITE_SPACE, Slice, byte_grams, text_slices
from tablesmith.session import run_dir

ORDER = 6
#: Bytes that UTF-8 never uses.
_START, _END = 0xFF, 0xFE
_SYMBOLS = 256
_AS_SPACE = np.where(WHITE_SPACE, np.uint8(32), np.arange(256, dtype=np.uint8))
#: Above a gram's bytes its key has the number of bytes, plus 8 for a context's backoff weight.
_TAG = 56
_END_WORD = 1


def closed_grams(piece: Slice, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams of each text with its end, and the text that each belongs to."""
    data = np.insert(_AS_SPACE[piece.lower().data], piece.bounds[1:], _END)
    bounds = piece.bounds + np.arange(len(piece.bounds))
    return byte_grams(Slice(data, bounds), order, _START), np.repeat(np.arange(piece.size), np.diff(bounds))


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """How often each gram of ``order`` bytes occurs: rows (gram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[pd.Series] = []
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                found, n = np.unique(closed_grams(piece, order)[0], return_counts=True)
                total.append(pd.Series(n, found))
                if len(total) == 16:
                    total = [pd.concat(total).groupby(level=0).sum()]
                    if len(total[0]) > 1_000_000:
                        yield _rows(total.pop())
        if total:
            yield _rows(pd.concat(total).groupby(level=0).sum())

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _rows(counts: pd.Series) -> pa.RecordBatch:
    return pa.record_batch([pa.array(counts.index.to_numpy(np.int64)), pa.array(counts.to_numpy(np.int64))], ["gram", "n"])


def discounts(ones: int, twos: int, threes: int, fours: int) -> list[float]:
    """What to take from counts of one, two, and three or more; half of one if too few grams tell."""
    if not ones or not twos:
        return [0.5, 0.5, 0.5]
    base, seen = ones / (ones + 2 * twos), (ones, twos, threes, fours)
    return [min(max(i + 1 - (i + 2) * base * seen[i + 1] / seen[i], 0.05), i + 0.95) if seen[i] else 0.5 for i in range(3)]


def train(texts: DataFrame, order: int = ORDER) -> SortedArrays | None:
    """Count and store the model of the ``text`` column; None if there are no rows."""
    spark = texts.sparkSession
    folder = run_dir(spark, "kneser-ney")
    count_grams(texts, order).write.parquet(f"{folder}/{order}")
    parts = []
    for size in range(order, 0, -1):
        level = spark.read.parquet(f"{folder}/{size}")
        seen = level.where("n < 5").groupBy("n").count().collect()
        by_count = {r["n"]: r["count"] for r in seen}
        taken = discounts(*(by_count.get(i, 0) for i in (1, 2, 3, 4)))
        discount = F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])
        context = F.shiftright("gram", 8)
        together = Window.partitionBy("context")
        scored = level.withColumn("context", context).withColumn("d", discount).withColumn(
            "total", F.sum("n").over(together)).withColumn("left", F.sum("d").over(together) / F.col("total"))
        tagged = lambda value, tag: F.col(value).bitwiseOR(F.lit(tag << _TAG))
        parts.append(scored.select(tagged("gram", size).alias("key"), ((F.col("n") - F.col("d")) / F.col("total")).alias("value")))
        parts.append(scored.groupBy("context").agg(F.first("left").alias("value")).select(tagged("context", size + 8), "value"))
        if size > 1:
            level.groupBy(F.col("gram").bitwiseAND(F.lit(256 ** (size - 1) - 1)).alias("gram")).agg(
                F.count("*").alias("n")).write.parquet(f"{folder}/{size - 1}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    model = write_sorted_arrays(rows)
    return model if model.files else None


def gram_scores(model: SortedArrays, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The log10 probability of the last byte of each gram after the others."""
    chance = np.full(len(grams), 1 / _SYMBOLS)
    for size in range(1, order + 1):
        keys, at = np.unique(grams & (256**size - 1), return_inverse=True)
        contexts, above = np.unique(keys >> 8, return_inverse=True)
        own = model.find(keys | size << _TAG, 0.0)
        left = model.find(contexts | (size + 8) << _TAG, 1.0)
        chance = own[at] + left[above][at] * chance
    return np.log10(chance)


def text_scores(model: SortedArrays, piece: Slice, order: int = ORDER) -> np.ndarray:
    """The log10 probability of each text of the slice."""
    grams, text = closed_grams(piece, order)
    codes, distinct = pd.factorize(grams)
    return np.bincount(text, gram_scores(model, distinct, order)[codes], piece.size)


def word_keys(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit key for each lower-case word and each text's end, and the text that each belongs to."""
    lower = piece.lower()
    starts, ends, before = lower.words()
    keys = (lower.hashes(starts, ends) >> np.uint64(1)).astype(np.int64)
    return np.insert(keys, before[1:], _END_WORD), np.repeat(np.arange(piece.size), np.diff(before) + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, by key, occurs in the ``text`` column, the end of a text among them: rows (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64), *(word_keys(piece)[0] for piece in text_slices(batch.column(0)))]
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(words), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each text of ``docs`` under a model of ``training``.

    Returns, for each row of ``docs``: doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (log10 probability under word counts plus
    one) and score (under the Kneser-Ney model). NULL counts as an empty text. Without training rows every byte is equally likely.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "word-counts")
    count_words(training).write.parquet(folder)
    counts = spark.read.parquet(folder)
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = write_sorted_arrays(counts)
    sent = spark.sparkContext.broadcast((words, train(training) or SortedArrays(folder, [])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = sent.value
        for batch in batches:
            rows = [np.empty((0, 4))]
            for piece in text_slices(batch.column(1)):
                keys, text = word_keys(piece)
                distinct, at = np.unique(keys, return_inverse=True)
                n = words.find(distinct, 0.0)
                base = np.log10((n + 1) / (total + kinds + 1))
                sums = (np.bincount(text, values, piece.size) for values in (None, (n > 0)[at], base[at]))
                rows.append(np.stack([*sums, text_scores(model, piece)], 1))
            n_tokens, n_known, base_score, scores = np.concatenate(rows).T
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(batch.num_rows, total), "base_score": base_score, "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of all documents under a model of six sevenths of them; the others are held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
