"""Reject documents by simple counts and by perplexity bands for each language.

Two language models, each counted on half of the documents, give the texts of the other half a
perplexity per byte, so no text is judged by a model that has learnt it. Text far
more surprising than others of its language is noise, and text far less surprising is
boilerplate or repetition. The bands lie three interquartile ranges outside the quartiles of
the logarithm, so they adapt to each language and leave ordinary documents alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import kneser_ney
from tablesmith.llm.storage import SortedArrays
from tablesmith.llm.text_arrays import WHITE_SPACE, Slice, mix, owners, text_slices
from tablesmith.session import run_dir

ORDER = 5
BAND_WIDTH = 3.0
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _times_seen(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    own = mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, at, n = np.unique(own, return_inverse=True, return_counts=True)
    return n[at]


def count_rules(piece: Slice) -> np.ndarray:
    """The columns of ``COUNTS`` for each text of the slice."""
    inside = ~WHITE_SPACE[piece.data]
    starts, ends, before = piece.spans(inside)
    text = owners(before)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[piece.bounds])
    words = piece.hashes(starts, ends)
    windows = np.flatnonzero(text[2:] == text[:-2])
    keys = mix(mix(mix(words[windows]) + words[windows + 1]) + words[windows + 2])
    again = windows[_times_seen(keys, text[windows]) > 1]
    repeated = np.zeros(len(words), bool)
    for offset in range(3):
        repeated[again + offset] = True
    line_starts, line_ends, lines_before = piece.spans(piece.data != 10)
    filled = np.concatenate([[0], np.cumsum(inside)])
    filled = filled[line_ends] > filled[line_starts]
    owner = owners(lines_before)[filled]
    lines = piece.hashes(line_starts[filled], line_ends[filled])
    distinct = np.bincount(owner, 1 / _times_seen(lines, owner), piece.size)
    return np.stack([np.diff(before), per_text(inside & ((piece.data & 0xC0) != 0x80)), per_text(_SYMBOL[piece.data]),
                     np.bincount(owner, minlength=piece.size) - np.rint(distinct),
                     np.bincount(text[repeated], minlength=piece.size)], 1).astype(np.int64)


def text_half(text: str = "text") -> Column:
    """0 or 1 for each text; texts that the model reads alike are in the same half."""
    as_read = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\v\f\r", " " * 5)
    return F.pmod(F.xxhash64(as_read), F.lit(2)).cast("int")


def measure(docs: DataFrame, models: list[SortedArrays | None]) -> DataFrame:
    """Rows (doc_id, lang, counts, surprise): surprise is the log10 perplexity per byte under the model of the text's half."""
    sent = docs.sparkSession.sparkContext.broadcast([model or SortedArrays("", []) for model in models])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            for half, model in enumerate(sent.value):
                batch = mixed.filter(pc.equal(mixed.column(3), half))
                counts, surprise = [np.empty((0, len(COUNTS)), np.int64)], [np.empty(0)]
                for piece in text_slices(batch.column(2)):
                    counts.append(count_rules(piece))
                    surprise.append(-kneser_ney.text_scores(model, piece, ORDER) / (np.diff(piece.bounds) + 1))
                yield pa.record_batch([*batch.columns[:2], *map(pa.array, np.concatenate(counts).T.copy()),
                                       pa.array(np.concatenate(surprise))], ["doc_id", "lang", *COUNTS, "surprise"])

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "lang", "text", text_half()).mapInArrow(
        scan, f"doc_id long, lang string, {columns}, surprise double")


def apply_rules(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, lang).

    Returns the counts, ``base_failed`` (under 50 words, or over half of the words in repeated
    three-word windows), ``kept`` and ``surprise``. Texts that fail the base rules do not shape the bands.
    NULL texts have no words; rows without a language share bands of their own.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "quality-rules")
    measure(docs, [kneser_ney.train(docs.where(text_half() == other), ORDER) for other in (1, 0)]).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).write.parquet(path)
    rows = spark.read.parquet(path)
    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 1000)
    bands = rows.where("not base_failed").groupBy(F.col("lang").alias("band")).agg(quartiles.alias("q")).select(
        "band", (F.col("q")[0] - band_width * (F.col("q")[1] - F.col("q")[0])).alias("low"),
        (F.col("q")[1] + band_width * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    inside = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return rows.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "surprise")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for all documents."""
    return apply_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
