"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts counts which byte follows which
three, two, one or no bytes. A text's code length under a language is the
number of bits that its tree needs for the text: a byte that a context has not seen
costs an escape, and the next shorter context tries. The language with the
shortest code wins. The trees are counted on a bounded sample and then frozen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.text_arrays import Slice, byte_grams, releasing, text_slices

#: Bytes in a context and the one that follows it.
GRAM_BYTES = 4
#: Labelled documents to learn from, for each language, about.
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"
#: Bits that a text's code may be longer than its bytes and still count as a known language.
DOUBT_BITS = 64
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def grams(piece: Slice) -> np.ndarray:
    """Each byte of the slice with the three before it, as one number; before a text lie spaces."""
    return byte_grams(piece.lower(), GRAM_BYTES, before=32)


@dataclass
class ContextTrees:
    """Code lengths in bits, as one row for each known gram and one column for each language.

    ``costs[k]`` is for grams of k + 1 bytes with sorted ``keys[k]``; ``escapes[k]``
    is the cost of leaving a context of k bytes, with sorted ``contexts[k]``.
    """

    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def of(cls, counts: pd.DataFrame) -> ContextTrees:
        """Build the trees from counts of whole grams: columns lang, gram, n."""
        languages = sorted(counts["lang"].unique())
        column = np.searchsorted(languages, counts["lang"])
        tree = cls(languages, [], [], [], [])
        for size in range(1, GRAM_BYTES + 1):
            gram = counts["gram"].to_numpy(np.int64) & (256**size - 1)
            keys, at = np.unique(gram, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, column), counts["n"].to_numpy())
            contexts, above = np.unique(keys >> 8 << 8 if size > 1 else keys * 0, return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, above, seen)
            np.add.at(kinds, above, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                costs = np.log2((total + kinds)[above] / seen)
            shorter = tree.cost(keys, size - 1)
            tree.keys.append(keys)
            tree.costs.append(np.where(seen > 0, costs, escapes[above] + shorter))
            tree.contexts.append(contexts)
            tree.escapes.append(escapes)
        return tree

    def cost(self, grams: np.ndarray, size: int = GRAM_BYTES) -> np.ndarray:
        """Bits for the last byte of each gram under each language, from contexts of up to ``size`` - 1 bytes."""
        if size == 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        grams = grams & (256**size - 1)
        at = np.minimum(np.searchsorted(self.keys[size - 1], grams), len(self.keys[size - 1]) - 1)
        out = self.costs[size - 1][at]
        new = np.flatnonzero(self.keys[size - 1][at] != grams)
        if len(new):
            context = grams[new] >> 8 << 8
            known = self.contexts[size - 1]
            above = np.minimum(np.searchsorted(known, context), len(known) - 1)
            left = np.where((known[above] == context)[:, None], self.escapes[size - 1][above], 0)
            out[new] = left + self.cost(grams[new], size - 1)
        return out

    def bits(self, piece: Slice) -> np.ndarray:
        """The code length of each text of the slice under each language."""
        codes, distinct = pd.factorize(grams(piece))
        costs = self.cost(distinct.astype(np.int64))
        text = np.repeat(np.arange(piece.size), np.diff(piece.bounds))
        return np.stack([np.bincount(text, costs[codes, i], piece.size) for i in range(len(self.languages))], 1)


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Count the trees on about ``sample_per_language`` documents of each language, chosen by a hash of doc_id.

    ``labelled`` has doc_id, text and lang. Rows without a text or a language are left out; without others, there are no trees.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    sizes = labelled.groupBy("lang").count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(11), "doc_id"), 11) / F.lit(float(2**53))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < sample_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for language in np.unique(languages.astype(str)):
                for piece in text_slices(batch.column(1).filter(pa.array(languages == language))):
                    found, n = np.unique(grams(piece), return_counts=True)
                    yield pa.record_batch({"lang": [language] * len(found), "gram": found.astype(np.int64), "n": n})

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.of(counts) if len(counts) else None


def with_letters(piece: Slice) -> np.ndarray:
    """Which texts of the slice have a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[piece.data])])
    readable = np.diff(ascii_letters[piece.bounds]) > 0
    for row in np.flatnonzero(~readable):
        readable[row] = any(map(str.isalpha, piece.data[piece.bounds[row] : piece.bounds[row + 1]].tobytes().decode()))
    return readable


def predict(texts: pa.Array, trees: ContextTrees | None) -> tuple[list[str], np.ndarray]:
    """The language and its probability for each text; see ``identify_languages``."""
    names, scores = [], [np.empty(0)]
    for piece in text_slices(texts):
        readable = with_letters(piece) & (trees is not None)
        bits = trees.bits(piece) if trees else np.zeros((piece.size, 1))
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        names += [trees.languages[b] if ok else UNDETERMINED for b, ok in zip(bits.argmin(axis=1), readable)]
        scores.append(np.where(readable, share, 0.0))
    return names, np.concatenate(scores)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Rows (doc_id, lang_pred, score), one for each row of ``docs``.

    ``score`` is the probability of the language if all are equally likely at first. Texts
    that are NULL or have no letter are ``und`` with score 0, and so is every text if ``trees`` is None.
    Equal code lengths go to the first language in code point order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(1), sent.value)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(scan), "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the languages.

    A text goes if it has no letter, or if no language's code for it is shorter than its plain bytes; a text of a few words is given the
    benefit of the doubt. Without trees, every text with a letter stays.
    """
    sent, at = docs.sparkSession.sparkContext.broadcast(trees), docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.empty(0, bool)]
            for piece in text_slices(batch.column(at)):
                known = with_letters(piece)
                if sent.value:
                    known &= sent.value.bits(piece).min(axis=1) < 8 * np.diff(piece.bounds) + DOUBT_BITS
                kept.append(known)
            yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(releasing(scan), docs.schema)


def held_out():
    """A fixed quarter of the documents that is never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    trees = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
