"""Find passages of benchmark items in training documents with an FM-index per shard.

A window is 13 consecutive words of a benchmark item, or a whole shorter item. Words
that no item uses cannot be part of a window, so a task keeps only the runs of
item words that are long enough to hold one. These runs form a shard. Its index
finds the windows by backward search over the ranks of a wavelet tree, and
their places by sampled suffix positions. Overlapping places merge into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.text_arrays import Slice, gather, mix, owners, releasing, text_slices

WINDOW_WORDS = 13
#: Benchmark text is sent to every task, so its size is checked: about 50 million words.
MAX_BENCHMARK_BYTES = 300_000_000
#: Item words per index; one long text may exceed it.
SHARD_WORDS = 1 << 18
WINDOWS_AT_ONCE = 1 << 16
_BREAK = 1  # stands between runs of words; 0 ends the shard
_SAMPLE = 8

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

REPORT_SCHEMA = ("doc_id long, n_words long, n_hit long, items array<string>, "
                 "spans array<struct<start:long,end:long>>")


class WaveletTree:
    """Counts of any symbol before any position, from one row of bits per bit of the symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1)
        self.ones = []
        for bit in self.bits:
            row = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(row, dtype=np.int32)]))
            symbols = np.concatenate([symbols[row == 0], symbols[row == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end position."""
        starts = np.zeros_like(ends)
        for bit, ones in zip(self.bits, self.ones):
            zeros, up = len(ones) - 1 - ones[-1], (symbols >> bit) & 1 == 1
            starts = np.where(up, zeros + ones[starts], starts - ones[starts])
            ends = np.where(up, zeros + ones[ends], ends - ones[ends])
        return ends - starts


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size, step = len(symbols), 1
    while True:
        key = rank * (size + 1)
        key[: size - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == size - 1 or step * 2 >= size:
            return order
        step *= 2


class FmIndex:
    """Search and locate word sequences in a shard, given as symbols over 0 that end with one 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.sampled = order % _SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, a row of symbols of which the first ``lengths`` count, its range of suffixes."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last))
        known = len(self.before) - 1
        for step in range(windows.shape[1]):
            on = np.flatnonzero((step < lengths) & (low < high))
            symbol = windows[on, lengths[on] - 1 - step]
            high[on[symbol >= known]] = 0
            on, symbol = on[symbol < known], symbol[symbol < known]
            for bound in (low, high):
                bound[on] = self.before[symbol] + self.tree.rank(symbol, bound[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the shard of the suffixes at ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.tree.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.samples[self.sample_rank[rows]] + steps


@dataclass
class Phrases:
    """Benchmark items as numbers: ``words`` has the sorted word hashes, ``items`` each item's word numbers from 2."""

    words: np.ndarray
    ids: list[str]
    items: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[str, str]]) -> Phrases:
        hashes = []
        for piece in text_slices(pa.array([text for _, text in rows], pa.string())):
            starts, ends, before = (lower := piece.lower()).spans(_WORD_BYTE[lower.data])
            hashes += np.split(lower.hashes(starts, ends), before[1:-1])
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        kept = [(i, np.searchsorted(known, h) + 2) for (i, _), h in zip(rows, hashes) if len(h)]
        return cls(known, [i for i, _ in kept], [w for _, w in kept])

    def shortest(self, window_words: int) -> int:
        return min([window_words, *map(len, self.items)])

    def windows(self, window_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of windows: their word numbers, lengths and item numbers."""
        rows, lengths, owner = [], [], []
        for number, item in enumerate(self.items):
            size = min(window_words, len(item))
            found = np.zeros((len(item) - size + 1, window_words), np.int64)
            found[:, :size] = np.lib.stride_tricks.sliding_window_view(item, size)
            rows.append(found)
            lengths.append(np.full(len(found), size))
            owner.append(np.full(len(found), number))
            if sum(map(len, rows)) >= WINDOWS_AT_ONCE:
                yield np.concatenate(rows), np.concatenate(lengths), np.concatenate(owner)
                rows, lengths, owner = [], [], []
        if rows:
            yield np.concatenate(rows), np.concatenate(lengths), np.concatenate(owner)


@dataclass
class Runs:
    """Item words of some texts that can hold a window: word number, text row, and place in code points."""

    word: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def long_runs(piece: Slice, phrases: Phrases, shortest: int) -> tuple[np.ndarray, Runs]:
    """The number of words of each text, and its runs of at least ``shortest`` item words, each after a break."""
    lower = piece.lower()
    starts, ends, before = lower.spans(_WORD_BYTE[lower.data])
    hashes = lower.hashes(starts, ends)
    at = np.searchsorted(phrases.words[:-1], hashes)
    known = phrases.words[at] == hashes if len(phrases.words) else np.zeros(len(hashes), bool)
    owner = owners(before)
    first = np.ones(len(known), bool)
    first[1:] = (owner[1:] != owner[:-1]) | ~known[:-1]
    run = np.cumsum(first & known)
    keep = np.flatnonzero(known & (np.bincount(run[known], minlength=1 + run[-1] if len(run) else 1)[run] >= shortest))
    if not len(keep):
        none = np.empty(0, np.int64)
        return np.diff(before), Runs(none, none, none, none)
    heads = np.flatnonzero(np.diff(run[keep], prepend=-1))
    points = lower.code_points()
    base = points[lower.bounds[owner[keep]]]
    put = lambda values, value: np.insert(values, heads, value)
    return np.diff(before), Runs(put(at[keep] + 2, _BREAK), put(owner[keep] + piece.first, -1),
                                 put(points[starts[keep]] - base, 0), put(points[ends[keep]] - base, 0))


def search_shard(runs: Runs, phrases: Phrases, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word of the shard is inside a window, and the distinct (text row, item number) pairs.

    Equal windows of many items, such as a common opening, are located once and only then given to their items.
    """
    index = FmIndex(np.append(runs.word, 0))
    cover = np.zeros(len(runs.word) + 1, np.int64)
    pairs = [np.empty((0, 2), np.int64)]
    for windows, lengths, owner in phrases.windows(window_words):
        group, first = equal_rows(windows, lengths)
        windows, lengths = windows[first], lengths[first]
        low, high = index.search(windows, lengths)
        found = np.repeat(np.arange(len(low)), high - low)
        if len(found):
            within = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            places = index.locate(low[found] + within)
            np.add.at(cover, places, 1)
            np.add.at(cover, places + lengths[found], -1)
            met = np.unique(np.stack([runs.row[places], found], 1), axis=0)
            by_group = np.argsort(group, kind="stable")
            ends = np.cumsum(np.bincount(group))
            items, reached = gather(owner[by_group], ends, met[:, 1], np.arange(1, len(met) + 1))
            pairs.append(np.unique(np.stack([np.repeat(met[:, 0], np.diff(reached, prepend=0)), items], 1), axis=0))
    return np.cumsum(cover)[:-1] > 0, np.unique(np.concatenate(pairs), axis=0)


def equal_rows(windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of equal windows that each window is in, and the first window of each group."""
    factors = np.random.default_rng(3).integers(1, 2**63, windows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    group, keys = pd.factorize(mix((mix(windows.astype(np.uint64) + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)) + lengths.astype(np.uint64))
    first = np.empty(len(keys), np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    return group, first


def collect_phrases(benchmark: DataFrame) -> Phrases:
    """The benchmark's items for sending to every task, once their size is checked.

    A benchmark of more than ``MAX_BENCHMARK_BYTES`` is an error: search for it in parts and join the reports.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; search for it in parts of at most "
                         f"{MAX_BENCHMARK_BYTES} bytes")
    return Phrases.of([tuple(row) for row in items.distinct().collect()])


def find_overlap(texts: pa.Array, phrases: Phrases, window_words: int = WINDOW_WORDS) -> pa.RecordBatch:
    """The columns of ``REPORT_SCHEMA`` but doc_id, for a batch of texts."""
    size = len(texts)
    n_words, hits, pairs, spans = [np.empty(0, np.int64)], np.zeros(size, np.int64), [np.empty((0, 2), np.int64)], {}
    shortest = phrases.shortest(window_words)
    waiting: list[Runs] = []

    def search() -> None:
        shard = Runs(*(np.concatenate([getattr(r, f) for r in waiting]) for f in ("word", "row", "start", "end")))
        waiting.clear()
        inside, met = search_shard(shard, phrases, window_words)
        np.add.at(hits, shard.row[inside], 1)
        pairs.append(met)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        for first, last in zip(edges[::2], edges[1::2] - 1):
            spans.setdefault(int(shard.row[first]), []).append(
                {"start": int(shard.start[first]), "end": int(shard.end[last])})

    for piece in text_slices(texts):
        counts, runs = long_runs(piece, phrases, shortest)
        n_words.append(counts)
        if len(runs.word):
            waiting.append(runs)
        if sum(len(r.word) for r in waiting) >= SHARD_WORDS:
            search()
    if waiting:
        search()
    names, number = np.unique(np.array(phrases.ids, object), return_inverse=True)
    met = np.concatenate(pairs)
    met[:, 1] = number[met[:, 1]]  # items may share an id; sorted as the ids are
    met = np.unique(met, axis=0)
    items = pa.ListArray.from_arrays(pa.array(np.searchsorted(met[:, 0], np.arange(size + 1)), pa.int32()),
                                     pa.array(names, pa.string()).take(pa.array(met[:, 1])))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.record_batch({
        "n_words": np.concatenate(n_words), "n_hit": hits, "items": items,
        "spans": pa.array([spans.get(r, []) for r in range(size)], pa.list_(span))})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Report what each document shares with the benchmark, in the columns of ``REPORT_SCHEMA``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. ``n_hit``
    counts the document's words inside any window, ``items`` lists the items whose
    windows occur, and ``spans`` are the merged passages to remove, in code points.
    NULL and empty texts have no words; items without words or without an id are not searched for.
    Each row of ``docs`` gives one row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(collect_phrases(benchmark))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_overlap(batch.column(1), sent.value, window_words)
            yield pa.record_batch([batch.column(0), *found.columns], ["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(scan), REPORT_SCHEMA)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, of which less than a twentieth of the words is benchmark text."""
    sent, at = docs.sparkSession.sparkContext.broadcast(collect_phrases(benchmark)), docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_overlap(batch.column(at), sent.value, window_words)
            n_words, n_hit = (np.asarray(found.column(i)) for i in (0, 1))
            yield batch.filter(pa.array((n_hit == 0) | (20 * n_hit < n_words), pa.bool_()))

    return docs.mapInArrow(releasing(scan), docs.schema)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and whether that is a twentieth or more."""
    report = benchmark_overlap(spark.read.parquet(f"{source_dir}/documents.parquet"),
                               spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans")
