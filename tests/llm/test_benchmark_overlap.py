"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tablesmith.llm import benchmark_overlap as overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_report(text: str | None, items: list[tuple[str, str]]) -> tuple:
    found = [*WORD.finditer(lower(text))]
    words = [m[0] for m in found]
    inside, names = set(), set()
    for name, item in items:
        parts = WORD.findall(lower(item))
        size = min(13, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                inside |= {*range(i, i + size)}
                names.add(name)
    spans = []
    for i in sorted(inside):
        if i - 1 in inside:
            spans[-1] = (spans[-1][0], found[i].end())
        else:
            spans.append((found[i].start(), found[i].end()))
    return len(words), len(inside), sorted(names), spans


def test_report_equals_plain_search(spark):
    rng = random.Random(2)
    pool = ["Éa", "the", "of", "x1", "ß", "ready", "go", "Up"]
    items = [(i, " ".join(rng.choices(pool, k=k))) for i, k in enumerate([1, 5, 13, 14, 40, 40, 90])]
    items += [(7, items[4][1]), (7, items[4][1]), (8, None), (None, "the of"), (9, "..."), (10, "Rare-word, once")]
    texts = [None, "", " . ", "rare WORD\nonce", "rare word", items[6][1], f"é {items[5][1]}! {items[5][1]}, no"]
    for _ in range(30):
        kept = rng.choice(items[1:7])[1].split()
        at = rng.randrange(len(kept))
        texts.append(" ".join(["other"] * 3 + kept[at : at + 25] + rng.choices(pool, k=6)))
    texts.append("filler " * 100_000 + items[3][1])
    rows = [(i, t, 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(str(i), t) for i, t in items if i is not None and t is not None]
    for row in overlap.benchmark_overlap(docs, benchmark).collect():
        got = row.n_words, row.n_hit, row["items"], [tuple(s) for s in row.spans]
        assert got == plain_report(texts[row.doc_id], named), texts[row.doc_id][:200]


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 6, 800), 0)
    text[300:500] = text[:200]
    index = overlap.FmIndex(text)
    windows = np.array([*np.lib.stride_tricks.sliding_window_view(text[:700], 5)[::7], [5, 5, 9, 1, 2]])
    lengths = np.resize([5, 3], len(windows))
    for window, size, low, high in zip(windows, lengths, *index.search(windows, lengths)):
        places = [i for i in range(len(text)) if np.array_equal(text[i : i + size], window[:size])]
        assert sorted(index.locate(np.arange(low, high))) == places


def test_small_shards_and_empty_inputs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SHARD_WORDS", 1)
    docs = spark.createDataFrame([(1, "a b c"), (2, "b"), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.n_words, r.n_hit) for r in overlap.benchmark_overlap(docs, none).collect()} == {(3, 0), (1, 0), (0, 0)}
    items = spark.createDataFrame([(1, "B C")], "item_id long, text string")
    assert {r.doc_id for r in overlap.without_contaminated(docs, items).collect()} == {2, 3}
    assert overlap.without_contaminated(docs.limit(0), items).count() == 0


def test_common_opening_of_many_items_is_located_once():
    """Memory grows with what the documents share, not with items times places."""
    import tracemalloc

    opening = " ".join(f"open{i}" for i in range(20))
    rows = [(f"i{i:05}", f"{opening} own{i} words{i}") for i in range(10_000)]
    phrases = overlap.Phrases.of(rows)
    texts = pa.array([f"{opening} and more"] * 40 + ["nothing shared", f"say {opening} own7 words7"])
    tracemalloc.start()
    found = overlap.find_overlap(texts, phrases)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(items) for items in found["items"].to_pylist()] == [10_000] * 40 + [0, 10_000]
    assert found["n_hit"].to_pylist() == [20] * 40 + [0, 22]
    assert peak < 200e6
