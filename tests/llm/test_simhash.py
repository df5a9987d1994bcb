"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablesmith.llm import simhash
from tablesmith.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_any_four_positions_hold_a_triple():
    triples = [set(t) for t in simhash.byte_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "Two words", "É à", "a b c d", "A B\tC D"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([30, 200, 700]))
        for _ in range(rng.choice([1, 4])):
            texts.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(len(words))] = "changed"
    texts.append("long " * 50_000)
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int").repartition(5)
    prints = {i: plain_fingerprint(t or "") for i, t, *_ in rows}
    expected = plain_groups(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(rows) - 10


def test_long_runs_find_every_link():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 40, 6000)] ^ (np.uint64(1) << rng.integers(24, 64, 6000, dtype=np.uint64))
                       ^ (np.uint64(1) << rng.integers(24, 64, 6000, dtype=np.uint64)))
    prints = np.unique(prints & ~np.uint64(0xFFFFFF) | np.uint64(7))
    whole = simhash.link_run(prints, (0, 1, 2), 4)
    simhash_limit, simhash.LONG_RUN = simhash.LONG_RUN, 500
    try:
        cut = simhash.link_run(prints, (0, 1, 2), 4)
    finally:
        simhash.LONG_RUN = simhash_limit
    assert np.array_equal(whole, cut)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d")], schema)).collect()
    assert len(rows) == 3 and {r.component_id for r in rows} == {1}


def test_wide_bit_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1, 1)], "fingerprint long, node long"), max_bits=5)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 10) for i in range(11, 201)} | {(500, 400)}


def test_one_row_of_each_group_stays(spark):
    """Different texts stay even if they share a doc_id or have none."""
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(7, a, 1), (7, a, 2), (7, b, 3), (None, c, 4), (None, c, 5), (None, d, 6), (2, d, 7), (5, d.upper(), 8), (9, e, 9), (1, None, 10), (3, "", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    found = sorted(simhash.one_of_each_group(docs).collect(), key=lambda r: r.n)
    assert [r.text for r in found if r.n > 2] == [b, *([c] if found[2].n in (4, 5) else []), d, e, None]
    assert {(r.doc_id, r.text) for r in found} == {(7, a), (7, b), (None, c), (2, d), (9, e), (1, None)} and len(found) == 6


def test_job_equals_plain_groups(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, odd_dir).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
