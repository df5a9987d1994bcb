"""The language model against its definition, and its promises."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablesmith.llm import kneser_ney

ORDER = 3


def plain_model(texts: list[str]):
    """Modified Kneser-Ney by its definition, over tuples of bytes."""
    stream = lambda t: [0xFF] * (ORDER - 1) + [*t.lower().encode()] + [0xFE]
    counts = {ORDER: Counter(tuple(s[i : i + ORDER]) for s in map(stream, texts) for i in range(len(s) - ORDER + 1))}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    followers = {k: defaultdict(list) for k in counts}
    taken = {}
    for size, grams in counts.items():
        taken[size] = kneser_ney.discounts(*(sum(n == i for n in grams.values()) for i in (1, 2, 3, 4)))
        for gram, n in grams.items():
            followers[size][gram[:-1]].append(n)

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / 256
        size, ns = len(gram), followers[len(gram)][gram[:-1]]
        lower = chance(gram[1:])
        if not ns:
            return lower
        cut = lambda n: taken[size][min(n, 3) - 1]
        n = counts[size][gram]
        return ((n - cut(n) if n else 0) + sum(map(cut, ns)) * lower) / sum(ns)

    return chance, lambda t: sum(math.log10(chance(tuple(s[i : i + ORDER]))) for s in [stream(t)] for i in range(len(s) - ORDER + 1))


def test_discounts_follow_the_counts():
    assert kneser_ney.discounts(40, 10, 5, 2) == pytest.approx([1 - 2 * 10 / 60, 2 - 3 * (40 / 60) * 0.5, 3 - 4 * (40 / 60) * 0.4])


def test_scores_equal_the_definition(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcé ", [5, 3, 1, 1, 3], k=rng.randint(0, 40))) for _ in range(60)]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), ORDER)
    chance, score = plain_model(texts)
    assert sum(chance((97, 98, last)) for last in range(256)) == pytest.approx(1)
    test = ["", "abc", "Zebra", "a b\té", *texts[:9]]
    piece, = kneser_ney.text_slices(pa.array(test))
    expected = [score(t.replace("\t", " ")) for t in test]
    assert np.allclose(kneser_ney.text_scores(model, piece, ORDER), expected)


def test_word_statistics_and_odd_rows(spark):
    schema = "doc_id long, text string, score int"
    train = [(1, "the cat\nsat", 0), (2, None, 0), (2, "The  CAT", 0), (3, "", 0)]
    docs = spark.createDataFrame([(7, "the dog", 0), (8, None, 0), (8, "word " * 300_000, 0)], schema)
    rows = sorted(kneser_ney.score_texts(docs, spark.createDataFrame(train, schema)).collect())
    total, kinds = 5 + 4, 4
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(7, 3, 2, 9), (8, 1, 1, 9), (8, 300_001, 1, 9)]
    logs = [math.log10((c + 1) / (total + kinds + 1)) for c in (2, 0, 4)]
    assert rows[0].base_score == pytest.approx(sum(logs)) and rows[1].base_score == pytest.approx(logs[2])
    assert all(r.score < 0 for r in rows)
    empty = docs.limit(0)
    assert kneser_ney.score_texts(empty, docs).count() == 0
    assert kneser_ney.score_texts(docs, empty).where("n_known > 0 or score >= 0").count() == 0
