"""Language identification on small texts in four invented vocabularies."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from tablesmith.llm import languages

SYLLABLES = {"aa": ["the", "ing", "sh", "wh"], "bb": ["eau", "que", "é", "oi"], "cc": ["sch", "ung", "ü", "ei"]}


def rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(count):
        name = rng.choice([*SYLLABLES])
        words = ["".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60))]
        out.append((i, " ".join(words), name, 1))
    return out


SCHEMA = "doc_id long, text string, lang string, score int"


def test_held_out_accuracy_and_odd_texts(spark):
    trees = languages.learn_languages(spark.createDataFrame([*rows(1, 200), (900, None, "aa", 0), (901, "zz", None, 0)], SCHEMA))
    assert trees.languages == ["aa", "bb", "cc"]
    test = rows(2, 100)
    odd = [(1000, None), (1001, ""), (1002, "12 !? \n ½ ² ٣"), (1003, "é"), (1004, "the " * 300_000), (1004, "the the")]
    docs = spark.createDataFrame([*test, *((i, t, None, None) for i, t in odd)], SCHEMA)
    found = [(r.doc_id, r.lang_pred, r.score) for r in languages.identify_languages(docs, trees).collect()]
    by_id = {i: (name, score) for i, name, score in found}
    assert len(found) == len(test) + len(odd)
    assert sum(by_id[i][0] == name for i, _, name, _ in test) >= 98
    assert all(0 <= score <= 1 for _, _, score in found)
    assert [by_id[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert by_id[1003][0] == "bb" and by_id[1004][0] == "aa"
    assert languages.in_known_language(docs, trees).count() == len(found) - 3


def plain_bits(text: bytes, training: list[bytes]) -> float:
    """The code length by its definition: the longest context that has seen the byte, after an escape from each longer one."""
    padded, total = b"   " + text.lower(), 0.0
    for end in range(3, len(padded)):
        for size in (3, 2, 1, 0):
            context = padded[end - size : end]
            after = [seen[i] for seen in (b"   " + t.lower() for t in training) for i in range(3, len(seen)) if seen[i - size : i] == context]
            kinds = len({*after})
            if padded[end] in after:
                total += np.log2((len(after) + kinds) / after.count(padded[end]))
                break
            total += np.log2((len(after) + kinds) / kinds) if after else 0
        else:
            total += 8
    return total


def test_code_lengths_equal_the_definition(spark):
    training = {"x": ["abab abba", "a cab"], "y": ["b", "Bé é"]}
    trees = languages.learn_languages(spark.createDataFrame([(i, t, name, 0) for name, texts in training.items() for i, t in enumerate(texts)], SCHEMA))
    texts = ["", "a", "abba", "éb a", "zzz a cab", "B"]
    found = np.concatenate([trees.bits(piece) for piece in languages.text_slices(pa.array(texts))])
    expected = [[plain_bits(t.encode(), [s.encode() for s in training[name]]) for name in ("x", "y")] for t in texts]
    assert np.allclose(found, expected)


def test_texts_in_no_known_language_go(spark):
    trees = languages.learn_languages(spark.createDataFrame(rows(1, 200), SCHEMA))
    texts = [t for _, t, *_ in rows(5, 50)] + ["x", "Ok"]
    strange = ["中文字漢字" * 20, "1234 ½ ²"]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts + strange)], SCHEMA)
    assert {r.text for r in languages.in_known_language(docs, trees).collect()} == {*texts}
    assert {r.text for r in languages.in_known_language(docs, None).collect()} == {*texts, strange[0]}


def test_job_never_learns_from_held_out_documents(spark, sf_small):
    found = {r.doc_id: r for r in languages.document_languages(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert found.keys() == {d.doc_id for d in docs}
    assert all(found[d.doc_id].held_out == (zlib.crc32(str(d.doc_id).encode()) % 4 == 2) for d in docs)
    right = [found[d.doc_id].lang_pred == d.lang for d in docs if found[d.doc_id].held_out and d.lang and d.text and len(d.text) > 50]
    assert sum(right) >= 0.9 * len(right)


def test_frozen_costs_are_probabilities(spark):
    trees = languages.learn_languages(spark.createDataFrame([(1, "abab abba", "x", 0), (2, "b", "y", 0)], SCHEMA))
    following = [ord(" ") << 24 | ord("a") << 16 | ord("b") << 8 | byte for byte in range(256)]
    total = np.exp2(-trees.cost(np.array(following))).sum(axis=0)
    assert (total > 0.3).all() and (total < 1 + 1e-9).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None, 0)], SCHEMA)
    trees = languages.learn_languages(docs)
    assert trees is None
    assert languages.identify_languages(docs, trees).first().lang_pred == "und"
    assert languages.identify_languages(docs.limit(0), trees).count() == 0
