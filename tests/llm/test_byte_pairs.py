"""Ids of byte-level BPE against a reference library, and an exact way back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tablesmith.llm import byte_pairs

# Made-up texts: repeated letters, overlapping pairs, scripts of several bytes a letter, control characters.
ODD_TEXTS = ["", "a", "a" * 5001, "abab" * 77, " \n\n  x  ", "it's É 中文字", "\x00\x01\x7f", "<|endoftext|>", "and" * 300, "🙂🙂"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


@pytest.fixture(scope="module")
def reference(path):
    ranks = byte_pairs.vocabulary(path).ranks
    return tiktoken.Encoding("reference", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("letters", ["abn dthe", "andthesir", "éàñdаннт中国的 人", "aA1 \n.,'s"])
def test_ids_equal_the_reference_library(path, reference, letters):
    rng = random.Random(letters)
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.choice([3, 30, 900]))) for _ in range(400)]
    known = byte_pairs.vocabulary(path)
    ids, ends = known.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [reference.encode_ordinary(t) for t in texts]
    data, data_ends = known.decode(ids, ends)
    assert [part.tobytes().decode() for part in np.split(data, data_ends[:-1])] == texts


def test_queue_gives_the_least_rank():
    rng = np.random.default_rng(1)
    queue, waiting = byte_pairs.RankQueue(50_000), {}
    for _ in range(300):
        ranks = rng.integers(0, 50_000, 20)
        queue.push(ranks, ranks * 2)
        for rank in ranks.tolist():
            waiting[rank] = waiting.get(rank, 0) + 1
        for _ in range(5):
            rank, places = queue.pop()
            assert rank == min(waiting) and places.tolist() == [rank * 2] * waiting.pop(rank)


def test_documents_encode_and_decode(spark, path, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", 1000)
    texts = [None, *ODD_TEXTS, *ODD_TEXTS]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs.repartition(3), path), path).collect()
    found = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded).decode()) for r in rows)
    assert found == sorted((i // 2, reference.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts))
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_job_gives_digests_of_all_documents(spark, odd_dir, reference):
    found = {r.doc_id: r for r in byte_pairs.document_byte_pairs(spark, odd_dir).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, row = reference.encode_ordinary(text), found[doc_id]
        assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
