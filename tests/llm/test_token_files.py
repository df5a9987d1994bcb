"""Token files against plain encoding, and an exact round trip of blocks."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablesmith.llm import token_files
from tablesmith.llm.text_arrays import text_slices
from tablesmith.session import run_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER_FILE)


def test_blocks_round_trip(tmp_path):
    rng = np.random.default_rng(4)
    docs = [np.empty(0, np.uint32), np.zeros(3000, np.uint32), np.full(700, 2**32 - 1, np.uint32)]
    docs += [rng.integers(0, 2 ** int(rng.integers(1, 33)), int(n), dtype=np.uint32) for n in rng.integers(0, 3000, 60)]
    mixed = rng.integers(100, 130, 5000, dtype=np.uint32)
    mixed[::50] = rng.integers(0, 2**32, 100, dtype=np.uint32)
    docs.append(mixed)
    path = str(tmp_path / "a.tokens")
    writer = token_files.TokenWriter(open(path, "wb"))
    for ids in docs:
        writer.add(ids)
    writer.close()
    file = token_files.TokenFile(pa.OSFile(path))
    assert all(map(np.array_equal, file.documents(ids_at_once=5000), docs)) and file.n_docs == len(docs)
    assert all(map(np.array_equal, file.read(20, 27), docs[20:27]))


@pytest.mark.parametrize("special_tokens", [True, False])
def test_documents_equal_plain_encoding(spark, special_tokens, monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 30)
    rng = random.Random(6)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "　", "the", "The", "'s", "42", "é", "ß!", "...", "<|endoftext|>", "日本", "\x1c"]
    texts = [None, "", " ", "a", " a", "a ", "\na", "a\n", "a\n b", "word " * 40_000, *("".join(rng.choices(parts, k=12)) for _ in range(600))]
    texts += [rng.choice([" ", "\n"]).join(rng.choices(["the", "The.", "É", "x\ny", "l'eau,", "<|endoftext|>"], k=9)) for _ in range(200)]
    rows = [(7 * i % 1009, t, -1) for i, t in enumerate(texts)] + [(0, None, -1), (None, "of no id", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = not special_tokens
    expected, start = [], 0
    for doc_id, text in sorted((-1 if r[0] is None else r[0], r[1] or "") for r in rows):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    folder = run_dir(spark, "test-token-files")
    written = token_files.write_token_files(docs, folder, PATH, special_tokens)
    assert sorted(map(tuple, token_files.read_token_files(written, folder).collect())) == expected
    assert token_files.encoded_documents(docs.limit(0), PATH).count() == 0


def test_job_covers_all_documents(spark, odd_dir):
    tokenizer, start = Tokenizer.from_file(PATH), 0
    found = {r.doc_id: r for r in token_files.document_tokens(spark, odd_dir).collect()}
    for row in spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found.pop(row.doc_id)) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_words_are_encoded_alike_before_and_after_they_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 5)
    encoder, tokenizer = token_files.WordEncoder(PATH), Tokenizer.from_file(PATH)
    rng = random.Random(1)

    def encode(texts):
        return [part.tolist() for piece in text_slices(pa.array(texts)) for ids, ends in [encoder.encode(piece)] for part in np.split(ids, ends[:-1])]

    spaces = [" ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000", "x", "\u201c", "\u2014", "\u00e9", "1", "'s", ".", "\u00d7", "a"]
    mixed = ["".join(rng.choices(spaces, k=6)) for _ in range(20_000)]
    assert encode(mixed) == [e.ids for e in tokenizer.encode_batch(mixed, add_special_tokens=False)]
    for _ in range(50):
        text = " ".join(rng.choices(["one", "two.", "été", "l'eau", "42", "x\ny", "three", "four", "five"], k=6))
        assert encode([text]) == [tokenizer.encode(text, add_special_tokens=False).ids]
