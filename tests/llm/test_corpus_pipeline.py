"""The whole pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("the", "sh", "ing", "ou") for b in ("n", "r", "st", "ly", "ed")]
    text = lambda: " ".join(rng.choices(words, k=120))
    rows = [(i, text(), "en", f"s{i % 2}", i) for i in range(20)]
    item = " ".join(rng.choices(words, k=30))
    rows += [(50, rows[3][1], "en", "s0", 0), (51, "!!! 123", "en", "s0", 0), (52, None, None, None, None),
             (53, f"{item} {item} more", "en", "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {*range(20)}
    assert kept[:3] == [clean | {50, 53}, clean | {53}, clean] and kept[3] <= clean
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3]
