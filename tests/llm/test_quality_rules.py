"""Quality counts against plain Python, and the perplexity bands on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tablesmith.llm import quality_rules


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_bands(spark):
    rng = random.Random(5)
    clean = lambda: " ".join("".join(rng.choices(["the", "ing", "é", "ou"], k=3)) for _ in range(80))
    texts = [(clean(), "aa") for _ in range(60)]
    noise = "".join(chr(rng.randint(33, 5000)) + " " * (i % 5 == 0) for i in range(600))
    odd = [(noise, "aa"), (None, None), ("", "aa"), ("a b c a b c", "zz"), (" x\n\nx\n x\n \n x", None),
           ("same line\n" * 90, "aa"), ("$$$ <b> " * 30_000, None), (clean(), None)]
    for _ in range(30):
        odd.append(("".join(rng.choices("ab# \n\t", k=60)), "bb"))
    rows = [(i, t, lang, True) for i, (t, lang) in enumerate([*texts, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean").repartition(4)
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for doc_id, text, _, _ in rows:
        expected = plain_counts(text)
        assert tuple(found[doc_id][c] for c in quality_rules.COUNTS) == expected, text
        failed = expected[0] < 50 or expected[4] * 100 > expected[0] * 50
        assert found[doc_id].base_failed == failed and not (failed and found[doc_id].kept)
    assert all(found[i].kept for i in range(60)) and not found[60].kept
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0


def test_noise_is_rejected_however_much_there_is(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=rng.randint(2, 8))) for _ in range(2000)]
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(600)]
    # Random letters, made up for the test.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)) for _ in range(40)]
    for n in (1, 12, 40):
        docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + noise[:n] + noise[:1])], "doc_id long, text string, lang string")
        kept = {r.doc_id for r in quality_rules.apply_rules(docs.repartition(4)).where("kept").collect()}
        assert len([i for i in kept if i < 600]) >= 590 and not [i for i in kept if i >= 600], n
