"""Secrets against plain regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from tablesmith.llm import secrets

FORMS = [re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]


def plain_spans(text: str | None) -> list[tuple]:
    lengths = (lambda m: len(m[1]) >= 8, lambda m: len(m[0]) >= 16, lambda m: len(m[0]) >= 32)
    return sorted((m.start(), kind, m.end()) for kind, form in enumerate(FORMS)
                  for m in form.finditer(text or "") if lengths[kind](m))


def test_known_forms_and_random_strings(spark):
    rng = random.Random(7)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [None, "", "password=abc token: 'abcdefgh1' \U0001F600 API_KEY = \"x.y=zz+/__\"", "token=secret: abcdefgh12",
             f"é {key('0123456789abcdef', 40)}, AKIA{key('ABC123', 12)} AKIA12 AKIAAKIA{key('XYZ', 9)}", "hex " * 60_000 + "secret=12345678"]
    for _ in range(60):
        texts.append(" ".join(rng.choices(["the", "token=", "ß:", "passwd", "= ", "abcdefab" * 5, "AKIA0000AAAA1111", "q1w2e3r4t5"], k=9)))
    words = ["internationalization", "counterrevolutionaries", "the-quick-brown-fox-jumps", "aaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    n_base = len(texts)
    hidden = [f"see {key(base64, 60)} now" for _ in range(20)]
    texts += hidden + [f"see {rng.choice(words)} now" for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, base string, kind int")
    found = {r.doc_id: r for r in secrets.find_secrets(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].base] == plain_spans(text), text
        assert set(map(tuple, found[i].base)) <= set(map(tuple, found[i].spans))
    caught = [i for i in range(n_base, len(texts)) if found[i].spans]
    assert len([i for i in caught if i < n_base + 20]) >= 17 and all(i < n_base + 20 for i in caught)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_rare_keys_of_usual_lengths(spark):
    """One key, made up for the test, in 1,000 candidates of each range of lengths."""
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = ["user", "Account", "report", "summary", "INDEX", "value", "2024", "water", "house", "number", "street", "evening"]
    names = [rng.choice("_-/").join(rng.choices(words, k=rng.randint(4, 8))) for _ in range(28_000)]
    forms = [(letters + "234567", 32), ("0123456789ABCDEF", 40), (letters + letters.lower() + "0123456789+/", 24)]
    keys = ["".join(rng.choices(alphabet, k=n)) for alphabet, n in forms for _ in range(8)]
    docs = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(keys + [n for n in names if len(n) >= 20])], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs.repartition(4)).where("size(spans) > 0").collect()}
    assert all(len([i for i in found if 8 * k <= i < 8 * k + 8]) >= 7 for k in range(3)) and max(found) < len(keys)
