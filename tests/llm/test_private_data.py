"""Personal data against plain regular expressions. All values are made up for the test."""

from __future__ import annotations

import random
import re
import time

from tablesmith.llm import private_data


def plain_spans(text: str | None) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and private_data.passes_luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (form, fits) in enumerate(rules) for m in re.finditer(form, text or "") if fits(m)]


def test_check_digit():
    assert private_data.passes_luhn("4111111111111111") and not private_data.passes_luhn("4111111111111112")


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["@", "a", "b.c", ".", "-", "%", "é", " ", "1", "25", "255.", "+", "(", ")", "4111 1111 1111 1111", "x@y.z", "+1 (555) 0100-99"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert private_data.strict_spans(text) == plain_spans(text), text


def test_proposals_add_to_strict_spans(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", "word " * 60_000 + "a@b.example", "mail: jo (at) mail (dot) example", "\U0001F600 1.2.3.4"]
    for i in range(400):
        texts.append(rng.choice([f"call +1 (555) 010-{i:04}", f"build {i * 7919 % 99999999:08}", f"ip 10.0.{i % 256}.1", f"ip 10.0.{i}.999",
                                 f"mail u{i}@host.example", f"order {i:013}", "nothing"]) + " end")
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, base string, row int")
    rows = private_data.find_private_data(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.base] == plain_spans(texts[row.doc_id])
        assert set(map(tuple, row.base)) <= set(map(tuple, row.spans))
    assert sum(len(r.spans) - len(r.base) for r in rows) <= 20
    assert private_data.find_private_data(docs.limit(0)).count() == 0
    assert private_data.find_private_data(docs.where("doc_id < 3")).count() == 3


def test_loose_forms_are_found(spark):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    words = lambda: " ".join(rng.choices(["the", "red", "house", "stands", "near", "water"], k=8))
    strict = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"u{digits(3)}@mail{digits(1)}.example.com"]
    loose = [lambda: f"({digits(3)}) 555-{digits(4)}", lambda: f"{digits(3)}-555-{digits(4)}", lambda: f"jo{digits(2)} (at) mail (dot) example"]
    other = [lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}", lambda: f"x{digits(8)}f", lambda: digits(8)]
    for n_loose in (20, 400):  # few, and more than there are well-formed values
        values = [rng.choice(strict)() for _ in range(300)]
        n_strict = len(values)
        values += [rng.choice(loose)() for _ in range(n_loose)]
        values += [rng.choice(other)() for _ in range(300)]
        texts = [f"{words()} {value} {words()}" for value in values]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s not in r.base]
                 for r in private_data.find_private_data(docs.repartition(3)).collect()}
        found = [i for i in range(n_strict, n_strict + n_loose) if values[i] in added[i]]
        wrong = [i for i in range(n_strict + n_loose, len(values)) if added[i]]
        assert len(found) >= 0.9 * n_loose and len(wrong) <= 15, (n_loose, len(found), len(wrong))


def test_long_runs_of_digits_take_linear_time():
    began = time.monotonic()
    for unit in ("7", "7.", "7 ", "1.2.3.", "+1 ", "a.", "(1) "):
        private_data.strict_spans(unit * 300_000)
    assert time.monotonic() - began < 20


def test_ordinary_phrases_are_no_addresses(spark):
    rng = random.Random(5)
    plain = ["the", "red", "house", "stands", "near", "water", "met", "shop", "corner", "us"]
    words = lambda n=8: " ".join(rng.choices(plain, k=n))
    signs = [(" (at) ", " [dot] "), (" at ", " dot "), ("(at)", "."), (" [at] ", " (dot) ")]

    def address(loose):
        at, dot = rng.choice(signs) if loose else ("@", ".")
        return f"{rng.choice(['ann', 'j.lee', 'k'])}{rng.randrange(10, 999)}{at}mail{rng.randrange(9)}{dot}example{dot}com"

    texts = [f"{words()} {address(False)} {words()}" for _ in range(300)] + [f"{words()} {address(True)} {words()}" for _ in range(100)]
    for _ in range(100):
        at, dot = rng.choice(signs)
        texts.append(f"{words()} {words(1)}{at}{words(1)}{dot}{words(1)} {words()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in private_data.find_private_data(docs).collect() if len(r.spans) > len(r.base)}
    assert len(added & {*range(300, 400)}) >= 90 and len(added & {*range(400, 500)}) <= 5


def test_all_examples_count(spark):
    """Made-up examples, more than fit a small sample; the rarest sort is there as often as it was given."""
    examples = spark.range(60_000).selectExpr(
        "id as row", "named_struct('kind', 0, 'start', id, 'end', id + 9) as span", "double(id % 3 = 0) as known",
        "transform(sequence(1, 13), i -> double(if(id < 9, 7, id % 3))) as features")
    alike = private_data.counted(examples).collect()
    assert sum(r.n for r in alike) == 60_000 and len(alike) <= 10
    assert sum(r.n for r in alike if r.features[0] == 7) == 9
    model, threshold = private_data.fit_trees(examples)
    assert model.numFeatures == 13 and 0.5 <= threshold < 1
