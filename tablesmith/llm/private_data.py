"""Find personal data: e-mail and IP addresses, card numbers and phone numbers.

Strict patterns find well-formed values. Wider generators also propose anything else that
might be one, such as digits grouped in other ways or an address written out in
words. Boosted trees judge these proposals by their form and by the words around them. They learn how
personal data looks from well-formed values rewritten in loose forms, each in its own place in the text, and how
other things look from proposals that their content rules out, such as dates and parts of longer codes. A
threshold is calibrated on such examples that they have not seen. Proposals of neither sort carry no label.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import run_dir

KINDS = ("email", "ip", "card", "phone")
#: Least share of personal data among the labelled examples above the threshold.
PRECISION = 0.95
#: Marks proposals that look like personal data but cannot be, so the trees should not learn from them.
IMPOSSIBLE = -1.0

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits that begins no address is tried once, not from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = r"(?:@|\x20?[(\[{]\x20?at\x20?[)\]}]\x20?|\x20at\x20(?=[a-z0-9-]+\x20dot\x20))"
_DOT = r"(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?|\x20dot\x20)"
_PHRASE = re.compile(r"\b([a-z]{2,})((?:\x20[a-z]{2,}){2,4})\b", re.A)
_WRITTEN_AT = re.compile(r"at\x20?[)\]}]|\x20dot\x20", re.I)
_PROPOSALS = (
    re.compile(rf"(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}{_AT}[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}})+", re.I | re.A),
    re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\x20?[(\[](?:\.|dot)[)\]]\x20?)[0-9]{1,3}){3,}"),
    re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{3,6}(?:[\x20./_-]{1,3}[0-9]{3,6}){2,4})(?![0-9])"),
    re.compile(r"[+(]?[0-9][\x20().0-9/-]{5,}[0-9]"),
)
_DATE = re.compile(r"(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
_CUES = (re.compile(r"mail|@|contact|write", re.I), re.compile(r"\bip\b|host|server|address", re.I),
         re.compile(r"card|visa|credit|pay", re.I), re.compile(r"phone|call|tel|fax|mobile", re.I))
FEATURES = ("kind", "length", "digits", "letters", "separators", "groups", "longest_group", "brackets", "dots",
            "joined_before", "joined_after", "cue_near", "other_cue_near")
SPAN = "struct<kind:int,start:long,end:long>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed values as (kind, start, end), by kind and then start."""
    found, after = [], 0
    while (at := text.find("@", after)) >= 0:  # an address lies within the run of its characters around an @
        start = at
        while start > after and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        m = _EMAIL.match(text, start) if start < at else None
        after = m.end() if m else at + 1
        if m:
            found.append((0, m.start(), m.end()))
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def label(text: str, kind: int, start: int, end: int) -> float | None:
    """0 if its content makes a proposal an example of other things, IMPOSSIBLE if only its digits are wrong, else None."""
    value = text[start:end]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    if kind == 0:
        return None
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return 0.0
    if kind == 1:
        return None if len(groups) == 4 and all(int(g) <= 255 for g in groups) else IMPOSSIBLE
    if kind == 2:
        return None if 13 <= len(digits) <= 19 and passes_luhn(digits) else IMPOSSIBLE
    bare = value.isdigit() and not _CUES[3].search(text, max(0, start - 40), start)
    dotted = len(groups) > 3 and value.count(".") == len(groups) - 1
    return 0.0 if bare or dotted or _DATE.match(value) or not 7 <= len(digits) <= 15 else None


def loose_form(kind: int, value: str) -> str:
    """A well-formed value as people also write it; the value itself decides in which way."""
    way = zlib.crc32(value.encode())
    choose = lambda *forms: forms[way % len(forms)]
    if kind == 0:
        at, dot = choose((" (at) ", " (dot) "), ("(at)", "."), (" [at] ", "."), (" at ", " dot "), ("[at]", "[dot]"))
        name, host = value.split("@")
        labels = host.split(".")
        return name + at + dot.join(labels[-2:] if way // 16 % 2 else labels)
    if kind == 1:
        return value.replace(".", choose("[.]", "(.)", " [dot] ", "(dot)"))
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    if kind == 2:
        return choose(".", "  ", " - ", "/", "").join(digits[i : i + 4] for i in range(0, len(digits) - len(digits) % 4, 4)) + digits[len(digits) // 4 * 4 :]
    own = "".join(groups[1:]) if len(groups) > 1 and len(digits) - len(groups[0]) >= 7 else digits[-10:]
    area, first, last = own[:-7], own[-7:-4], own[-4:]
    parts = [g for g in (area, first, last) if g]
    return choose(value[1:], "00" + value[1:], f"({area}) {first}-{last}" if area else f"{first}-{last}",
                  *(sign.join(parts) for sign in ("-", " ", ".", "/", "")))


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """The values of ``FEATURES``; none of them repeats a strict pattern's checks."""
    value, near = text[start:end], text[max(0, start - 40) : start]
    groups = re.findall("[0-9]+", value)
    cues = [cue.search(near) is not None for cue in _CUES]
    return [float(x) for x in (
        kind, end - start, sum(map(len, groups)), sum(c.isalpha() for c in value), sum(not c.isalnum() for c in value), len(groups),
        max(map(len, groups), default=0), "(" in value or "[" in value, value.count("."),
        text[start - 1 : start].isalnum(), text[end : end + 1].isalnum(), cues[kind], any(cues) and not cues[kind])]


def propose(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: row, doc_id, ``base`` (strict spans) and ``proposals`` (span, known, features).

    ``known`` is 1 for the strict values in a loose form, 0 for ordinary words in the form of an address and for
    proposals that their content rules out, and NULL for
    those to judge, which lie outside all strict spans.
    """
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    proposal = pa.struct([("span", span), ("known", pa.float64()), ("features", pa.list_(pa.float64()))])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("base", pa.list_(span)), ("proposals", pa.list_(proposal))])
    as_span = lambda s: dict(zip(("kind", "start", "end"), s))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part, out = batch.slice(first, 500), []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    text = text or ""
                    base, wide = strict_spans(text), []
                    for kind, start, end in base:
                        before, value = text[max(0, start - 40) : start], loose_form(kind, text[start:end])
                        wide.append({"span": as_span((kind, start, end)), "known": 1.0, "features": features(
                            before + value + text[end : end + 1], kind, len(before), len(before) + len(value))})
                        phrase = _PHRASE.search(text, zlib.crc32(value.encode()) % len(text)) if kind == 0 else None
                        if phrase:  # ordinary words with the same signs between them are no address
                            before, value = text[max(0, phrase.start() - 40) : phrase.start()], loose_form(0, phrase[1] + "@" + phrase[2].strip().replace(" ", "."))
                            wide.append({"span": as_span((0, *phrase.span())), "known": 0.0, "features": features(
                                before + value + " ", 0, len(before), len(before) + len(value))})
                    for kind, form in enumerate(_PROPOSALS):
                        if kind == 0 and not _WRITTEN_AT.search(text):
                            continue
                        for m in form.finditer(text):
                            known = label(text, kind, *m.span())
                            if known != IMPOSSIBLE and not any(s < m.end() and m.start() < e for _, s, e in base):
                                wide.append({"span": as_span((kind, *m.span())), "known": known, "features": features(text, kind, *m.span())})
                    out.append({"row": row, "doc_id": doc_id, "base": [*map(as_span, base)], "proposals": wide})
                    row += 1
                yield pa.RecordBatch.from_pylist(out, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"row long, doc_id long, base array<{SPAN}>, proposals array<struct<span:{SPAN},known:double,features:array<double>>>")


def counted(examples: DataFrame) -> DataFrame:
    """All examples by ``half`` (0 or 1, by a hash), known and features, with the number ``n`` of those that are alike."""
    half = F.pmod(F.xxhash64("row", "span"), F.lit(2)).alias("half")
    return examples.groupBy(half, "known", "features").agg(F.count(F.lit(1)).alias("n"))


def fit_trees(examples: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Trees from one half of all examples and their threshold from the other half; None if all are of one class.

    Features are small numbers, so many examples are alike. They count as one that weighs as much.
    """
    path, alike = run_dir(examples.sparkSession, "private-data-examples"), counted(examples)
    alike.write.parquet(path)
    alike = examples.sparkSession.read.schema(alike.schema).parquet(path).withColumn("vector", array_to_vector("features"))
    learn, judge = (alike.where(F.col("half") == half) for half in (0, 1))
    sizes = {r["known"]: r["n"] for r in learn.groupBy("known").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    weight = F.when(F.col("known") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0)
    model = GBTClassifier(labelCol="known", featuresCol="vector", weightCol="weight", maxIter=8, maxDepth=4, seed=1).fit(
        learn.withColumn("weight", weight * F.col("n")))
    steps = with_chance(judge, model).groupBy(F.floor(F.col("chance") * 100).alias("step")).agg(
        F.sum(F.col("known") * F.col("n")).alias("right"), F.sum("n").alias("all")).orderBy(F.desc("step")).collect()
    right = seen = 0
    threshold = 1.01 if steps else 0.5
    for step in steps:
        right, seen = right + step["right"], seen + step["all"]
        if right < PRECISION * seen or step["step"] < 50:
            break
        threshold = step["step"] / 100
    return model, threshold


def with_chance(proposals: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(proposals).withColumn("chance", vector_to_array("probability")[1])


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs``: doc_id, ``base`` (strict spans) and ``spans`` (all, none overlapping
    a strict one). Spans are (kind, start, end) with kinds as in ``KINDS`` and places in code points.
    NULL and empty texts have none."""
    spark = docs.sparkSession
    path = run_dir(spark, "private-data")
    propose(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    each = rows.select("row", "base", F.explode("proposals").alias("p")).select("row", "base", "p.*")
    each = each.select("*", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)))
    each = VectorAssembler(inputCols=[*FEATURES], outputCol="vector").transform(each).drop(*FEATURES)
    fitted, open_ones = fit_trees(each.where("known is not null")), each.where("known is null")
    if fitted is not None:  # without examples of both classes, content alone decides
        model, threshold = fitted
        open_ones = with_chance(open_ones, model).where(F.col("chance") >= threshold)
    added = open_ones.groupBy(F.col("row").alias("_row")).agg(F.collect_list("span").alias("added"))
    return rows.join(added, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents: counts, a checksum of the strict spans' places, and all places."""
    found = find_private_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda number: F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
                        F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
