"""Find secrets in texts: by their usual forms, and by tests of randomness.

Keys and tokens that follow no known form still look random, which words do not. Each long
run of key characters is read in the smallest alphabet that fits it (hexadecimal, base 32
or base 64). A likelihood ratio tells how much better random characters of this alphabet explain
it than text does, with its letter frequencies and its rare changes between letters and digits.
A chi-squared test of even use, and tests of runs and of serial correlation, must find no pattern.
The false-discovery rate is held separately for each range of lengths.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "random": "[A-Za-z0-9+/_-]{20,}"}
FALSE_DISCOVERY_RATE = 0.001
#: Largest deviation, in standard deviations, at which evenness, runs and serial correlation still count as patternless.
MAX_DEVIATION = 3.0
#: How often each letter from a to z occurs in 1,000 letters of English text.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
#: Chance that a character of ordinary text is of another sort than the one before: lower case, upper case, digit or sign.
#: Names in program code, which have many such changes, still count as text.
TEXT_CHANGE = 0.2

_HEX = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _matches(kind: str) -> Column:
    """Each match of a kind with the text between it and the one before."""
    pattern = F.lit(KINDS[kind])
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    tested = F.regexp_extract_all("text", pattern, F.lit(1)) if kind == "assign" else found
    zipped = F.arrays_zip(F.split("text", KINDS[kind], -1).alias("gap"), found.alias("match"), tested.alias("value"))
    return F.when(F.col("text").rlike(KINDS[kind]), F.filter(
        F.transform(zipped, lambda m: F.struct(
            F.lit([*KINDS].index(kind)).alias("kind"), m["gap"].alias("gap"), m["match"].alias("match"), m["value"].alias("value"))),
        lambda m: m["match"].isNotNull())).otherwise(F.array())


def find_matches(docs: DataFrame) -> DataFrame:
    """One row for each match of any kind and one with NULL kind for each document: row, doc_id, kind, value, start, end."""
    listed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         F.coalesce("text", F.lit("")).alias("text")).select(
        "row", "doc_id", F.concat(F.array(F.lit(None).cast("struct<kind:int,gap:string,match:string,value:string>")),
                                  *map(_matches, KINDS)).alias("found"))
    each = listed.select("row", "doc_id", F.posexplode("found").alias("at", "m")).select(
        "row", "doc_id", "at", "m.kind", "m.value", F.length("m.match").cast("long").alias("size"), F.length("m.gap").alias("gap"))
    so_far = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("at"))
    return each.select("row", "doc_id", "kind", "value", (so_far - F.col("size")).alias("start"), so_far.alias("end"))


def _text_likeness(value: Column, size: Column) -> Column:
    """A bound for the chance that text is as much better explained by random characters as ``value`` is.

    Text reaches a likelihood ratio of x with a chance of 1 / x at most, whatever its length.
    """
    n = F.length(value).cast("double")
    logs = [*(math.log(x / sum(LETTERS)) for x in LETTERS), *[-math.log(10)] * 10, *[-math.log(2)] * 2]
    places = F.transform(F.split(F.lower(value), ""), lambda c: F.call_function("locate", c, F.lit(_BASE64[26:])))
    letters = F.aggregate(places, F.lit(0.0), lambda total, at: total + F.element_at(F.lit(logs), at))
    sorts = F.call_function("translate", value, F.lit(_BASE64), F.lit("U" * 26 + "l" * 26 + "0" * 10 + "+" * 2))
    changes = F.regexp_count(sorts, F.lit(r"U+|l+|0+|\++")) - 1
    text = letters - math.log(4) + changes * math.log(TEXT_CHANGE / 3) + (n - 1 - changes) * math.log(1 - TEXT_CHANGE)
    return F.exp(F.least(text + n * F.log(size), F.lit(0.0)))


def _even_deviation(value: Column, alphabet: Column, size: Column) -> Column:
    """By how many standard deviations the chi-squared statistic of the alphabet's use is too high."""
    n = F.length(value).cast("double")
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    return (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))


def _run_deviation(value: Column, alphabet: Column, size: Column) -> Column:
    """By how many standard deviations the number of runs in the alphabet's lower and upper half is off."""
    half = F.concat(F.repeat(F.lit("L"), (size / 2).cast("int")), F.repeat(F.lit("H"), (size / 2).cast("int")))
    sides = F.call_function("translate", value, alphabet, half)
    low, high = (F.regexp_count(sides, F.lit(s)).cast("double") for s in "LH")
    runs = F.regexp_count(sides, F.lit("L+|H+"))
    mean = 2 * low * high / (low + high) + 1
    return F.abs(runs - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (low + high - 1), F.lit(0.01)))


def _serial_deviation(value: Column, alphabet: Column) -> Column:
    """The correlation of neighbouring characters' places in the alphabet, in standard deviations."""
    places = F.transform(F.split(value, ""), lambda c: F.call_function("locate", c, alphabet).cast("double"))
    n = F.length(value)
    add = lambda column: F.aggregate(column, F.lit(0.0), lambda total, x: total + x)
    mean = add(places) / n
    moved = F.transform(places, lambda x: x - mean)
    products = F.zip_with(F.slice(moved, F.lit(1), n - 1), F.slice(moved, F.lit(2), n - 1), lambda a, b: a * b)
    spread = add(F.transform(moved, lambda x: x * x))
    return F.abs(add(products) / F.greatest(spread, F.lit(0.01))) * F.sqrt(n.cast("double"))


def random_strings(matches: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Keep the matches of known forms, and of the others those that pass all tests of randomness.

    The Benjamini-Hochberg rule is applied to counts in tenths of the chance's
    logarithm, one list for each doubling of the length, so no task sorts all candidates.
    """
    other = F.col("kind") == [*KINDS].index("random")
    cleaned = F.call_function("translate", "value", F.lit("_-"), F.lit("/+"))
    kind = F.when(F.col("value").rlike("^[0-9a-fA-F]+$"), "hex").when(F.col("value").rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
    value = F.when(kind == "hex", F.lower("value")).otherwise(cleaned)
    alphabet = F.when(kind == "hex", _HEX).when(kind == "base32", _BASE32).otherwise(_BASE64)
    size = F.length(alphabet).cast("double")
    patternless = (_even_deviation(value, alphabet, size) <= MAX_DEVIATION) & (
        _run_deviation(value, alphabet, size) <= MAX_DEVIATION) & (_serial_deviation(value, alphabet) <= MAX_DEVIATION)
    chance = F.when(patternless, F.greatest(_text_likeness(value, size), F.lit(1e-30))).otherwise(F.lit(1.0))
    tested = matches.withColumn("step", F.when(other, F.floor(-10 * F.log10(chance)))).withColumn(
        "band", F.when(other, F.floor(F.log2(F.length("value").cast("double")))))
    counts = tested.where(other).groupBy("band", "step").count()
    above = Window.partitionBy("band").orderBy(F.desc("step"))
    limits = counts.withColumn("found", F.sum("count").over(above)).withColumn(
        "all", F.sum("count").over(Window.partitionBy("band"))).where(
        F.pow(F.lit(10.0), -F.col("step") / 10) <= rate * F.col("found") / F.col("all")).groupBy("band").agg(F.min("step").alias("least"))
    # One row for each doubling of the length, so at most 31.
    return tested.join(F.broadcast(limits), "band", "left").where(F.col("kind").isNull() | ~other | (F.col("step") >= F.col("least")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each row of ``docs``.

    Returns doc_id, ``base`` (spans of known forms) and ``spans`` (all spans), as arrays of (start,
    kind, end) in that order; kinds count from 0 as in ``KINDS``, places are code points. A random string that
    overlaps a known form is left out. NULL and empty texts have no spans.
    """
    found = random_strings(find_matches(docs)).where(
        F.col("kind").isNull() | (F.col("kind") > 0) | (F.length("value") >= 8))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    spans = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("found"))
    last = [*KINDS].index("random")
    base = F.filter("found", lambda s: s["kind"] < last)
    free = F.filter("found", lambda s: (s["kind"] < last) | ~F.exists(
        F.col("base"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return spans.withColumn("base", base).select("doc_id", "base", free.alias("spans"))


def _joined(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents: counts of known forms, a checksum of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda number: F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate([*KINDS][:3])),
                        F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
