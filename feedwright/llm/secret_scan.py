r"""Credentials in texts: known patterns, and strings that look random.

Keys and passwords are random strings, names are not: ``getUserName`` follows
the habits of language, ``q8Zt0vXw3`` does not.  Two character Markov models,
one of random strings and one of ordinary identifiers, give each long string a
probability.  Where random is likelier by more than a margin, the string is
reported, whatever stands around it.  Both models are learned from labelled
strings and together are one table of log-likelihood ratios per pair of
characters, so the scan is built-in column functions on one row: nothing is
shuffled.

Defined results: null and empty texts hold nothing; repeated rows are scanned
independently; an empty table gives an empty result; other columns are kept,
and one named like the result is replaced.  Texts of any length are scanned
whole, with positions in characters.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read_table

#: Kind and pattern of what is known to hold a secret, in order of report.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
SHORTEST_VALUE = 6
RANDOM = "random"
#: Strings long enough to tell apart; they must also hold a letter.
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: What a text must contain, in lower case, before a pattern is searched for.
NEEDED = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}
#: By how much random must be likelier, in natural logarithm: ordinary strings
#: are taken to be this much more frequent.
MARGIN = math.log(100_000)
CODES = 128
#: Words to learn ordinary strings from, and from how many documents, about.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_][A-Za-z_-]{5,}(?![A-Za-z0-9+/_=-])"
SAMPLE = 1_000


def _codes(string: Column) -> Column:
    """Character codes of an ASCII string, after a 0 for its beginning."""
    return F.concat(F.array(F.lit(0)), F.transform(F.array_remove(F.split(string, ""), ""), lambda c: F.ascii(c)))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random to ordinary for each pair of characters.

    ``samples`` has ``string`` and ``is_random``.  Pairs that a model has not
    seen count as half an occurrence.  Without strings of both labels all
    ratios are 0, which reports nothing."""
    codes = samples.where("string != ''").select("is_random", _codes(F.col("string")).alias("c"))
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.size("c") - 1), lambda i: F.get("c", i - 1) * CODES + F.get("c", i)))
    counts = ({}, {})
    for label, key, n in codes.select("is_random", pair.alias("pair")).groupBy("is_random", "pair").count().collect():
        counts[bool(label)][key] = n  # at most one row per label and pair of characters
    if not all(counts):
        return [0.0] * CODES * CODES
    seen = sorted({key % CODES for known in counts for key in known})

    def model(known: dict[int, int]) -> list[float]:
        after = [0] * CODES
        for key, n in known.items():
            after[key // CODES] += n
        return [math.log((known.get(k, 0) + 0.5) / (after[k // CODES] + 0.5 * len(seen))) for k in range(CODES * CODES)]

    return [r - o for r, o in zip(model(counts[True]), model(counts[False]))]


def _running_total(sizes: Column) -> Column:
    """Sum of each element and all before it, by doubling the reach of each sum."""
    reach = lambda j: F.pow(F.lit(2), j).cast("int")
    add = lambda sums, j: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - reach(j)), F.lit(0)))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(sizes) + 1)).cast("int"))
    return F.aggregate(steps, sizes, add)


def _may_hold(text: Column, kind: str, pattern: str) -> Column:
    if kind not in NEEDED:
        return F.rlike(text, F.lit(pattern))
    return reduce(or_, [F.contains(F.lower(text), F.lit(word)) for word in NEEDED[kind]])


def _found(text: Column, kind: str, pattern: str, order: int) -> Column:
    """Matches with their place: what lies between them is what a split leaves."""
    whole = F.lit(f"({pattern})")
    parts = F.struct(
        F.regexp_extract_all(text, whole, F.lit(1)).alias("match"),
        _running_total(F.transform(F.arrays_zip(
            F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, whole, F.lit(1)).alias("match")
        ), lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))).alias("end"),
        (F.regexp_extract_all(text, whole, F.lit(2)) if kind == "assign" else F.array().cast("array<string>")).alias("value"),
    )
    span = lambda p: F.transform(p["match"], lambda m, i: F.struct(
        (F.get(p["end"], i) - F.length(m)).alias("start"), F.lit(order).alias("order"), F.get(p["end"], i).alias("end"),
        F.lit(kind).alias("kind"), m.alias("string"), F.get(p["value"], i).alias("value"),
    ))
    spans = F.flatten(F.transform(F.array(parts), span))
    return F.when(_may_hold(text, kind, pattern), spans).otherwise(F.array())


def scan_secrets(df: DataFrame, ratios: list[float], text: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with an array column ``into`` of ``start, end, kind, score``,
    ordered by start and kind; ``score`` is the margin of a random string.

    Spans of different kinds may overlap: a random string inside an assignment
    is reported as both."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    said = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = [_found(said, kind, pattern, k) for k, (kind, pattern) in enumerate(PATTERNS.items())]
    long_strings = _found(said, RANDOM, STRING, len(PATTERNS))
    likelier = lambda s: F.aggregate(
        F.transform(F.array(_codes(s)), lambda c: F.aggregate(
            F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0), lambda total, i: total + F.get(table, F.get(c, i - 1) * CODES + F.get(c, i))
        )), F.lit(0.0), lambda total, x: total + x,
    )
    keep = lambda s: (s["kind"] != "assign") | (F.length(s["value"]) >= SHORTEST_VALUE)
    shown = lambda s, score: F.struct(s["start"], s["order"], s["end"], s["kind"], score.alias("score"))
    scored = F.filter(
        F.transform(F.filter(long_strings, lambda s: F.rlike(s["string"], F.lit("[A-Za-z]"))), lambda s: shown(s, likelier(s["string"]))),
        lambda s: s["score"] > MARGIN,
    )
    rules = F.transform(F.filter(F.concat(*known), keep), lambda s: shown(s, F.lit(None).cast("double")))
    ordered = F.sort_array(F.concat(rules, scored))
    return df.withColumn(into, F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"])))


def labelled_strings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``string, is_random`` to learn from: the distinct words of about
    ``sample`` documents are ordinary; a digest of each, written in one of four
    common alphabets, is random."""
    every = max(1, math.ceil(docs.count() / sample))
    words = (
        docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
        .select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("word")).distinct()
        .withColumn("digest", F.sha2("word", 256))
    )
    base64 = F.base64(F.unhex("digest"))
    written = F.array(
        F.col("digest"), base64, F.regexp_replace(base64, "[+/=]", ""),
        F.upper(F.conv(F.substr("digest", F.lit(1), F.lit(15)), 16, 36)),
    )
    sample_of = lambda string, is_random: F.struct(string.alias("string"), F.lit(is_random).alias("is_random"))
    random = F.get(written, F.pmod(F.crc32("digest"), F.lit(4)).cast("int"))
    return words.select(F.inline(F.array(sample_of(F.col("word"), False), sample_of(random, True))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of pattern matches, their digest, and all spans per document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_ratios(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count(RANDOM).alias("n_random"),
    )
