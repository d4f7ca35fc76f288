"""Quality rules as a bitmask ledger.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one failure bit per rule, so a policy (a named, versioned set of rules) is a
single bitwise test, and the effect of adding or leaving out a rule is an
aggregation over the ledger that never reads a text again.  All steps are
built-in column functions on one row: nothing is shuffled.

Defined results: a null or empty text has no words and fails ``too_short``;
repeated rows are judged independently; an empty table gives an empty ledger;
other columns of the input are kept, and a column named like the ledger is
replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import SPACES, read_table

WINDOW = 8
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_echo_words", "n_dup_line_words",
)


@dataclass(frozen=True)
class Rule:
    """``fails`` gets a function from measure name to column."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: A rule's position is its bit; append new rules, never reorder.
RULES = (
    Rule("too_short", lambda m: m("n_words") < 20),
    Rule("repeated_passages", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_line_words") > 3 * m("n_words")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("echoed_words", lambda m: 5 * m("n_echo_words") > m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words"))),
)


@dataclass(frozen=True)
class Policy:
    """Rules that reject a text, by name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [r.name for r in RULES]
        return sum(1 << names.index(r) for r in self.rules)


BASE = Policy("base-1", ("too_short", "repeated_passages"))
STRICT = Policy("strict-1", tuple(r.name for r in RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the words' hashes."""

    def covered(starts: Column) -> Column:
        """Words that windows at these sorted positions cover together."""
        step = F.transform(
            starts, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW)))
        )
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def starts(ordered: Column) -> Column:
        """Positions whose hash equals a neighbour's in hash order."""
        same = lambda k, x: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"]
        ))

    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)
    ordered = lambda w: F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), _let(ordered(w), lambda o: _let(starts(o), covered))
    ).otherwise(0)
    return F.when(F.size(hashes) >= WINDOW, _let(windows, repeated)).otherwise(0)


def _measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            _repeated_words(h).alias("repeated"),
            F.size(F.filter(h, lambda x, i: (i > 0) & (x == F.get(h, i - 1)))).alias("echoed"),
        )).alias("h"),
    ))
    of_lines = _let(lines, lambda x: _let(F.array_distinct(x), lambda d: F.struct(
        F.size(x).alias("n"), F.size(d).alias("distinct"),
        F.when(F.size(d) < F.size(x), F.size(F.array_remove(F.split(F.array_join(d, "\n"), SPACES), ""))).alias("words"),
    )))
    values = lambda m: {
        "n_words": m["w"]["n"],
        "word_chars": m["w"]["chars"],
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": m["l"]["n"] - m["l"]["distinct"],
        "n_repeat_words": m["w"]["h"]["repeated"],
        "n_lines": m["l"]["n"],
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
        "n_echo_words": m["w"]["h"]["echoed"],
        "n_dup_line_words": F.coalesce(m["w"]["n"] - m["l"]["words"], F.lit(0)),
    }
    return _let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        *[c.cast("long").alias(n) for n, c in values(m).items()]
    ))


def _with_bits(m: Column) -> Column:
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(RULES):
        failed = rule.fails(lambda n: m[n])
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return F.struct(*[m[n].alias(n) for n in MEASURES], bits.alias("fail_bits"))


def rule_ledger(df: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """``df`` with a struct column ``into``: the measures and ``fail_bits``.

    Words and windows of eight words are compared by a 64-bit hash.  The row
    number in the condition keeps later filters above the ledger, which would
    otherwise be computed for the filter and again for the result."""
    ledger = _let(_measures(F.coalesce(F.col(f"`{text}`"), F.lit(""))), _with_bits)
    return df.withColumn(into, F.when(F.monotonically_increasing_id() >= 0, ledger))


def passes(fail_bits: Column, policy: Policy) -> Column:
    """True where none of the policy's rules failed."""
    return fail_bits.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: Policy, fail_bits: str = "fail_bits") -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that would be kept
    without it.  Texts are first counted per bit pattern, so the rest works on
    at most 2^rules rows."""
    patterns = ledger.groupBy(
        F.col(fail_bits).bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")
    ).agg(F.count(F.lit(1)).alias("n"))
    names = [r.name for r in RULES]
    rules = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in policy.rules
    ])
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and the strict policy's verdict per document."""
    ledger = rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    row = F.col("ledger")
    return ledger.select(
        "doc_id",
        *[row[m].alias(m) for m in MEASURES[:5]],
        (~passes(row["fail_bits"], BASE)).alias("base_failed"),
        passes(row["fail_bits"], STRICT).alias("kept"),
        row["fail_bits"].alias("fail_bits"),
        *[row[m].alias(m) for m in MEASURES[5:]],
    )
