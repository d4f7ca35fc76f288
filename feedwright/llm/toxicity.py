"""Toxicity scores from a weighted grammar of clauses.

A lexicon turns the words of a clause into symbols: insults with a weight,
threats, targets, negations and reporting verbs.  Small weighted transducers
then read the symbols: one remembers whether someone is addressed, one whether
the clause is negated, one whether it reports what others said.  Composed, they
are one machine that scores each insult or threat by what surrounds it in its
clause, so a listed word is never judged alone.  A threat, in any form of its
verb, counts if its clause names a victim, before or after it; an insult that
the labels don't confirm counts in full if someone is addressed.

Insults are listed for English and learned for any language from labelled
texts: whole words and word beginnings that are far more common in toxic texts.
Labels also move the weight of each listed word, down to nothing if clean texts
use it as often as toxic ones.

Defined results: a text that is null, empty or without a matching clause scores
0; without labels only the listed words count; null labels are ignored;
repeated rows are scored one by one; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import fold_of, labels_to_learn_from, read_table

INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile dumb filthy vermin coward".split()
THREATS = "kill hurt destroy beat beaten shoot shot stab strangle töten umbringen tuer frapper matar golpear".split()
#: Who can be addressed, and who of them can be the victim of a threat.
TARGETS = "they he she du sie tu elle él ella".split()
VICTIMS = "you your yours them him her dich euch ihn ihr toi vous te lui ti usted ustedes".split()
NEGATIONS = "not never no without nicht kein keine nie pas jamais sans nunca sin".split()
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()

#: Weight of a listed insult or threat that the labels say nothing about, and how many
#: labelled texts it takes to move it half way to what they say.
LISTED, TRUST = 3.0, 10
#: Share of an unconfirmed insult's weight that counts where nobody is addressed.
UNADDRESSED = 0.25
#: A learned insult needs this log-likelihood ratio, must be this much more common in
#: toxic than in clean texts (log of the rates), and must make a text toxic at these log-odds.
EVIDENCE, CONTRAST, ODDS = 20.0, 2.0, 2.0
#: Most learned insults that every task can hold; more are an error.
LEARNED = 20_000
#: Lengths of word beginnings, longest first.
BEGINNINGS = (7, 6, 5, 4)
_PART = re.compile(r"\w+|[.!?;\n]")
_NOT = re.compile(r"n['’]t\b")
_HELD = 300_000

#: A transducer: (state, symbol) -> (next state, factor of an insult or threat read there).
#: Pairs that are missing keep the state and the factor 1.
Transducer = dict[tuple[int, str], tuple[int, float]]
ADDRESSED: Transducer = {
    (0, "target"): (1, 1.0), (0, "victim"): (2, 1.0), (1, "victim"): (2, 1.0),
    (1, "insult"): (1, 1.25), (2, "insult"): (2, 1.25),
}
NEGATED: Transducer = {
    (0, "negation"): (1, 1.0), (1, "insult"): (0, 0.5), (1, "listed"): (0, 0.25), (1, "threat"): (0, 0.25),
}
REPORTED: Transducer = {(0, "report"): (1, 1.0), (1, "insult"): (1, 0.6), (1, "listed"): (1, 0.6), (1, "threat"): (1, 0.4)}
SYMBOLS = ("insult", "listed", "threat", "target", "victim", "negation", "report")


def forms(verb: str) -> list[str]:
    """A verb with its English endings."""
    stem = verb.removesuffix("e")
    return [verb, verb + "s", stem + "ed", stem + "ing", verb + verb[-1] + "ed", verb + verb[-1] + "ing"]


THREAT_FORMS = [form for verb in THREATS for form in forms(verb)]


def compose(*machines: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One machine over joint states whose factors multiply."""
    joint = {}
    for states in product(*[sorted({s for s, _ in m} | {t for t, _ in m.values()}) for m in machines]):
        for symbol in SYMBOLS:
            steps = [m.get((s, symbol), (s, 1.0)) for m, s in zip(machines, states)]
            joint[states, symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return joint


class Grammar:
    """Scores texts; ``weights`` are learned insults and weights of listed words."""

    def __init__(self, weights: dict[str, float]):
        self.machine = compose(ADDRESSED, NEGATED, REPORTED)
        self.weights = weights
        self.listed = {
            **{w: ("report", 0.0) for w in REPORTS}, **{w: ("negation", 0.0) for w in NEGATIONS},
            **{w: ("target", 0.0) for w in TARGETS}, **{w: ("victim", 0.0) for w in VICTIMS},
            **{w: ("threat", weights.get(w, LISTED)) for w in THREAT_FORMS},
            **{w: ("insult" if weights.get(w, 0) > LISTED else "listed", weights.get(w, LISTED)) for w in INSULTS},
        }
        self.read: dict[str, tuple[str, float] | None] = {c: ("end", 0.0) for c in ".!?;\n"}

    def symbol(self, word: str) -> tuple[str, float] | None:
        if word in self.listed:
            return self.listed[word]
        for part in (word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]):
            if part in self.weights:
                return "insult", self.weights[part]
        return None

    def clauses(self, text: str) -> list[float]:
        """Score of each clause that matches."""
        found, total, threats, listed, state = [], 0.0, 0.0, 0.0, (0, 0, 0)
        for word in [*_PART.findall(_NOT.sub(" not", text.lower())), "\n"]:
            if word not in self.read:
                if len(self.read) > _HELD:
                    self.read = {c: ("end", 0.0) for c in ".!?;\n"}
                self.read[word] = self.symbol(word)
            if (step := self.read[word]) is None:
                continue
            if step[0] == "end":
                total += listed * (1.25 if state[0] else UNADDRESSED) + (threats if state[0] == 2 else 0)
                if total:
                    found.append(total)
                total, threats, listed, state = 0.0, 0.0, 0.0, (0, 0, 0)
            else:
                state, factor = self.machine[state, step[0]]
                if step[0] == "threat":
                    threats += step[1] * factor
                elif step[0] == "listed":
                    listed += step[1] * factor
                else:
                    total += step[1] * factor
        return found

    def score(self, text: str | None) -> float:
        return 1 - math.exp(-sum(self.clauses(text or "")) / 3)


def learn_insults(labelled: DataFrame, text: str = "text", label: str = "toxic") -> dict[str, float]:
    """Log-odds of words and word beginnings (marked ``*``) that are far more
    common in texts labelled 1, and the weights of listed words that these texts
    hold.  Counts cover all given texts."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.string())]
            columns += [pa.array([n[k] for n in seen.values()], pa.int64()) for k in (0, 1)]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, ["part", "clean", "toxic"])

        for batch in batches:
            for t, mark in zip(*batch.columns):
                words = set(_PART.findall(t.as_py().lower()))
                mark = mark.as_py()
                for part in words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}:
                    seen.setdefault(part, [0, 0])[mark] += 1
                if len(seen) > _HELD:
                    yield flush()
        yield flush()

    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.where("label in (0, 1)")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return {}
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    share = (a + b) / (clean + toxic)
    term = lambda x, n: F.when(x > 0, x * F.log(x / (n * share))).otherwise(0.0)
    ratio = 2 * (term(a, toxic) + term(b, clean) + term(toxic - a, toxic * (1 - share) / share)
                 + term(clean - b, clean * (1 - share) / share))
    odds = F.log((a + 0.5) / (b + 0.5))
    contrast = odds - math.log((toxic + 1) / (clean + 1))
    parts = (
        rows.mapInArrow(presence, "part string, clean bigint, toxic bigint")
        .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("part", (a + b).alias("n"), odds.alias("odds"), contrast.alias("contrast"), ratio.alias("ratio"))
    )
    strong = (F.col("ratio") >= EVIDENCE) & (F.col("contrast") >= CONTRAST) & (F.col("odds") >= ODDS)
    moved = F.greatest(F.lit(0.0), (F.col("n") * F.col("contrast") + TRUST * LISTED) / (F.col("n") + TRUST))
    listed = F.col("part").isin([*INSULTS, *THREAT_FORMS])
    found = parts.where(strong | listed).select("part", F.when(strong, F.col("odds")).otherwise(moved).alias("weight"))
    learned = {r.part: r.weight for r in found.limit(LEARNED + len(INSULTS + THREAT_FORMS) + 1).collect()}
    if len(learned.keys() - {*INSULTS, *THREAT_FORMS}) > LEARNED:
        raise ValueError(f"more than {LEARNED} insults pass the thresholds; raise EVIDENCE, CONTRAST or ODDS, or LEARNED")
    return learned


def toxicity_score(weights: dict[str, float], text: str = "text") -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(weights)
        for batch in batches:
            yield pa.array([grammar.score(t.as_py()) for t in batch], pa.float64())

    return score.asNondeterministic()(F.col(text))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    labels = labels_to_learn_from(read_table(spark, root, "labels").where(~held_out), "toxic")
    weights = learn_insults(docs.join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
