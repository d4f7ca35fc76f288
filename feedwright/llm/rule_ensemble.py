"""Quality classifier: a sparse ensemble of readable rules.

Small trees over text statistics are grown on labelled texts.  Every path from
a root is a rule, a conjunction of comparisons.  A lasso logistic regression
over the rules keeps few of them, and those are compiled into one column
expression.  Statistics are computed once per text with built-in functions and
written to the checkpoint folder; training and scoring both read them there.

Defined results: a null or empty text has zero statistics and is scored like
any other; without labels of both kinds every score is the smoothed share of
label 1; null labels are ignored; repeated rows are scored one by one; other
columns are ignored.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import fold_of, read_table
from feedwright.llm.quality_rules import rule_ledger
from feedwright.workspace import shared_dir

TREES = 12
DEPTH = 3
LASSO = 0.002
#: Most combinations of kept and broken rules that the weights are fitted to,
#: the most frequent first.  Labelled texts fall into far fewer.
PATTERNS = 50_000
SEED = 7

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def text_statistics(ledger: str = "ledger") -> dict[str, Column]:
    """Statistics by name, from a column of quality measures."""
    m = lambda n: F.col(ledger)[n].cast("double")
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return {
        "words": m("n_words"),
        "word_length": share(m("word_chars"), m("n_words")),
        "symbols": share(m("n_symbols"), m("n_words")),
        "capitals": share(m("n_capitals"), m("word_chars")),
        "repeated_lines": share(m("n_dup_lines"), m("n_lines")),
        "repeated_words": share(m("n_repeat_words"), m("n_words")),
        "echoed_words": share(m("n_echo_words"), m("n_words")),
        "words_per_line": share(m("n_words"), m("n_lines")),
    }


def _holds(conditions: tuple[Condition, ...], stats: dict[str, Column]) -> Column:
    out = F.lit(True)
    for name, sign, value in conditions:
        out = out & (stats[name] <= value if sign == "<=" else stats[name] > value)
    return out


@dataclass
class RuleModel:
    """Rules with their weights; the score is the logistic of their sum."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, stats: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from a root to a node, out of a printed tree or forest."""
    paths, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            paths.add(tuple(sorted({c for _, c in path})))
    return paths


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label") -> RuleModel:
    """Fit on statistic columns ``names`` and a 0/1 column ``label``."""
    # Training passes over the rows many times, so they are dealt to the cores once.
    cores = labelled.sparkSession.sparkContext.defaultParallelism
    labelled = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *names)
    labelled = labelled.repartition(cores).checkpoint()
    seen = {int(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    yes, no = seen.get(1, 0), seen.get(0, 0)
    if not yes or not no:
        return RuleModel(math.log((yes + 1) / (no + 1)), [])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows)
    rules = sorted(tree_paths(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log((yes + 1) / (no + 1)), [])
    stats = {n: F.col(n) for n in names}
    marks = F.concat(*[F.when(_holds(r, stats), "1").otherwise("0") for r in rules])
    patterns = labelled.groupBy(marks.alias("marks"), "label").count().orderBy(F.desc("count"), "marks", "label")
    seen_as = patterns.limit(PATTERNS).collect()
    intercept, weights = lasso(
        np.array([[c == "1" for c in r.marks] for r in seen_as], float),
        np.array([r.label for r in seen_as]), np.array([r["count"] for r in seen_as], float), LASSO,
    )
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def lasso(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float, steps: int = 2_000) -> tuple[float, np.ndarray]:
    """Logistic regression of ``y`` on ``x``, whose rows occur ``n`` times, with
    an absolute penalty on all weights but the intercept (accelerated proximal
    gradient)."""
    x, n = np.column_stack([np.ones(len(x)), x]), n / n.sum()
    rate = 4 / np.linalg.eigvalsh((x * n[:, None]).T @ x)[-1]
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        new = ahead - rate * (x.T @ (n * (1 / (1 + np.exp(-x @ ahead)) - y)))
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        grown = (1 + math.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / grown * (new - w), new, grown
    return float(w[0]), w[1:]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the statistics per row, written to the checkpoint folder."""
    shared_dir(docs.sparkSession)
    measured = rule_ledger(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")))
    return measured.select("id", *[c.alias(n) for n, c in text_statistics().items()]).checkpoint()


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality") -> RuleModel:
    """Learn from the measured texts that ``labels`` marks 0 or 1."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where("label in (0, 1)").distinct()
    return fit_rules(measured.join(marks, "id"), list(text_statistics()))


def good_texts(docs: DataFrame, model: RuleModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""
    ledger, stats = "_quality_ledger", "_quality_statistics"
    measured = rule_ledger(docs, text, into=ledger)
    measured = measured.withColumn(stats, F.struct(*[c.alias(n) for n, c in text_statistics(ledger).items()]))
    score = model.score({n: F.col(stats)[n] for n in text_statistics()})
    return measured.where(score >= least).drop(ledger, stats)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds."""
    held_out = fold_of("doc_id", 3) == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    measured = measure_texts(read_table(spark, root, "documents"))
    score = fit_quality(measured, labels).score({n: F.col(n) for n in text_statistics()})
    return measured.select(F.col("id").alias("doc_id"), score.alias("score")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
