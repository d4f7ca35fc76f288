"""Periodic runs against a check of every period and stretch, on made-up words."""

import hashlib
from fractions import Fraction

import numpy as np

from feedwright.llm import periodic_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i - q if start is None else start
            elif start is not None:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a " * 3000, "a b " * 4, "a b c a b c a b c a b", "aab aab aab"]
    for _ in range(600):
        letters = "ab" if rng.random() < 0.5 else "abcdé"
        words = []
        while len(words) < rng.integers(5, 160):
            unit = list(rng.choice(list(letters), rng.integers(1, 14)))
            words += (unit * rng.integers(1, 7))[: rng.integers(1, 90)]
        texts.append("\t".join(words))
    texts += [" ".join(f"w{i % 700}" for i in range(2900)) + " " + "x y " * 2000]
    df = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, repeats string").coalesce(1)
    rows = periodic_runs.find_runs(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (r.text or "").split()
        runs = all_runs(words)
        assert [tuple(x) for x in r.repeats.runs] == runs, r.text
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.repeats.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report(spark):
    texts = {1: "x " + "a b " * 5 + "c c c c c c c", 2: None, 3: "a b a b a b a b z d e d e d e d e"}
    df = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    for r in periodic_runs.run_report(df).collect():
        runs = all_runs((texts[r.doc_id] or "").split())
        digest = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (r.n_runs, r.runs_sha256) == (len(runs), hashlib.sha256(digest.encode()).hexdigest())
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.run_report(df.limit(0)).collect() == []
