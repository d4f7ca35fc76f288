"""Phrase mining against a plain count of all phrases, on made-up words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwright.llm import collocations


def expected(rows, per_language, min_count):
    counts, size = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            size[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in phrases.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, p.decode(), -a, l, r, size[lang], -s))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = ["The", "a", "ß", "É", *(f"w{i}" for i in range(40))]
    pick = lambda: words[int(len(words) * rng.random() ** 2)]
    made = lambda n: "".join(pick() + rng.choice([" "] * 12 + ["\t ", ", ", "\n", ".", " - "]) for _ in range(n))
    passage = "alpha beta gamma delta"
    texts = [made(n) + (passage if n % 2 else "") for n in (3000, *range(60))]
    return [(t, lang) for t in texts for lang in ("en", None, "und")] + [(None, "en"), ("", "de"), ("x y", "fr"), (" ,", "fr")] + [("q r s", "es")] * 9


@pytest.mark.parametrize("per_language,min_count", [(2000, 10), (40, 10), (7, 3), (1, 10)])
def test_phrases_equal_a_full_count(spark, rows, per_language, min_count):
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int")
    found = collocations.mine_collocations(docs, per_language, min_count)
    assert sorted(map(tuple, found.collect())) == expected(rows, per_language, min_count)


def test_frontier_widens(spark, rows, monkeypatch):
    """With nothing in reserve the first step leaves languages open."""
    monkeypatch.setattr(collocations, "REACH", 1)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.mine_collocations(docs, 30).collect())) == expected(rows, 30, 10)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine_collocations(docs).collect() == []
