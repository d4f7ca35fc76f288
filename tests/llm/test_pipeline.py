"""All stages of the corpus pipeline on small made-up tables."""

import numpy as np
import pytest

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed, words=120):
    rng = np.random.default_rng(seed)
    return " ".join(f"word{int(300 * rng.random() ** 2)}" + ("." if i % 12 == 11 else "") for i in range(words))


@pytest.fixture
def tables(spark, feed_root):
    item = "this passage of ten words and more stands in a benchmark item"
    texts = [sentences(i) for i in range(30)]
    texts += [texts[0], texts[0] + " end", f"{sentences(99)} {item} {sentences(98)}", None, "", "too short", "spam " * 300]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOC)
    labels = spark.createDataFrame([(i, int(i < 30), 0) for i in range(len(texts))] + [(1, None, None)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string")
    return docs, labels, benchmark, feed_root


def test_stages(spark, tables):
    docs, labels, benchmark, feed_root = tables
    root = feed_root(documents=docs, labels=labels, benchmark=benchmark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept["quality_rules"] == {*range(33)}
    assert kept["quality_classifier"] >= {*range(1, 30)}
    assert len(kept["near_duplicates"] & {0, 30, 31}) == 1 and kept["near_duplicates"] >= {*range(1, 30)}
    assert 32 not in kept["decontamination"] and kept["encoding"] == kept["decontamination"] >= {*range(1, 30)}
    for r in docs.collect():
        assert len(r.ids) > 0 and r.decoded


def test_empty_tables(spark, tables):
    docs, labels, benchmark, feed_root = tables
    root = feed_root(documents=docs.limit(0), labels=labels.limit(0), benchmark=benchmark.limit(0))
    assert corpus_pipeline.run(spark, root).collect() == []
