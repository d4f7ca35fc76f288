"""Turns raw documents into token ids for training, stage by stage.

Quality rules and the quality classifier drop poor documents, near duplicates
are reduced to one each, documents that contain benchmark passages are dropped,
and the rest is encoded.  Every stage's result is written as Parquet and read
again, so a failed run loses one stage at most and no stage computes another's
work anew.

All stages accept null, empty and repeated rows and empty tables: documents
without words fail the quality rules, the others keep what they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import bpe_codec, decontaminate, quality_rules, rule_ensemble, simhash_groups
from feedwright.llm.common import labels_to_learn_from, read_table
from feedwright.workspace import run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the strict rule policy."""
    ledger = quality_rules.rule_ledger(docs, into="_rules")
    return ledger.where(quality_rules.passes(F.col("_rules")["fail_bits"], quality_rules.STRICT)).drop("_rules")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score below one half.  The rules already removed
    most poor documents, so the classifier learns from the labelled ones among
    all documents."""
    labels = labels_to_learn_from(read_table(spark, sf_dir, "labels"), "quality")
    labelled = read_table(spark, sf_dir, "documents").join(labels, "doc_id", "left_semi")
    model = rule_ensemble.fit_quality(rule_ensemble.measure_texts(labelled), labels)
    return rule_ensemble.good_texts(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash_groups.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    return decontaminate.clean_texts(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return bpe_codec.encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    base = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
