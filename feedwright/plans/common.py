"""Shared plumbing for jobs: inputs by table name and published outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from feedwright.sources.feeds import read_feed, read_table_at, table_path
from feedwright.workspace import run_dir, unique_name


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_feed(spark, table_path(root, name))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table_at(spark, root, name)


def output_dir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def table_name(job: str) -> str:
    """A table name for this run alone."""
    return unique_name(job)


def lasting_name(job: str, root: str) -> str:
    """The table name of ``job`` for inputs in ``root``, the same in every run."""
    return f"{job}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:10]}"
