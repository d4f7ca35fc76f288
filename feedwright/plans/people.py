"""Fixed-width people records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.common import feed
from feedwright.sources.fixed_width import PEOPLE_LAYOUT, read_fixed_width


def ingest_fixed_width_people(spark: SparkSession, root: str) -> DataFrame:
    return read_fixed_width(feed(spark, root, "fixed_width_feed"), PEOPLE_LAYOUT)
