"""Dimension tables whose keys last.

A dimension gives each distinct combination of values a number.  The table only
grows: combinations that are known keep their key, new ones are appended with
keys above all others.  A run that fails after this leaves keys that nothing
uses yet, and the next run takes them up.  One run at a time may add keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equal in all columns, null to null."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def open_dimension(spark: SparkSession, like: DataFrame, columns: Sequence[str], key: str, name: str, path: str) -> DataFrame:
    """The dimension table ``name``.  Its files live in ``path``, so that a
    session which doesn't know the table yet finds the keys of earlier ones."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.select(*columns).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (`{key}` bigint, {fields}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def add_members(spark: SparkSession, rows: DataFrame, columns: Sequence[str], key: str, name: str, path: str) -> DataFrame:
    """Appends the combinations of ``columns`` in ``rows`` that the dimension
    lacks, and returns the whole dimension."""
    known = open_dimension(spark, rows, columns, key, name, path)
    top = known.agg(F.max(key)).first()[0]
    found = rows.select(*columns).distinct()
    new = found.join(known, _same(found, known, columns), "left_anti")
    number = F.monotonically_increasing_id() + F.lit(0 if top is None else top + 1)
    new.select(number.alias(key), *columns).write.insertInto(name)
    return spark.table(name)


def with_key(rows: DataFrame, dimension: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``rows`` with the key of their combination of ``columns``."""
    return rows.join(dimension, _same(rows, dimension, columns)).select(*[rows[c] for c in rows.columns], dimension[key])
