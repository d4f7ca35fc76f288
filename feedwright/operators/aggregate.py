"""Counting, summing and grouped summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.workspace import shared_dir


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_matching(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Several conditional counts in one pass."""
    return df.agg(*[F.count_if(c).alias(n) for n, c in conditions.items()])


def sum_global(c: Column | str) -> Column:
    """Sum skipping NULL; one NaN makes it NaN."""
    return F.sum(c)


def sum_nan_safe(c: Column | str) -> Column:
    """Sum of the values that are neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(~F.isnan(c), c))


def group_min_max(df: DataFrame, keys: Sequence[str], col: str, where: Column | None = None,
                  names: tuple[str, str] = ("maxval", "minval")) -> DataFrame:
    """Largest and smallest value per group, optionally over filtered rows.
    Values compare in their own type (numbers as numbers)."""
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(F.max(col).alias(names[0]), F.min(col).alias(names[1]))


def group_sum_avg(df: DataFrame, keys: Sequence[str], col: str,
                  names: tuple[str, str] = ("total", "mean")) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(names[0]), F.avg(col).alias(names[1]))


def group_having(df: DataFrame, keys: Sequence[str], col: str, threshold: float,
                 names: tuple[str, str] = ("total", "mean")) -> DataFrame:
    """Groups whose total is strictly above ``threshold``."""
    return group_sum_avg(df, keys, col, names).where(F.col(names[0]) > threshold)


def totals_before(df: DataFrame, order: str, columns: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """``df`` with the sum of each column over all rows before it; null in the
    first row.  ``order`` is unique and not null.

    Rows are dealt out in ranges of ``order`` and added up range by range; only
    the ranges' own totals, one row each, are summed across ranges."""
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "_range", *[F.sum(f"_{c}").over(before(Window.orderBy("_range"))).alias(f"_{c}") for c in columns]
    )
    inside = before(Window.partitionBy("_range").orderBy(order))
    either = lambda c: F.coalesce(F.sum(c).over(inside) + F.coalesce(f"_{c}", F.lit(0)), F.col(f"_{c}"))
    return ranges.join(totals, "_range").withColumns({f"{prefix}{c}": either(c) for c in columns}).select(
        *df.columns, *[f"{prefix}{c}" for c in columns]
    )
