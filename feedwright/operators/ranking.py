"""Per-key ranking, n-th pick and top-k."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], output: str) -> DataFrame:
    """Number each key's rows from 1 in ``order`` (a total order should be
    given so the numbering is repeatable)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(output, F.row_number().over(w))


def rank_for(
    df: DataFrame, key: str, values: Sequence[object], order: Sequence[Column], output: str
) -> DataFrame:
    """``rank_within`` for listed keys only, filtered before ranking."""
    return rank_within(df.where(F.col(key).isin(list(values))), [key], order, output)


def nth_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, output: str) -> DataFrame:
    """Each key's n-th row in ``order``.  The rank filter lets Spark keep only
    the first ``n`` rows per key in each map task before the shuffle."""
    return rank_within(df, keys, order, output).where(F.col(output) == n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """First ``k`` rows in ``order`` (a distributed take-ordered), optionally
    numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def _renamed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})


def _null_safe_on(left: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    """Null-safe equality of ``left``'s columns with renamed right-side columns."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(F.col(f"{prefix}{c}"))
        cond = e if cond is None else cond & e
    return cond


def rank_within_split(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    output: str,
    max_group_rows: int = 2_000_000,
    max_hot_keys: int = 100_000,
    key_counts: DataFrame | None = None,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``rank_within`` that never numbers more than about ``max_group_rows``
    rows of one key in one task.

    Keys are counted first (a partial aggregation), and the list of those above
    the limit is kept as a small checkpoint, so they are counted once.  Keys at or
    below the limit are ranked with an ordinary window.  Rows of larger keys are range
    partitioned on (key, order), so each range holds a contiguous slice of one
    key's ordering; the ranges are frozen with a reliable checkpoint (range
    bounds come from sampling and must not change between the two uses below),
    each slice is numbered locally, and a slice's offset is the row count of
    the earlier slices of its key.  Only the hot-key list (at most
    rows / ``max_group_rows`` entries, and checked against ``max_hot_keys``)
    and the per-slice counts are broadcast.  ``key_counts`` (keys and ``_n``)
    may be supplied when the row count per key is cheaper to get another way,
    e.g. as a product of per-side counts for a join result.  ``rows_of`` may give
    the rows of ``df`` for a table of keys when that is cheaper than filtering
    ``df``, e.g. by filtering one side of a join before it is shuffled."""
    from feedwright.workspace import shared_dir

    counts = key_counts if key_counts is not None else df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    shared_dir(df.sparkSession)
    hot = counts.where(F.col("_n") > max_group_rows).checkpoint(eager=True)
    stats = hot.agg(F.count(F.lit(1)).alias("k"), F.sum("_n").alias("rows")).first()
    n_hot, n_hot_rows = stats["k"], stats["rows"]
    if n_hot == 0:
        return rank_within(df, keys, order, output)
    listed = F.broadcast if n_hot <= max_hot_keys else lambda keys: keys
    hot_keys = listed(_renamed(hot.select(*keys), keys, "_hk_").withColumn("_hot", F.lit(True)))
    tagged = df.join(hot_keys, _null_safe_on(df, keys, "_hk_"), "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("_hot"), F.lit(False)).alias("_hot")
    )
    cold = rank_within(tagged.where(~F.col("_hot")).drop("_hot"), keys, order, output)

    slices = max(2, -(-int(n_hot_rows) // max_group_rows) + 1)
    hot_rows = tagged.where(F.col("_hot")).drop("_hot") if rows_of is None else rows_of(listed(hot.select(*keys)))
    ranged = (
        hot_rows.repartitionByRange(slices, *[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = rank_within(ranged, list(keys) + ["_p"], order, "_local")
    sizes = ranged.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    offsets = F.broadcast(_renamed(offsets, list(keys) + ["_p"], "_ok_"))
    joined = local.join(offsets, _null_safe_on(local, list(keys) + ["_p"], "_ok_"), "inner")
    ranked_hot = joined.select(
        *[local[c] for c in df.columns], (F.col("_off") + F.col("_local")).cast("int").alias(output)
    )
    return cold.unionByName(ranked_hot)
