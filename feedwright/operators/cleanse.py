"""Cleansing: null keys, defaults, synonyms, deduplication and feed trailers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.rules import PROFESSION_SYNONYMS, UNKNOWN_PROFESSION


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement in one pass (no chaining)."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    return c if out is None else out.otherwise(c)


def standardize_values(df: DataFrame, cols: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumns({c: replace_values(c, mapping) for c in cols})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Collapse fully identical rows (partial aggregation before the shuffle)."""
    return df.distinct()


def cleanse(
    df: DataFrame,
    keys: Sequence[str] = ("custid",),
    defaults: Mapping[str, object] | None = None,
    mappings: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Null keys out, defaults in, synonyms replaced, then identical rows
    collapsed, so rows made equal by a replacement collapse too."""
    defaults = {"custprofession": UNKNOWN_PROFESSION} if defaults is None else defaults
    mappings = {"custprofession": PROFESSION_SYNONYMS} if mappings is None else mappings
    out = fill_defaults(drop_null_keys(df, keys), defaults)
    out = standardize_values_per_column(out, mappings)
    return dedup_rows(out)


def standardize_values_per_column(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Apply one replacement mapping per column (all in one projection)."""
    return df.withColumns({c: replace_values(c, m) for c, m in mappings.items()})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column."""
    return df.na.drop(how="any")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial window group
    limit before the shuffle: each map task forwards only its local winner per
    key, and a key holding a large share of the rows stays cheap."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key; with ``order_by`` the first row in that order,
    otherwise an arbitrary one."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return first_per_key(df, keys, order_by)


def is_trailer(line: Column | str = "line", prefix: str = "trailer") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.startswith(prefix)


def strip_trailer(lines: DataFrame, prefix: str = "trailer") -> DataFrame:
    """Remove footer lines (text starting with ``prefix``)."""
    return lines.where(~is_trailer("line", prefix))


def check_trailers(lines: DataFrame, prefix: str = "trailer") -> DataFrame:
    """One verdict row per file.

    A feed is complete when it holds exactly one trailer line, wherever it
    sits; ``count_ok`` also requires the declared count ``trailer:N`` to equal
    the number of other lines."""
    trailer = is_trailer("line", prefix)
    declared = F.regexp_extract(F.col("line"), rf"^{prefix}:([0-9]+)\z", 1)
    per_file = lines.groupBy("feed_file").agg(
        F.count_if(trailer).alias("trailer_lines"),
        F.count_if(~trailer).alias("other_lines"),
        F.max(F.when(trailer, F.when(declared != "", declared.try_cast("bigint")))).alias("_declared"),
        F.count_if(trailer & (declared != "")).alias("_valid"),
    )
    complete = F.col("trailer_lines") == 1
    declared_count = F.when(complete & (F.col("_valid") == 1), F.col("_declared"))
    return per_file.select(
        "feed_file",
        "trailer_lines",
        "other_lines",
        declared_count.alias("declared_count"),
        complete.alias("complete"),
        F.coalesce(complete & (declared_count == F.col("other_lines")), F.lit(False)).alias("count_ok"),
    )


def stage_table(df: DataFrame, partitions: int, cache: bool = True) -> DataFrame:
    """Spread a table over ``partitions`` and optionally keep it for repeated
    use (memory, spilling to disk).  Rows do not change.  The caller releases
    it with ``unpersist()``."""
    out = df.repartition(partitions)
    if cache:
        from pyspark import StorageLevel

        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out
