"""Key joins between curated customers and transactions.

No strategy is forced: the customer side grows with the data, so the choice
between a broadcast and a shuffle join is left to adaptive execution, which
measures the actual size at run time and also splits skewed partitions (a house
account can carry a large share of all transactions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(df: DataFrame, left_key: str, right_key: str, right: DataFrame) -> Column:
    return df[left_key].cast("bigint") == right[right_key].cast("bigint")


def denormalize(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Inner equi-join keeping named columns of each side; repeats multiply
    and a NULL key never matches."""
    joined = left.join(right, _key(left, left_key, right_key, right), "inner")
    return joined.select(*[left[c] for c in left_cols], *[right[c] for c in right_cols])


def lookup_left(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    matched_flag: str = "_matched",
) -> DataFrame:
    """Left join, one row per match plus one NULL-padded row per unmatched
    left row, with a boolean ``matched_flag`` that does not depend on the
    right side's values.

    Written as an inner join plus an anti join against the distinct right keys:
    both halves split skewed keys (a left outer join cannot split a skewed right
    side), and the key set is aggregated before it is shuffled."""
    matched = denormalize(left, right, left_key, right_key, left_cols, right_cols).withColumn(matched_flag, F.lit(True))
    keys = right.select(F.col(right_key).cast("bigint").alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key].cast("bigint") == keys["_rk"], "left_anti").select(
        *[left[c] for c in left_cols],
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
        F.lit(False).alias(matched_flag),
    )
    return matched.unionByName(unmatched)


def flag_activity(df: DataFrame, matched_flag: str, output: str, active: str, inactive: str) -> DataFrame:
    """Label matched rows ``active`` and unmatched rows ``inactive``."""
    return df.withColumn(output, F.when(F.col(matched_flag), F.lit(active)).otherwise(F.lit(inactive))).drop(matched_flag)


def orphans(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str, reason: str = "reason") -> DataFrame:
    """Fact rows whose key is NULL or names no dimension row, with a reason.

    Each task hashes its share of the distinct dimension keys and streams the
    facts past them, so its memory does not depend on how many facts share a key."""
    keys = dims.select(F.col(dim_key).cast("bigint").alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    missing = facts.join(keys.hint("shuffle_hash"), facts[fact_key].cast("bigint") == keys["_dk"], "left_anti")
    why = F.when(F.col(fact_key).isNull(), F.lit("null_" + fact_key)).otherwise(F.lit("unknown_" + fact_key))
    return missing.withColumn(reason, why)
