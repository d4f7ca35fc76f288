"""Restartable loading of a table in ordered batches.

Each batch is one value of a batch column (e.g. the arrival date) and one
partition of the target table.  A run first writes the rows still to load, laid
out by batch, to a folder of its own, in one pass over the source.  It then
commits batch after batch by pointing the table's partition at the written
files.  A commit takes effect wholly or not at all, and the table's own list of
partitions is the record of finished batches.  A new run starts with the last
of them, which it replaces rather than adds to.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_batches(spark: SparkSession, table: str) -> list[str]:
    """Batches that ``table`` holds, in order."""
    return sorted(unquote(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def load_in_batches(
    spark: SparkSession, source: DataFrame, table: str, batch_col: str, base: str, max_commits: int | None = None
) -> int:
    """Load ``source`` into ``table`` (created when missing), one commit per
    value of the date column ``batch_col``, which is never null.  Files go below
    ``base``.  Returns the number of commits; ``max_commits`` stops early (a
    planned stop)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY (`{batch_col}`) LOCATION '{base}/table'"
    )
    done = finished_batches(spark, table)
    if done:
        source = source.where(F.col(batch_col) >= F.lit(done[-1]).cast("date"))
    # One value per day, small by nature.
    batches = [str(r[0]) for r in source.select(batch_col).distinct().orderBy(batch_col).collect()]
    batches = batches[:max_commits]
    if not batches:
        return 0
    landed = f"{base}/run-{uuid.uuid4().hex[:12]}"
    due = source.where(F.col(batch_col) <= F.lit(batches[-1]).cast("date"))
    # Gathers a day's rows in few files, but splits a day that is large.
    due.hint("rebalance", batch_col).write.partitionBy(batch_col).parquet(landed)
    for batch in batches:
        partition = f"PARTITION (`{batch_col}` = DATE'{batch}')"
        location = f"LOCATION '{landed}/{batch_col}={batch}'"
        known = batch in done
        spark.sql(f"ALTER TABLE {table} {partition} SET {location}" if known else f"ALTER TABLE {table} ADD {partition} {location}")
    return len(batches)
