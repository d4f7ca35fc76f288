"""Merging new versions into a keyed table without a transactional table format.

The table's rows are dealt into buckets by a hash of their key, one partition
each, and the catalog's list of partitions says which files hold a bucket.  A
merge reads and writes only the buckets that its updates touch: their merged
rows go to new files, and each partition is then pointed at its own.  Readers
see a bucket either before or after the merge, a failed merge leaves the rest as
it was, and running a merge again is harmless: the newest version of each key is
found anew from the bucket and the updates.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.batches import finished_batches
from feedwright.operators.cleanse import first_per_key
from feedwright.workspace import run_dir

#: Buckets of a new table.  Choose so that a bucket takes a task or two to rewrite.
BUCKETS = 16
_BUCKET = "_bucket"


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Newest row per ``key`` over the current rows and the updates, ``order``
    ascending meaning older (nulls oldest)."""
    both = updates if current is None else current.unionByName(updates.select(*current.columns))
    return first_per_key(both, [key], [o.desc_nulls_last() for o in order])


def merge_into_table(
    spark: SparkSession,
    updates: DataFrame,
    name: str,
    key: str,
    order: Sequence[Column],
    base: str | None = None,
    buckets: int = BUCKETS,
) -> list[int]:
    """Merge ``updates`` into ``name`` (created when missing): new keys are
    inserted, older versions replaced.  Returns the buckets written.

    ``name`` is a view without the bucket column; ``<name>_buckets`` is the
    table.  Its number of buckets stays what it was created with."""
    base, store = base or run_dir(spark, f"{name}-buckets"), f"{name}_buckets"
    if not spark.catalog.tableExists(store):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema.fields)
        spark.sql(
            f"CREATE TABLE {store} ({columns}, {_BUCKET} int) USING parquet PARTITIONED BY ({_BUCKET}) "
            f"LOCATION '{base}/table' TBLPROPERTIES ('buckets' = '{buckets}')"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{c}`' for c in updates.columns)} FROM {store}")
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {store} ('buckets')").first()["value"])
    updates = updates.withColumn(_BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    known = {int(b) for b in finished_batches(spark, store)}
    touched = sorted(r[0] for r in updates.select(_BUCKET).distinct().collect())
    if not touched:
        return []
    current = spark.table(store).where(F.col(_BUCKET).isin(touched))
    landed = f"{base}/merge-{uuid.uuid4().hex[:12]}"
    merge_latest(current, updates, key, order).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(landed)
    new = [b for b in touched if b not in known]
    for b in touched:
        if b in known:
            spark.sql(f"ALTER TABLE {store} PARTITION ({_BUCKET} = {b}) SET LOCATION '{landed}/{_BUCKET}={b}'")
    if new:
        parts = " ".join(f"PARTITION ({_BUCKET} = {b}) LOCATION '{landed}/{_BUCKET}={b}'" for b in new)
        spark.sql(f"ALTER TABLE {store} ADD {parts}")
    spark.catalog.refreshTable(store)
    return touched
