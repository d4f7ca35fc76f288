"""History tables: every version that a key's values went through.

Deliveries arrive one after the other and name some keys with their values.  A
version begins with the delivery that brings other values than the one before,
and ends where the next version begins.  The table keeps closed versions in the
partition of the load that closed them and never writes them again; versions
still current are carried along from load to load.  The view over the table
names the last complete load, so replacing it is the one step that makes a load
visible, and a load that failed is simply done anew.  One load at a time may run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.sinks.tables import session_conf

VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]


def versions(states: DataFrame, key: str, values: Sequence[str], delivery: str, current: DataFrame | None = None) -> DataFrame:
    """Versions that begin with the deliveries in ``states`` (one row per key and
    delivery), and those of ``current`` continued, closed where a new one begins.

    Only a key's own deliveries are ordered, so a task holds as many rows of one
    key as there are deliveries in the load."""
    rows = states.select(key, *values, F.col(delivery).alias("valid_from"), F.lit(None).cast("int").alias("_known"))
    if current is not None:
        rows = rows.unionByName(current.select(key, *values, "valid_from", F.col("version").alias("_known")))
    in_order = Window.partitionBy(key).orderBy("valid_from")
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in values])
    begins = rows.withColumn("_same", same & (F.row_number().over(in_order) > 1)).where(~F.col("_same"))
    # A known version is the key's oldest row, since later deliveries come after it.
    first = F.coalesce(F.first("_known").over(in_order), F.lit(1))
    ends = F.lead("valid_from").over(in_order)
    return begins.select(
        key, (first + F.row_number().over(in_order) - 1).cast("int").alias("version"), *values,
        "valid_from", ends.alias("valid_to"), ends.isNull().alias("is_current"),
    )


def _progress(spark: SparkSession, name: str) -> tuple[int, str | None]:
    """Number of the last complete load and its last delivery."""
    if not spark.catalog.tableExists(name):
        return 0, None
    kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return int(kept["load"]), kept.get("through")


def add_deliveries(spark: SparkSession, states: DataFrame, name: str, key: str, values: Sequence[str], delivery: str, path: str) -> bool:
    """Add the deliveries of ``states`` that come after those in the history
    ``name``, which is created at ``path`` when missing, be it empty.  Returns
    whether there were any."""
    load, through = _progress(spark, name)
    later = states if through is None else states.where(F.col(delivery) > through)
    last = later.agg(F.max(delivery)).first()[0]
    if last is None and load:
        return False
    found = versions(later, key, values, delivery, spark.table(name).where("is_current") if load else None)
    store, columns = f"{name}_loads", [c for c in found.columns if c != "is_current"]
    fields = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store} ({fields}, load int, is_current boolean) USING parquet "
        f"PARTITIONED BY (load, is_current) LOCATION '{path}'"
    )
    load += 1
    listed = ", ".join(f"`{c}`" for c in columns)
    # Replaces whatever a failed load of this number left, and no other load.  Read
    # and written partitions differ, which only the dynamic mode allows.
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        found.select(*columns, F.lit(load).alias("load"), "is_current").write.insertInto(store, overwrite=True)
    through = "" if last is None else ", 'through' = '" + last.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('load' = '{load}'{through}) AS "
        f"SELECT {listed}, is_current FROM {store} WHERE load <= {load} AND (NOT is_current OR load = {load})"
    )
    return last is not None
