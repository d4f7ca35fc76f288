"""JDBC sources and sinks.

Credentials and URLs come from the caller and are never logged.  A range read
splits the key space into ``num_partitions`` strides; when bounds are not
given they are taken from the table's own min and max (one small query), so no
rows fall outside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Have the database run ``query`` (filters and subqueries run there)."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as parallel key ranges over ``column``."""
    props = properties or {}
    if lower is None or upper is None:
        bounds = read_jdbc_query(
            spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", props
        ).first()
        lower = int(bounds["lo"]) if bounds and bounds["lo"] is not None else 0
        upper = int(bounds["hi"]) + 1 if bounds and bounds["hi"] is not None else 1
    return (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(num_partitions),
            **props,
        )
        .load()
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict[str, str] | None = None) -> None:
    """Replace (or append to) a database table; one connection per task."""
    df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {})).mode(mode).save()
