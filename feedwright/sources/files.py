"""Spark file sources with the dialect options feeds need.

For files already on storage.  Prefer declared schemas: inference costs an
extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    header: bool = False,
    mode: str = "PERMISSIVE",
    base_path: str | None = None,
    **options: str,
) -> DataFrame:
    """Read one or many CSV files/folders as one table.

    Without a schema the types are inferred (``inferSchema``).  With a header
    and a schema, ``enforceSchema`` is off so a file whose header names its
    columns in another order raises instead of being misread."""
    r = spark.read.option("header", str(header).lower()).option("mode", mode)
    if schema is not None:
        r = r.schema(schema)
        if header:
            r = r.option("enforceSchema", "false")
    else:
        r = r.option("inferSchema", "true")
    if base_path:
        r = r.option("basePath", base_path)
    r = r.options(**options)
    return r.csv(list(paths) if not isinstance(paths, str) else paths)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    r = spark.read.options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)
