"""Exported files compared with what they were written from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.audit import row_differences
from feedwright.plans.common import feed, output_dir, table
from feedwright.plans.database import DB_CUSTOMER, offload
from feedwright.plans.sales import migrated_rows, write_migration
from feedwright.sources.files import read_orc, read_parquet


def compare_copies(copies: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Row differences of each named pair of source and copy."""
    reports = [row_differences(*pair).select(F.lit(name).alias("copy"), "*") for name, pair in copies.items()]
    return reduce(DataFrame.unionByName, reports)


def verify_file_exports(spark: SparkSession, root: str) -> DataFrame:
    """Writes the customer exports and the migrated sales feed, reads each copy
    back from its files and counts rows that are missing or extra."""
    customers = table(spark, root, DB_CUSTOMER)
    result = offload(spark, customers)
    result.snapshot.unpersist()
    base = result.external_path.rsplit("/", 1)[0]
    sales = migrated_rows(feed(spark, root, "sales_feed"))
    as_csv, as_json = write_migration(sales, output_dir(spark, "sales_exports"))
    return compare_copies({
        "customers_parquet": (customers, read_parquet(spark, f"{base}/parquet")),
        "customers_orc": (customers, read_orc(spark, f"{base}/orc")),
        "sales_csv": (sales, as_csv),
        "sales_json": (sales, as_json),
    })
