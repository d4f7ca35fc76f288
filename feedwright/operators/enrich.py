"""Enrichment: derived customer columns, pattern spreads, masks and keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.rules import CUSTOMER_TAG, EMAIL_DOMAIN
from feedwright.functions.text import (
    categorize,
    derive_email,
    flag_contains,
    keep_if_like,
    merge_fields,
    normalize_name,
    salted_sha256,
)


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose names and types by position (values that do not fit become NULL)."""
    return df.select(*[F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def apply_rule(df: DataFrame, output: str, rule: Callable[..., Column], *inputs: Column | str) -> DataFrame:
    """Add or replace ``output`` with a Column-to-Column rule applied to inputs."""
    args = [F.col(i) if isinstance(i, str) else i for i in inputs]
    return df.withColumn(output, rule(*args))


def keep_customers(df: DataFrame, min_age: int = 20, exclude: str = "Reporter") -> DataFrame:
    """Customers older than ``min_age`` whose profession does not contain
    ``exclude`` (case-sensitive)."""
    return df.where((F.col("custage") > min_age) & ~F.col("custprofession").contains(exclude))


def enrich_customers(df: DataFrame, tag: str = CUSTOMER_TAG) -> DataFrame:
    """Pilot flag, constant tag and full name over cleansed customer rows."""
    return df.select(
        F.col("custid"),
        F.col("custprofession").alias("profession"),
        flag_contains("custprofession", "Pilot", null_as=False).alias("isapilot"),
        F.lit(tag).alias("typeofdata"),
        F.col("custage").alias("age"),
        merge_fields("custfname", "custlname").alias("fullname"),
    )


def curate(df: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Curated customers: filter, then upper-case name, e-mail and category."""
    enriched = enrich_customers(keep_customers(df))
    return enriched.select(
        "custid",
        "profession",
        "isapilot",
        "typeofdata",
        "age",
        normalize_name("fullname").alias("trimmedname"),
        derive_email("fullname", "custid", domain).alias("mailid"),
        categorize("profession").alias("cat"),
    )


def spread_by_pattern(df: DataFrame, col: str, patterns: Mapping[str, str]) -> DataFrame:
    """One column per LIKE pattern holding the value on a match, else NULL."""
    return df.withColumns({name: keep_if_like(col, p) for name, p in patterns.items()})


def mask_column(df: DataFrame, col: str, output: str, salt: str) -> DataFrame:
    """Replace a clear-text column with its salted SHA-256 digest in
    ``output``; the clear column is dropped."""
    masked = df.withColumn(output, salted_sha256(col, salt))
    return masked if output == col else masked.drop(col)


def add_surrogate_key(df: DataFrame, name: str = "surrogate_key") -> DataFrame:
    """Unique, non-consecutive 64-bit key per row (partition id in the high
    bits, position in the low bits); unique within one evaluation."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)
