"""Generic operators on small made-up tables."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import dates as D
from feedwright.functions import text as X
from feedwright.operators import aggregate as A
from feedwright.operators.cleanse import dedup_by_key, drop_null_keys, fill_defaults, standardize_values
from feedwright.operators.enrich import apply_rule, apply_schema, mask_column
from feedwright.operators.ranking import rank_for, top_k


def test_grouped_summaries(spark):
    df = spark.createDataFrame([("a", 9, 1.0), ("a", 100, float("nan")), ("b", 30, None), ("b", 5, 2.5)], "k string, n int, v double")
    mm = {r.k: (r.maxval, r.minval) for r in A.group_min_max(df, ["k"], "n", F.col("n") > 5).collect()}
    assert mm == {"a": (100, 9), "b": (30, 30)}
    having = A.group_having(df.where(~F.isnan("v")), ["k"], "v", 1.5).collect()
    assert [(r.k, r.total) for r in having] == [("b", 2.5)]
    sums = df.agg(A.sum_global("v").alias("all"), A.sum_nan_safe("v").alias("safe")).first()
    assert math.isnan(sums.all) and sums.safe == 3.5
    counts = A.count_matching(df, {"big": F.col("n") > 20, "nulls": F.col("v").isNull()}).first()
    assert (counts.big, counts.nulls) == (2, 1)
    assert A.count_rows(df).first().n_rows == 4


def test_cleansing_steps(spark):
    df = spark.createDataFrame([(1, None, "Actor"), (None, "x", "Reporter"), (2, "y", "actor")], "id int, a string, p string")
    out = standardize_values(fill_defaults(drop_null_keys(df, ["id"]), {"a": "-"}), ["p"], {"Actor": "Stars"})
    assert sorted(map(tuple, out.collect())) == [(1, "-", "Stars"), (2, "y", "actor")]
    dd = dedup_by_key(spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "id int, s string"), ["id"], [F.col("s").asc_nulls_first()])
    assert sorted(map(tuple, dd.collect())) == [(1, "a"), (2, None)]


def test_schema_rules_and_masks(spark):
    df = spark.createDataFrame([("1", "x y", "7")], "a string, b string, c string")
    typed = apply_schema(df, T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                                           T.StructField("age", T.ShortType())]))
    assert typed.dtypes == [("id", "int"), ("name", "string"), ("age", "smallint")]
    ruled = apply_rule(typed, "mail", X.derive_email, "name", "id")
    assert ruled.first().mail == "X.y1@example.com"
    masked = mask_column(ruled, "name", "name_hash", "s")
    assert "name" not in masked.columns and len(masked.first().name_hash) == 64


def test_text_helpers(spark):
    df = spark.createDataFrame([(" ab ", "a-b c")], "s string, t string")
    raw, trimmed = X.padding_lengths("s")
    r = df.select(raw.alias("raw"), trimmed.alias("trim"), X.slice_field("t", 2, 3).alias("sl"),
                  X.merge_fields("s", "t", sep="|").alias("m"), X.flag_contains("t", "b").alias("f")).first()
    assert (r.raw, r.trim, r.sl, r.m, r.f) == (4, 2, "-b ", " ab |a-b c", True)


def test_date_helpers(spark):
    df = spark.createDataFrame([("03-15-2024", dt.date(2024, 3, 15))], "s string, d date")
    r = df.select(
        D.reformat_date("s").alias("iso"), D.parse_dates(F.lit("2024/03/15"), ["MM-dd-yyyy", "yyyy/MM/dd"]).alias("multi"),
        D.in_trailing_months("d", "2024-04-10", 1).alias("in1"), D.in_trailing_months("d", "2024-05-10", 1).alias("in2"),
        D.timestamp_to_date(F.lit("2024-03-15 23:59:59").cast("timestamp")).alias("td"),
    ).first()
    assert (r.iso, r.multi, r.in1, r.in2, r.td) == ("2024-03-15", dt.date(2024, 3, 15), True, False, dt.date(2024, 3, 15))
    stamps = D.load_stamps()
    assert df.select(stamps["load_dt"].alias("x")).first().x is not None


def test_listed_ranking_and_top_k(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 1), (3, 9)], "k int, v int")
    got = sorted((r.k, r.v, r.rn) for r in rank_for(df, "k", [1, 3], [F.col("v").desc()], "rn").collect())
    assert got == [(1, 5, 2), (1, 7, 1), (3, 9, 1)]
    assert [(r.v, r.rank) for r in top_k(df, [F.col("v").desc()], 2, rank="rank").collect()] == [(9, 1), (7, 2)]
