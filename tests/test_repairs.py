"""Inputs at the edges: damaged JSON lines, numbers with a line ending, a long
chain of shared keys, and transactions that are all valid.  All made up."""

from pyspark.sql import functions as F

from feedwright.functions.text import DIGITS
from feedwright.operators.graph import connected_components
from feedwright.plans.transactions import validate_txns


def test_digits_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("25",), ("25\r",), ("25\n",)], "s string")
    assert [r.ok for r in df.select(F.col("s").rlike(DIGITS).alias("ok")).collect()] == [True, False, False]


def test_a_chain_of_200_records_is_one_cluster(spark):
    links = spark.createDataFrame([(i, k) for i in range(200) for k in (i, i + 1)], "node int, key int")
    rows = connected_components(links).collect()
    assert len(rows) == 200 and {r.label for r in rows} == {0}


def test_validation_without_failing_rows(spark, feed_root, data_dir):
    txns = spark.read.parquet(f"{data_dir}/sf0.001/txns.parquet")
    good = validate_txns(spark, f"{data_dir}/sf0.001").where("valid").select("txnid", "ingest_ts")
    root = feed_root(txns=txns.join(good, ["txnid", "ingest_ts"], "left_semi").select(txns.columns))
    assert {r.valid for r in validate_txns(spark, root).select("valid").distinct().collect()} == {True}
