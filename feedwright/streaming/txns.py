"""Streaming jobs over transactions landing as files in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.plans.transactions import TXN_COLUMNS, event_date, first_versions
from feedwright.streaming.runner import (
    BATCH_COLUMN,
    latest_base,
    compact_change_log,
    for_each_batch,
    latest_per_key,
    read_batches,
    run_available,
    write_batch,
)

TXN_SCHEMA = T.StructType(
    [
        T.StructField("txnid", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("cid", T.LongType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("transtype", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)


def txn_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TXN_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


# -- first version of each transaction ------------------------------------------


def new_first_versions(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """First version of each txnid in ``rows`` that is not among the ``earlier`` ones.

    A missing txnid counts as one more id, but it is looked up on its own: a join that
    matches nulls would shuffle and sort the transactions again."""
    first = first_versions(rows)
    if earlier is None:
        return first
    seen = earlier.select(F.col("txnid").alias("_seen"))
    new = first.join(seen, F.col("txnid") == F.col("_seen"), "left_anti")
    return new if seen.where("_seen IS NULL").isEmpty() else new.where("txnid IS NOT NULL")


def dedup_first_versions(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Emit each txnid once: the first version to arrive (by arrival time, then
    the other fields, nulls smallest).

    The seen ids are those of the output's earlier batches, which are read as
    one column, so no transaction is kept in memory.  A replayed batch has the
    same rows and earlier batches, and it replaces its own output folder:
    restarts neither repeat nor lose ids."""

    def batch(df: DataFrame, batch_id: int) -> None:
        earlier = read_batches(df.sparkSession, output, before=batch_id)
        write_batch(new_first_versions(df, earlier), output, batch_id)

    run_available(txn_stream(spark, landing).writeStream.foreachBatch(for_each_batch(batch)), checkpoint)


def read_first_versions(spark: SparkSession, output: str) -> DataFrame:
    df = read_batches(spark, output)
    if df is None:
        return spark.createDataFrame([], TXN_SCHEMA)
    return df.select(*TXN_COLUMNS)


# -- running aggregates kept as a keyed output table -----------------------------


# Micro-batches between compactions of an aggregate's change log.
COMPACT_EVERY = 50


def _upsert_query(
    spark: SparkSession, aggregated: DataFrame, keys: list[str], output: str, checkpoint: str, schema: str
) -> None:
    """Run an update-mode aggregation whose changed groups are appended to a
    change log per micro-batch (a replayed batch replaces its own entry); the
    log is compacted every COMPACT_EVERY batches.  Each batch is used once,
    since every use computes its aggregation anew."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, output, batch_id)
        if batch_id and batch_id % COMPACT_EVERY == 0 and latest_base(spark, output) != batch_id:
            compact_change_log(spark, output, keys, schema, batch_id)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(batch)
    run_available(writer, checkpoint)


def city_daily_spend_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Counts and totals per city and event date over the whole stream, late
    rows included; the aggregation state lives in the checkpoint and each
    batch's changed groups supersede their earlier rows in the output."""
    rows = txn_stream(spark, landing).select("city", "amt", event_date("dt").alias("event_date"))
    agg = rows.where(F.col("event_date").isNotNull()).groupBy("city", "event_date").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt")
    )
    _upsert_query(spark, agg, ["city", "event_date"], output, checkpoint, CITY_DAILY_SCHEMA)


CITY_DAILY_SCHEMA = "city string, event_date date, txn_count bigint, total_amt double"


def read_city_daily(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["city", "event_date"], CITY_DAILY_SCHEMA).select(
        "city", "event_date", "txn_count", "total_amt"
    )


def running_spend_stream(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Running count and total per customer."""
    rows = txn_stream(spark, landing).where(F.col("cid").isNotNull())
    agg = rows.groupBy("cid").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt"))
    _upsert_query(spark, agg, ["cid"], output, checkpoint, RUNNING_SCHEMA)


RUNNING_SCHEMA = "cid bigint, txn_count bigint, total_amt double"


def read_running_spend(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["cid"], RUNNING_SCHEMA).select("cid", "txn_count", "total_amt")


# -- event-time aggregation with a watermark -------------------------------------


def spend_watermark_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, delay: str = "3 days"
) -> None:
    """Daily spend per city by event time.  The watermark trails the latest
    event time seen by ``delay``; a day's row is final once the watermark
    reaches that day, and rows for days already final are dropped.
    Finished rows are appended through the file sink (exactly once)."""
    rows = txn_stream(spark, landing).select(
        "city", "amt", event_date("dt").cast("timestamp").alias("event_ts")
    ).where(F.col("event_ts").isNotNull())
    agg = (
        rows.withWatermark("event_ts", delay)
        .groupBy("city", "event_ts")  # one value per day: its midnight in the session's time zone
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt"))
        .select("city", F.col("event_ts").cast("date").alias("event_date"), "txn_count", "total_amt")
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", output)
    run_available(writer, checkpoint)


def read_spend_watermark(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(CITY_DAILY_SCHEMA).parquet(output)


__all__ = [
    "BATCH_COLUMN",
    "TXN_SCHEMA",
    "city_daily_spend_stream",
    "dedup_first_versions",
    "read_city_daily",
    "read_first_versions",
    "read_running_spend",
    "read_spend_watermark",
    "running_spend_stream",
    "spend_watermark_stream",
]
