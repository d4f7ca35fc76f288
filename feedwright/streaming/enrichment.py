"""Transactions joined to customers while both arrive.

A transaction waits until its customer is known, however long that takes.  Both
streams run as one query.  Logs of files that only grow hold every transaction
and customer seen, so each is new exactly once.  That makes the join simple: new
transactions are logged with their customer's profession, if the customer is
known, and a micro-batch emits those that have one, and waiting transactions of
new customers.  Nothing waits in memory, and the joins are Spark's own, so a
customer with very many transactions burdens no single task.  A batch that is
run again replaces its own files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import categorize
from feedwright.operators.cleanse import first_per_key
from feedwright.plans.customers import keyed_customers
from feedwright.plans.transactions import TXN_COLUMNS
from feedwright.streaming.feeds import line_stream
from feedwright.streaming.runner import BATCH_COLUMN, for_each_batch, read_batches, run_available, write_batch
from feedwright.streaming.txns import new_first_versions, txn_stream

ENRICHED_SCHEMA = (
    "txnid bigint, cid bigint, dt string, amt double, transtype string, city string, product string, profession string, cat string"
)

TXN_FIELDS = ["txnid", "cid", "dt", "amt", "transtype", "city", "product"]


def _arrivals(spark: SparkSession, txn_landing: str, line_landing: str) -> DataFrame:
    """Rows that hold either a transaction or a customer line."""
    transactions = txn_stream(spark, txn_landing).select(F.struct(*TXN_COLUMNS).alias("txn"))
    lines = keyed_customers(line_stream(spark, line_landing), keep=("feed_file", "line_no"))
    customers = lines.select(F.struct("custid", "feed_file", "line_no", "custprofession").alias("customer"))
    return transactions.unionByName(customers, allowMissingColumns=True)


def _new_customers(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``cid`` and ``profession`` of the customers that are not among the ``earlier``
    ones, from the first line of each."""
    first = first_per_key(lines, ["custid"], [F.col(c).asc() for c in ("feed_file", "line_no", "custprofession")])
    first = first.select(F.col("custid").cast("long").alias("cid"), F.col("custprofession").alias("profession"))
    return first if earlier is None else first.join(earlier.select("cid"), "cid", "left_anti")


def enriched_txn_stream(spark: SparkSession, txn_landing: str, line_landing: str, output: str, log: str, checkpoint: str) -> None:
    """Process what has landed.  ``output`` receives each transaction once, when
    its customer is known; ``log`` keeps what later batches need."""
    txn_log, customer_log, waiting = f"{log}/txns", f"{log}/customers", f"{log}/waiting"

    def batch(df: DataFrame, batch_id: int) -> None:
        def earlier(path: str) -> DataFrame | None:
            return read_batches(df.sparkSession, path, before=batch_id)

        arrived = df.where(F.col("txn").isNotNull()).select("txn.*")
        lines = df.where(F.col("customer").isNotNull()).select("customer.*")
        write_batch(_new_customers(lines, earlier(customer_log)), customer_log, batch_id)
        customers = read_batches(spark, customer_log, before=batch_id + 1)
        known, new = customers.drop(BATCH_COLUMN), customers.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

        # Every customer has a profession, so a transaction without one has no known customer.
        fresh = new_first_versions(arrived, earlier(txn_log)).select(*TXN_FIELDS)
        write_batch(fresh.join(known, "cid", "left"), txn_log, batch_id)
        txns = spark.read.parquet(f"{txn_log}/{BATCH_COLUMN}={batch_id}")
        held = earlier(waiting)
        due = [txns.where("profession IS NOT NULL")] + ([] if held is None else [held.drop(BATCH_COLUMN).join(new, "cid")])
        found = reduce(DataFrame.unionByName, due).withColumn("cat", categorize("profession"))
        write_batch(txns.where("profession IS NULL AND cid IS NOT NULL").select(*TXN_FIELDS), waiting, batch_id)
        write_batch(found, output, batch_id)

    run_available(_arrivals(spark, txn_landing, line_landing).writeStream.foreachBatch(for_each_batch(batch)), checkpoint)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    empty = spark.createDataFrame([], ENRICHED_SCHEMA)
    rows = read_batches(spark, output)
    return empty if rows is None else rows.select(*empty.columns)
