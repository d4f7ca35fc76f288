"""How spending, customers and products develop: restated months, retention of
customer cohorts, and products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.plans.transactions import event_date, latest_versions, txns

#: A month is closed at the beginning of this day of the next month.
CLOSING_DAY = 4
#: A product or pair counts if one in this many customers bought it.
MIN_SUPPORT = 1000
#: Products of one customer that a task pairs with all others at once.
PAIRED_AT_ONCE = 200


def restated_months(transactions: DataFrame) -> DataFrame:
    """Spend per month and category as known when the month closed, and as known now.

    What a transaction looked like matters only when a month closes, so its
    versions are first reduced to the last one before each close.  That leaves
    at most one row per transaction and month, however often it was sent."""
    state = F.struct("category", "amt", event_date("dt").alias("day"))
    # The month whose close is the first after the arrival.
    closes = F.trunc(F.col("ingest_ts") - F.expr(f"INTERVAL {CLOSING_DAY - 1} DAYS"), "month")
    known = transactions.groupBy("txnid", closes.alias("since")).agg(F.max_by(state, "ingest_ts").alias("s"))
    until = F.lead("since").over(Window.partitionBy("txnid").orderBy("since"))
    states = known.withColumn("until", until).select(
        F.trunc("s.day", "month").alias("month"), "s.category", "s.amt", "since", "until"
    ).where(F.col("month").isNotNull())
    closed = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    final = F.col("until").isNull()
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("amt"))), F.lit(0.0))
    return states.where(closed | final).groupBy("month", "category").agg(
        F.count_if(closed).alias("closed_count"), total(closed).alias("closed_amt"),
        F.count_if(final).alias("final_count"), total(final).alias("final_amt"),
    )


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Customers by the month of their first transaction, and how many of them
    are active in each later month.  A customer's months are a short list, so a
    customer with very many transactions costs no more than others."""
    month = F.trunc(event_date("dt"), "month")
    months = transactions.where(F.col("cid").isNotNull()).select("cid", month.alias("month")).where("month is not null")
    customers = months.groupBy("cid").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    after = F.months_between("month", "cohort_month").cast("int")
    active = customers.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", after.alias("months_after")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retained_share"),
    )


def bought_together(transactions: DataFrame, min_support: int = MIN_SUPPORT, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Pairs of products that at least one in ``min_support`` customers bought
    both of, with their lift over chance.

    No pair is more frequent than its products, so rare products are left out
    before any are paired.  The list of a customer with many products is split:
    each task pairs ``at_once`` of them with the rest."""
    bought = transactions.where("cid is not null and product is not null and (amt is null or amt >= 0)")
    bought = bought.select("cid", "product").distinct()
    n = bought.select("cid").distinct().count()
    sizes = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") * min_support >= n)
    frequent = bought.join(sizes.select("product"), "product")
    parts = frequent.groupBy("cid").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("parts"))
    listed = frequent.join(parts, "cid")
    one = listed.select("cid", F.col("product").alias("product_a"), F.pmod(F.hash("product"), "parts").alias("part"))
    other = listed.select("cid", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (
        one.join(other, ["cid", "part"]).where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both_customers"))
        .where(F.col("both_customers") * min_support >= n)
    )
    of = lambda side: sizes.select(F.col("product").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}"))
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "customers_a", "customers_b", "both_customers",
        (F.col("both_customers").cast("double") * n / chance).alias("lift"),
    )


def monthly_spend_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Spend per month and category when the month was closed, and after late
    and re-sent transactions."""
    return restated_months(txns(spark, root))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month come back in later months."""
    return retention_cohorts(latest_versions(txns(spark, root)))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs that the same customers buy more often than by chance."""
    return bought_together(latest_versions(txns(spark, root)))
