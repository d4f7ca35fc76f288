"""Transaction jobs: joins with curated customers, recency ranking, spend
reports, validation, version merging and period reports over ``txns``.

The house account can carry a large share of all transactions, so:
aggregations run partially before their shuffle; the spend report is
aggregated per customer before the join; a left lookup is an inner join plus an
anti join (both split skewed keys under adaptive execution); and per-key picks
use rank filters, which Spark limits per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.dates import in_trailing_months, parse_date
from feedwright.functions.text import normalize_name
from feedwright.operators.cleanse import first_per_key
from feedwright.operators.dimensions import add_members, with_key
from feedwright.operators.joins import denormalize, flag_activity, lookup_left, orphans
from feedwright.operators.ranking import nth_within, rank_within, rank_within_split, top_k
from feedwright.plans.common import lasting_name, output_dir, table, table_name
from feedwright.plans.customers import cleansed_customers, curated_customers, customer_lines
from feedwright.sinks.files import write_single_file
from feedwright.sinks.tables import rebuild_table
from feedwright.workspace import lasting_dir, shared_dir

TXNS = "txns"
TXN_COLUMNS = ["txnid", "dt", "cid", "amt", "category", "product", "city", "state", "transtype", "ingest_ts"]
VERSION_FIELDS = ["dt", "cid", "amt", "category", "product", "city", "state", "transtype"]

# Reference date and period of the last-month reports.
AS_OF = dt.date(2025, 6, 30)
PERIOD_MONTHS = 1

# Customers whose transactions the listed-recency job numbers.
LISTED_CUSTOMERS = [7000000, 10000000]

ACTIVE_LABEL = "repeating customer"
INACTIVE_LABEL = "customer didnt do any trans in last 1 month"

WIDE_CUSTOMER_COLS = ["custid", "profession", "isapilot", "typeofdata", "age", "mailid", "cat"]
WIDE_TXN_COLS = ["txnid", "amt", "transtype", "city", "product", "dt"]
WIDE_ORDER = ["custid", "txnid", "profession", "isapilot", "typeofdata", "age", "mailid", "cat",
              "amt", "transtype", "city", "product", "dt"]
RECENCY_COLS = ["custid", "transorder", "cat", "profession", "city", "product", "dt"]


def txns(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, TXNS)


def event_date(c: Column | str = "dt") -> Column:
    """Event date: ``dt`` read strictly as MM-dd-yyyy."""
    return parse_date(c, "MM-dd-yyyy")


# -- transforms ----------------------------------------------------------------


def wide_table(curated: DataFrame, transactions: DataFrame) -> DataFrame:
    """Curated customers joined to their transactions (inner, repeats multiply)."""
    joined = denormalize(curated, transactions, "custid", "cid", WIDE_CUSTOMER_COLS, WIDE_TXN_COLS)
    return joined.select(*WIDE_ORDER)


def recency_order() -> list[Column]:
    """Newest first by strict event date (undated last), then txnid
    descending, then the descriptive columns and the stored date text, nulls
    first; rows still tied are identical in every published column."""
    return [
        event_date("dt").desc_nulls_last(),
        F.col("txnid").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("cat", "profession", "city", "product", "dt")],
    ]


# Most rows of one customer that one task numbers; larger customers (a house
# account) are numbered in range slices.
MAX_ROWS_PER_CUSTOMER_TASK = 2_000_000


def recency_feed(wide: DataFrame, max_group_rows: int = MAX_ROWS_PER_CUSTOMER_TASK,
                 key_counts: DataFrame | None = None, rows_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number each customer's rows from 1, newest first."""
    ranked = rank_within_split(wide, ["custid"], recency_order(), "transorder", max_group_rows, key_counts=key_counts, rows_of=rows_of)
    return ranked.select(*RECENCY_COLS)


def pair_counts(curated: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows per customer of the customer-transaction join, as the product of
    each side's count per id: two partial aggregations instead of the join."""
    left = curated.groupBy("custid").agg(F.count(F.lit(1)).alias("_l"))
    right = (
        transactions.where(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    joined = left.join(right, left["custid"].cast("bigint") == right["cid"])
    return joined.select("custid", (F.col("_l") * F.col("_r")).alias("_n"))


def wide_rows_of(curated: DataFrame, transactions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """``wide_table`` for a table of ``custid`` alone: the transactions of all
    others are left out before the join."""

    def rows_of(ids: DataFrame) -> DataFrame:
        theirs = transactions.join(ids, transactions["cid"] == ids["custid"].cast("bigint"), "left_semi")
        return wide_table(curated, theirs)

    return rows_of


def spend_report(curated: DataFrame, transactions: DataFrame, threshold: float = 500.0) -> DataFrame:
    """Total and mean amount per city, category, profession and payment type
    over customer-transaction pairs, groups above ``threshold``.

    Transactions are first summed per (customer, city, payment type), which
    collapses a hot customer before anything is shuffled; the join then
    attaches each curated row's category and profession, so repeated customer
    rows still multiply their transactions."""
    per_customer = (
        transactions.where(F.col("cid").isNotNull())
        .groupBy("cid", "city", "transtype")
        .agg(F.sum("amt").alias("_s"), F.count("amt").alias("_n"))
    )
    people = curated.select(F.col("custid").cast("bigint").alias("cid"), "cat", "profession")
    pairs = per_customer.join(people, "cid")
    report = pairs.groupBy("city", "cat", "profession", "transtype").agg(
        F.sum("_s").alias("total_amt"), F.sum("_n").alias("_n")
    )
    return report.where(F.col("total_amt") > threshold).select(
        "city", "cat", "profession", "transtype", "total_amt", (F.col("total_amt") / F.col("_n")).alias("avg_amt")
    )


def latest_versions(transactions: DataFrame) -> DataFrame:
    """One row per txnid: the latest ingest_ts, ties to the greatest version
    comparing the other fields in order, nulls smallest."""
    order = [F.col("ingest_ts").desc()] + [F.col(c).desc_nulls_last() for c in VERSION_FIELDS]
    return first_per_key(transactions, ["txnid"], order).select(*TXN_COLUMNS)


def first_versions(transactions: DataFrame) -> DataFrame:
    """One row per txnid: the earliest ingest_ts, ties to the smallest version
    comparing the other fields in order, nulls smallest."""
    order = [F.col("ingest_ts").asc()] + [F.col(c).asc_nulls_first() for c in VERSION_FIELDS]
    return first_per_key(transactions, ["txnid"], order).select(*TXN_COLUMNS)


def validation_errors() -> Column:
    """Names of the failed rules, in rule order; empty when all pass."""
    rules = [
        ("bad_date", event_date("dt").isNull()),
        ("null_cid", F.col("cid").isNull()),
        ("bad_amount", F.col("amt").isNull() | F.isnan("amt")),
        ("bad_transtype", ~F.coalesce(F.col("transtype").isin("cash", "credit"), F.lit(False))),
        ("null_category", F.col("category").isNull()),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def validate(transactions: DataFrame) -> DataFrame:
    errors = validation_errors()
    return transactions.select(*TXN_COLUMNS, errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


# -- jobs over customers and transactions ---------------------------------------


def customer_txn_wide_table(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Rebuild the wide catalog table and return it."""
    wide = wide_table(curated_customers(customer_lines(spark, root)), txns(spark, root))
    name = name or lasting_name("customer_txn_wide", root)
    rebuild_table(spark, wide, name, output_dir(spark, "customer_txn_wide"))
    return spark.table(name)


def customer_recency_feed(spark: SparkSession, root: str) -> DataFrame:
    """Numbered transactions per customer, newest first, published as one
    JSON-lines file and returned read back.  Customers are curated once, for
    counting their transactions and for the join."""
    curated, transactions = curated_customers(customer_lines(spark, root)).persist(), txns(spark, root)
    path = output_dir(spark, "recency_feed")
    try:
        feed_df = recency_feed(wide_table(curated, transactions), key_counts=pair_counts(curated, transactions),
                               rows_of=wide_rows_of(curated, transactions))
        write_single_file(feed_df, path, "json")
    finally:
        curated.unpersist()
    return spark.read.schema(feed_df.schema).json(path)


def customer_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """The customer reporting pipeline: curate once, rebuild the wide table,
    publish the recency feed (one JSON-lines file) from the published wide
    table rather than a second join, replace the report table, and return the
    report read back.  The report sums transactions per customer before
    joining, so it does not need the wide table."""
    curated = curated_customers(customer_lines(spark, root)).persist()
    try:
        transactions = txns(spark, root)
        wide_name = lasting_name("customer_txn_wide", root)
        rebuild_table(spark, wide_table(curated, transactions), wide_name, output_dir(spark, "customer_txn_wide"))
        write_single_file(recency_feed(spark.table(wide_name)), output_dir(spark, "recency_feed"), "json")
        report_name = lasting_name("customer_spend_report", root)
        report = spend_report(curated, transactions)
        rebuild_table(spark, report, report_name, output_dir(spark, "customer_spend_report"))
    finally:
        curated.unpersist()
    return spark.table(report_name)


def customer_activity_lookup(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_customers(customer_lines(spark, root))
    joined = lookup_left(curated, txns(spark, root), "custid", "cid", ["custid", "mailid", "cat"], ["amt", "transtype"])
    labelled = flag_activity(joined, "_matched", "transactionornot", ACTIVE_LABEL, INACTIVE_LABEL)
    return labelled.select("custid", "amt", "transtype", "mailid", "cat", "transactionornot")


def rank_recency_for_listed(spark: SparkSession, root: str) -> DataFrame:
    """Recency numbering for the listed customers, filtered before ranking
    (the filter reaches the scan and the join)."""
    curated = curated_customers(customer_lines(spark, root)).where(F.col("custid").isin(LISTED_CUSTOMERS))
    transactions = txns(spark, root).where(F.col("cid").isin(LISTED_CUSTOMERS))
    return recency_feed(wide_table(curated, transactions), key_counts=pair_counts(curated, transactions))


def recent_txns(transactions: DataFrame, n: int) -> DataFrame:
    """Each customer's ``n`` newest transactions, all that its ``n`` newest joined
    rows can hold: a customer's row joins every transaction, so one with ``n``
    transactions before it has at least as many joined rows before it."""
    order = [event_date("dt").desc_nulls_last(), F.col("txnid").desc_nulls_last(),
             *[F.col(c).asc_nulls_first() for c in ("city", "product", "dt")]]
    ranked = rank_within(transactions.where(F.col("cid").isNotNull()), ["cid"], order, "_recent")
    return ranked.where(F.col("_recent") <= n).drop("_recent")


def nth_recent_txn(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each customer's n-th newest joined row.  Transactions are cut to the
    newest before the join, so no join or sort holds a house account's history."""
    wide = wide_table(curated_customers(customer_lines(spark, root)), recent_txns(txns(spark, root), n))
    return nth_within(wide, ["custid"], recency_order(), n, "transorder").select(*RECENCY_COLS)


def orphan_txns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose cid is NULL or names no cleansed customer."""
    known = cleansed_customers(customer_lines(spark, root))
    return orphans(txns(spark, root), known, "cid", "custid").select(*TXN_COLUMNS, "reason")


def inactive_customers_last_month(spark: SparkSession, root: str) -> DataFrame:
    """Curated customers with no dated transaction in the month to AS_OF.

    Transactions are aggregated per cid first (count, latest date, any in
    period), then joined to the distinct curated ids."""
    per_cid = (
        txns(spark, root)
        .where(F.col("cid").isNotNull())
        .select("cid", event_date("dt").alias("d"))
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.max("d").alias("last_date"),
            F.max(F.coalesce(in_trailing_months("d", AS_OF, PERIOD_MONTHS), F.lit(False))).alias("_active"),
        )
    )
    ids = curated_customers(customer_lines(spark, root)).select("custid").distinct()
    joined = ids.join(per_cid, ids["custid"].cast("bigint") == per_cid["cid"], "left")
    return joined.where(~F.coalesce(F.col("_active"), F.lit(False))).select(
        "custid", F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"), "last_date"
    )


# -- jobs over transactions alone ------------------------------------------------


def trailing_month_txns(spark: SparkSession, root: str) -> DataFrame:
    t = txns(spark, root)
    return t.where(F.coalesce(in_trailing_months(event_date("dt"), AS_OF, PERIOD_MONTHS), F.lit(False))).select(*TXN_COLUMNS)


def top_customers_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    totals = txns(spark, root).where(F.col("cid").isNotNull()).groupBy("cid").agg(F.sum("amt").alias("total_amt"))
    order = [F.col("total_amt").desc_nulls_last(), F.col("cid").asc()]
    return top_k(totals, order, k, rank="rank").select(F.col("rank").cast("int"), "cid", "total_amt")


def customer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = txns(spark, root).where(F.col("cid").isNotNull()).select("cid", "amt", event_date("dt").alias("d"))
    return t.groupBy("cid").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count("d").alias("dated_count"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_distinct("d").alias("active_days"),
        F.sum("amt").alias("total_amt"),
    )


def late_txn_report(spark: SparkSession, root: str, late_days: int = 3) -> DataFrame:
    t = txns(spark, root).select(event_date("dt").alias("event_date"), F.to_date("ingest_ts").alias("_arrived"))
    t = t.where(F.col("event_date").isNotNull()).withColumn("_lag", F.datediff("_arrived", "event_date"))
    return t.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("_lag") > late_days).alias("late_count"),
        F.count_if(F.col("_lag") < 0).alias("early_count"),
        F.max("_lag").alias("max_lag_days"),
    )


def validate_txns(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its failed rules.  Valid rows go to a clean
    table and failing rows to a quarantine table, in one pass over the input:
    the checked rows are written once, partitioned by validity, and both
    tables are views of that write."""
    checked = validate(txns(spark, root))
    path = output_dir(spark, "validated_txns")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
    # The schema is declared: either kind of row may be missing.
    columns = checked.drop("valid").schema
    spark.catalog.createTable(table_name("txns_clean"), path=f"{path}/valid=true", source="parquet", schema=columns)
    spark.catalog.createTable(table_name("txns_quarantine"), path=f"{path}/valid=false", source="parquet", schema=columns)
    return spark.read.schema(checked.schema).parquet(path).select(*TXN_COLUMNS, "errors", F.col("valid").cast("boolean").alias("valid"))


def upsert_txns(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Merge all transactions into the latest-version table and return it."""
    from feedwright.operators.merge import merge_into_table

    name = name or lasting_name("txns_latest", root)
    merge_into_table(spark, txns(spark, root), name, key="txnid", order=[F.col("ingest_ts")] + [F.col(c) for c in VERSION_FIELDS])
    return spark.table(name).select(*TXN_COLUMNS)


def customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_versions(txns(spark, root))
    t = latest.where(F.col("cid").isNotNull()).select("cid", "amt", event_date("dt").alias("d")).where(F.col("d").isNotNull())
    return t.groupBy("cid", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt"), F.avg("amt").alias("avg_amt")
    )


def city_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_versions(txns(spark, root))
    return daily_city_totals(latest)


def daily_city_totals(transactions: DataFrame) -> DataFrame:
    t = transactions.select("city", "amt", event_date("dt").alias("event_date")).where(F.col("event_date").isNotNull())
    return t.groupBy("city", "event_date").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt"))


def approx_distinct_customers_by_city(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per city; the sketch merges partially before the
    shuffle, so a busy city costs no more than a quiet one."""
    return txns(spark, root).groupBy("city").agg(F.approx_count_distinct("cid", rsd).alias("approx_customers"))


def approx_amount_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based 50th, 90th and 99th percentiles per category (rank error
    at most n / accuracy)."""
    amt = F.when(~F.isnan("amt"), F.col("amt"))
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    return (
        txns(spark, root)
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))
    )


# -- spending segments ------------------------------------------------------------

# Quintile cut points of each feature give scores 1 (worst) to 5 (best).
SEGMENT_QUANTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, first match wins: (name, condition on r/f/m scores).
SEGMENT_RULES = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "f >= 4 AND r >= 3"),
    ("big_spenders", "m >= 4 AND r >= 3"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("hibernating", "r <= 2"),
]
DEFAULT_SEGMENT = "regular"


def _score(c: Column, cuts: list[float], higher_is_better: bool) -> Column:
    """1..5 by quintile cut points; NULL features score 1."""
    n_below = sum((F.when(c > F.lit(x), 1).otherwise(0) for x in cuts), F.lit(0))
    score = (n_below + 1) if higher_is_better else (5 - n_below)
    return F.when(c.isNull(), F.lit(1)).otherwise(score).cast("int")


def spend_segments(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary features per customer over the latest
    version of each transaction, scored by global quintiles and mapped to a
    segment.  Recency counts days from the customer's last dated transaction
    to the latest such date of any customer.

    The quintiles come from one sketch aggregate (twelve numbers reach the
    driver); scoring is then a projection, so no step gathers customers into
    one task."""
    latest = latest_versions(transactions).where(F.col("cid").isNotNull())
    feats = latest.select("cid", "amt", event_date("dt").alias("d")).groupBy("cid").agg(
        F.max("d").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(F.when(~F.isnan("amt"), F.col("amt"))), F.lit(0.0)).alias("monetary"),
    )
    # One row per customer, reused by three aggregates: written once as a
    # reliable checkpoint rather than recomputed from the transactions.
    shared_dir(transactions.sparkSession)
    feats = feats.checkpoint(eager=True)
    as_of = feats.agg(F.max("last_date")).first()[0]
    feats = feats.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_date")) if as_of else F.lit(None).cast("int"))
    qs = feats.agg(
        F.percentile_approx("recency_days", SEGMENT_QUANTILES, accuracy).alias("r"),
        F.percentile_approx("frequency", SEGMENT_QUANTILES, accuracy).alias("f"),
        F.percentile_approx("monetary", SEGMENT_QUANTILES, accuracy).alias("m"),
    ).first()
    scored = feats.select(
        "cid", "last_date", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), list(qs["r"] or []), higher_is_better=False).alias("r"),
        _score(F.col("frequency"), list(qs["f"] or []), higher_is_better=True).alias("f"),
        _score(F.col("monetary"), list(qs["m"] or []), higher_is_better=True).alias("m"),
    )
    seg = None
    for name, cond in SEGMENT_RULES:
        seg = F.when(F.expr(cond), F.lit(name)) if seg is None else seg.when(F.expr(cond), F.lit(name))
    return scored.select(
        "cid", "last_date", "recency_days", "frequency", "monetary",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        seg.otherwise(F.lit(DEFAULT_SEGMENT)).alias("segment"),
    )


def customer_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    return spend_segments(txns(spark, root))


def txn_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date, how many transaction rows were re-sends of an id
    already received, and how many of those changed the amount.

    Versions of one id are numbered by arrival (ties by the other fields, so
    exact repeats are adjacent); a re-send is any version after the first, and
    it changed the amount when its amount differs from the previous version's
    (NULL-safe).  The numbering splits an id with very many versions into
    range slices, and the previous version is found by joining on (id, number),
    a unique key, so no task gathers a large group."""
    order = [F.col("ingest_ts").asc()] + [F.col(c).asc_nulls_first() for c in VERSION_FIELDS]
    versions = rank_within_split(txns(spark, root), ["txnid"], order, "_v").select("txnid", "amt", "ingest_ts", "_v")
    previous = versions.select("txnid", (F.col("_v") + 1).alias("_v"), F.col("amt").alias("_prev_amt"))
    resent = versions.where(F.col("_v") > 1).join(previous, ["txnid", "_v"], "left")
    changed = ~F.col("amt").eqNullSafe(F.col("_prev_amt"))
    return resent.groupBy(F.to_date("ingest_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("resent_rows"),
        F.count_if(changed).alias("amount_changed"),
        F.count_distinct("txnid").alias("resent_ids"),
    )


def append_txn_batches(spark: SparkSession, root: str, stop_after: int | None = 1) -> DataFrame:
    """Load transactions into a catalog table in daily arrival batches.

    The load stops after ``stop_after`` dates, as a stopped run would, and is
    then run again: the second run starts with the last date that landed, which
    it replaces, and loads the rest.  Returns the table's rows."""
    from feedwright.operators.batches import load_in_batches

    source = txns(spark, root).withColumn("ingest_date", F.to_date("ingest_ts"))
    name = lasting_name("txns_batches", root)
    base = lasting_dir(spark, name)
    load_in_batches(spark, source, name, "ingest_date", base, max_commits=stop_after)
    load_in_batches(spark, source, name, "ingest_date", base)
    return spark.table(name).select(*TXN_COLUMNS)


# -- star schema ---------------------------------------------------------------

DIMENSIONS = {"place": ["city", "state"], "article": ["category", "product"]}


def publish_txn_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Transactions as a fact table with place and article dimensions.

    Names are stripped and upper-cased first, so spellings of one city share a
    place.  Dimensions and their keys last from run to run; the fact table is
    published anew."""
    facts = latest_versions(txns(spark, root)).select(
        "txnid", event_date("dt").alias("event_date"), "cid",
        *[normalize_name(c).alias(c) for c in ("city", "state", "category", "product", "transtype")], "amt",
    )
    for dimension, columns in DIMENSIONS.items():
        name = lasting_name(f"dim_{dimension}", root)
        members = add_members(spark, facts, columns, f"{dimension}_key", name, lasting_dir(spark, name))
        facts = with_key(facts, members, columns, f"{dimension}_key")
    name = lasting_name("fact_txns", root)
    facts = facts.select(
        "txnid", "event_date", "cid", "place_key", "city", "state", "article_key", "category", "product", "transtype", "amt"
    )
    rebuild_table(spark, facts, name, output_dir(spark, "fact_txns"))
    return spark.table(name)
