"""Customer curation: parse the headerless customer feed, cleanse it, enrich it
with name, e-mail and category rules, and report on it.

The feed arrives as lines (``customer_feed``).  Parsing is a per-line column
expression, cleansing ends in one distinct (partially aggregated before its
shuffle), and every enrichment is a native expression, so the whole curation is
one scan, one shuffle and code-generated projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.rules import PROFESSION_SYNONYMS, UNKNOWN_PROFESSION
from feedwright.functions.text import categorize, display_name, empty_to_null, merge_fields, normalize_name, salted_sha256, strict_int
from feedwright.operators.aggregate import totals_before
from feedwright.operators.cleanse import check_trailers, cleanse, drop_incomplete, first_per_key, replace_values, strip_trailer
from feedwright.operators.enrich import add_surrogate_key, curate, keep_customers, spread_by_pattern
from feedwright.operators.history import add_deliveries
from feedwright.operators.sql import curate_in_sql, register_rules
from feedwright.plans.common import feed, lasting_name, output_dir, table, table_name
from feedwright.sinks.tables import save_table
from feedwright.sinks.files import write_single_file
from feedwright.sources.delimited import (
    CUSTOMER_DECLARED_SCHEMA,
    CUSTOMER_FIELDS,
    CUSTOMER_SCHEMA,
    customer_rows,
    infer_delimited_schema,
    read_delimited,
    reject_lines,
    split_fields,
    split_lines,
)

CUSTOMER_FEED = "customer_feed"

# A file is suspect when its share of rejected lines is more than 5/4 of the earlier files'.
DRIFT = (5, 4)

# Salt of the shareable name mask.
NAME_MASK_SALT = "cust-salt-01"


def customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root, CUSTOMER_FEED)


# -- transforms over feed lines ------------------------------------------------


def keyed_customers(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Five-field rows with a key, UNKNOWN default and synonyms applied,
    before repeated rows collapse, and the columns ``keep`` of their lines."""
    rows = customer_rows(lines, keep).where(F.col("custid").isNotNull())
    prof = replace_values(F.coalesce(F.col("custprofession"), F.lit(UNKNOWN_PROFESSION)), PROFESSION_SYNONYMS)
    return rows.withColumn("custprofession", prof)


def cleansed_customers(lines: DataFrame) -> DataFrame:
    """Well-formed, keyed, standardised and deduplicated customer rows."""
    return cleanse(customer_rows(lines), keys=["custid"])


def curated_customers(lines: DataFrame) -> DataFrame:
    """Curated customers: custid, profession, isapilot, typeofdata, age,
    trimmedname, mailid, cat."""
    return curate(cleansed_customers(lines))


# -- jobs ----------------------------------------------------------------------


def cleanse_customers(spark: SparkSession, root: str) -> DataFrame:
    """Parse, drop null keys, default professions, map synonyms, dedup."""
    return cleansed_customers(customer_lines(spark, root))


def curate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Curated customer rows.

    The job first records a trailer verdict per feed file (published as a
    table, so an operator can hold back incomplete feeds), removes trailer
    lines, and curates the rest; null keys are dropped during cleansing."""
    lines = customer_lines(spark, root)
    save_table(check_trailers(lines), table_name("customer_feed_trailers"))
    return curated_customers(strip_trailer(lines))


def curate_customers_sql(spark: SparkSession, root: str) -> DataFrame:
    """Curated customer rows from a SQL statement that calls the customer rules
    by name, for analysts who work in SQL."""
    return curate_in_sql(spark, cleansed_customers(strip_trailer(customer_lines(spark, root))))


def customer_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each cleansing stage, in one pass over the lines."""
    lines = customer_lines(spark, root)
    parts = split_fields("line")
    staged = lines.select(parts.alias("_f")).select(
        (F.size("_f") == len(CUSTOMER_FIELDS)).alias("parsed"),
        strict_int(empty_to_null(F.get("_f", 0))).alias("custid"),
        empty_to_null(F.get("_f", 1)).alias("custfname"),
        empty_to_null(F.get("_f", 2)).alias("custlname"),
        strict_int(empty_to_null(F.get("_f", 3))).alias("custage"),
        empty_to_null(F.get("_f", 4)).alias("prof"),
    )
    keyed = F.col("parsed") & F.col("custid").isNotNull()
    after = replace_values(F.coalesce(F.col("prof"), F.lit(UNKNOWN_PROFESSION)), PROFESSION_SYNONYMS)
    whole = F.struct("custid", "custfname", "custlname", "custage", after.alias("p"))
    return staged.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("parsed")).alias("parsed_rows"),
        F.count_if(F.col("parsed") & F.col("custid").isNull()).alias("null_key_rows"),
        F.count_if(keyed).alias("keyed_rows"),
        F.count_if(keyed & F.col("prof").isNull()).alias("unknown_rows"),
        F.count_if(keyed & F.col("prof").isin("Actor", "Artist", "Cine stars")).alias("stars_before"),
        F.count_if(keyed & (after == "Stars")).alias("stars_after"),
        F.count_distinct(F.when(keyed, whole)).alias("distinct_rows"),
        F.count_distinct(F.when(keyed, F.struct("custid", "custfname"))).alias("id_name_rows"),
    )


def dedup_customer_by_id_name(spark: SparkSession, root: str) -> DataFrame:
    """One row per (custid, custfname): the first by custlname, custage,
    custprofession, nulls first."""
    rows = keyed_customers(customer_lines(spark, root))
    order = [F.col(c).asc_nulls_first() for c in ("custlname", "custage", "custprofession")]
    return first_per_key(rows, ["custid", "custfname"], order).select(*CUSTOMER_FIELDS)


def check_customer_trailers(spark: SparkSession, root: str) -> DataFrame:
    """Per-file trailer verdicts."""
    return check_trailers(customer_lines(spark, root))


def split_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with at least five fields whose key and age are strict integers."""
    return split_lines(customer_lines(spark, root))


def reject_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines ``split_customer_lines`` does not accept, with a reason."""
    return reject_lines(customer_lines(spark, root))


def customer_feed_permissive(spark: SparkSession, root: str) -> DataFrame:
    return read_delimited(customer_lines(spark, root), CUSTOMER_SCHEMA, "PERMISSIVE")


def customer_feed_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    return read_delimited(customer_lines(spark, root), CUSTOMER_SCHEMA, "DROPMALFORMED")


def customer_feed_declared(spark: SparkSession, root: str) -> DataFrame:
    """Declared schema with a 16-bit age; the non-null id and first name are
    enforced after reading."""
    return read_delimited(customer_lines(spark, root), CUSTOMER_DECLARED_SCHEMA, "DROPMALFORMED", enforce_not_null=True)


def customer_feed_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Headerless feed with column types inferred from the data, as positional
    columns ``_c0``..``_c4``.  Inference is one aggregate over all lines (the
    type per column is the narrowest of int, bigint, double and string that
    every non-empty value fits); the lines are then read permissively with it."""
    lines = customer_lines(spark, root)
    schema = infer_delimited_schema(lines, len(CUSTOMER_FIELDS))
    return read_delimited(lines, schema, "PERMISSIVE")


def drop_incomplete_customers(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete(customer_feed_drop_malformed(spark, root))


def pilots_over_35(spark: SparkSession, root: str) -> DataFrame:
    rows = split_customer_lines(spark, root)
    return rows.where((F.col("custprofession") == "Pilot") & (F.col("custage") > 35))


def spread_profession_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Pilot flag, full name, text age and one column per profession pattern."""
    kept = keep_customers(cleansed_customers(customer_lines(spark, root)))
    out = kept.select(
        "custid",
        F.col("custprofession").alias("profession"),
        F.coalesce(F.col("custprofession").contains("Pilot"), F.lit(False)).alias("isapilot"),
        F.lit("CustInfo").alias("typeofdata"),
        merge_fields("custfname", "custlname").alias("fullname"),
        F.col("custage").cast("string").alias("stringage"),
    )
    return spread_by_pattern(out, "profession", {"pilot": "%Pilot%", "stars": "%Stars%"})


def customer_display_names(spark: SparkSession, root: str) -> DataFrame:
    rows = cleansed_customers(customer_lines(spark, root))
    return rows.select(
        "custid",
        normalize_name("custfname").alias("normalized_first"),
        display_name("custfname", "custlname").alias("display_name"),
    )


def mask_customer_names(spark: SparkSession, root: str) -> DataFrame:
    cur = curated_customers(customer_lines(spark, root))
    return cur.select("custid", "profession", "age", "cat", salted_sha256("trimmedname", NAME_MASK_SALT).alias("masked_name"))


def add_customer_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return add_surrogate_key(curated_customers(customer_lines(spark, root)))


def categorize_professions(spark: SparkSession, root: str) -> DataFrame:
    profs = cleansed_customers(customer_lines(spark, root)).select(F.col("custprofession").alias("profession")).distinct()
    return profs.select("profession", categorize("profession").alias("cat"))


def profession_age_range(spark: SparkSession, root: str) -> DataFrame:
    cur = curated_customers(customer_lines(spark, root)).where(F.col("age") > 25)
    return cur.groupBy("profession").agg(F.max("age").alias("maxage"), F.min("age").alias("minage"))


def category_age_range(spark: SparkSession, root: str) -> DataFrame:
    cur = curated_customers(customer_lines(spark, root)).where(F.col("age") > 5)
    return cur.groupBy("cat").agg(F.max("age").alias("maxage"), F.min("age").alias("minage"))


def export_sorted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Curated customers sorted by custid, written as one JSON-lines file and
    returned in that order, read back from the file."""
    cur = curated_customers(customer_lines(spark, root))
    path = output_dir(spark, "customers_sorted")
    write_single_file(cur.orderBy("custid"), path, "json")
    return spark.read.schema(cur.schema).json(path).orderBy("custid")


def customer_feed_rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected customer lines counted per feed file and reason, to spot a
    broken upstream export (one partial aggregation over the rejects)."""
    rejects = reject_lines(customer_lines(spark, root))
    return rejects.groupBy("feed_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def customer_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each feed file's share of rejected lines against that of all files before
    it, to flag a broken export early.  Suspect files count for later ones."""
    lines = customer_lines(spark, root)
    rejected = reject_lines(lines).groupBy("feed_file").agg(F.count(F.lit(1)).alias("n"))
    files = lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("line_count")).join(rejected, "feed_file", "left")
    files = files.select("feed_file", "line_count", F.coalesce("n", F.lit(0)).alias("rejected_count"))
    wide = lambda c: F.col(c).cast("decimal(18, 0)")
    over = DRIFT[1] * wide("rejected_count") * wide("prior_line_count") > DRIFT[0] * wide("prior_rejected_count") * wide("line_count")
    return totals_before(files, "feed_file", ["line_count", "rejected_count"]).select(
        "feed_file", "line_count", "rejected_count", (F.col("rejected_count") / F.col("line_count")).alias("reject_share"),
        (F.col("prior_rejected_count") / F.col("prior_line_count")).alias("prior_share"),
        F.coalesce(over, F.lit(False)).alias("suspect"),
    )


def unify_customer_sources(spark: SparkSession, root: str) -> DataFrame:
    """One master record per customer id of the feed or the database.

    The database is trusted first, field by field; where both sides have a value
    and differ by more than case and padding, the field is listed as a conflict.
    The e-mail and category rules are called by name, as SQL users do."""
    lines = customer_lines(spark, root)
    register_rules(spark)
    rows = keyed_customers(lines, keep=("feed_file", "line_no"))
    last = first_per_key(rows, ["custid"], [F.desc("feed_file"), F.desc("line_no")]).withColumn("feed_id", F.col("custid").cast("long"))
    both = table(spark, root, "db_customer").join(last.drop("custid"), F.col("custid") == F.col("feed_id"), "full")
    differ = {
        "firstname": normalize_name("firstname") != normalize_name("custfname"),
        "lastname": normalize_name("lastname") != normalize_name("custlname"),
        "age": F.col("age") != F.col("custage"),
    }
    merged = both.select(
        F.coalesce("custid", "feed_id").alias("custid"),
        F.when(F.col("feed_id").isNull(), "database").when(F.col("custid").isNull(), "feed").otherwise("both").alias("source"),
        F.coalesce("firstname", "custfname").alias("firstname"), F.coalesce("lastname", "custlname").alias("lastname"),
        F.coalesce("age", "custage").alias("age"), F.col("custprofession").alias("profession"), "city", "createdt",
        F.array_compact(F.array(*[F.when(d, F.lit(n)) for n, d in differ.items()])).alias("conflicts"),
    )
    return merged.select(
        "custid", "source", "firstname", "lastname", "age", "profession", "city", "createdt",
        F.expr("derive_email(concat(firstname, ' ', lastname), custid)").alias("mailid"),
        F.expr("categorize(profession)").alias("cat"), "conflicts",
    )


def customer_history_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a customer's name, age and profession over the feed's
    files, the current one marked.

    The newest file is added by itself, as it arrives after the others; files
    that the history already holds are not read into it again."""
    rows = keyed_customers(customer_lines(spark, root), keep=("feed_file", "line_no"))
    states = first_per_key(rows, ["feed_file", "custid"], [F.desc("line_no")])
    newest = rows.agg(F.max("feed_file")).first()[0]
    name, values = lasting_name("customer_history", root), ["custfname", "custlname", "custage", "custprofession"]
    path = output_dir(spark, "customer_history")
    for due in (states.where(F.col("feed_file") < F.lit(newest)), states):
        add_deliveries(spark, due, name, "custid", values, "feed_file", path)
    return spark.table(name)
