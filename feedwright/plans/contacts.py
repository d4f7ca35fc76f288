"""Contact jobs: many CSV exports in several folders read as one table, each
file matched to the standard columns by its own header; header checks, e-mail
deduplication, identity clusters over shared e-mails and phones, and contacts
found among the customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import digits_only, merge_fields, normalize_name, strict_int
from feedwright.operators.graph import connected_components
from feedwright.operators.matching import one_typo_apart
from feedwright.plans.common import feed, table, table_name
from feedwright.sinks.tables import save_table
from feedwright.sources.csv_lines import CsvDialect, header_names, parse_by_header
from feedwright.sources.feeds import data_lines, is_header

# Standard contact columns, in their standard order.
CONTACT_COLUMNS = [
    "first_name", "last_name", "company_name", "address", "city", "county",
    "state", "zip", "age", "phone1", "phone2", "email", "web",
]
STANDARD_HEADER = ",".join(CONTACT_COLUMNS)

CONTACT_DIALECT = CsvDialect(quote='"', escape="\\", null_tokens=("",))


def contact_headers(lines: DataFrame) -> DataFrame:
    """Each file's first line and its normalised column names."""
    return lines.where(is_header()).select("feed_file", F.col("line").alias("header"), header_names(F.col("line")).alias("names"))


def header_checks(lines: DataFrame) -> DataFrame:
    std = F.array(*[F.lit(c) for c in CONTACT_COLUMNS])
    h = contact_headers(lines)
    same_names = (F.size("names") == len(CONTACT_COLUMNS)) & (F.array_sort("names") == F.array_sort(std))
    return h.select("feed_file", "header", (F.col("header") == STANDARD_HEADER).alias("same_order"), same_names.alias("same_names"))


def contact_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of every file, values matched to the standard columns by the
    file's header; age an integer when ASCII digits."""
    headers = contact_headers(lines).select("feed_file", "names")
    rows = parse_by_header(data_lines(lines, header=True), headers, CONTACT_COLUMNS, CONTACT_DIALECT, keep=keep)
    return rows.withColumn("age", strict_int("age", signed=False))


def ingest_contact_files(spark: SparkSession, root: str) -> DataFrame:
    """All contact files of all folders as one table.  Each file's header is
    checked against the standard names first and the verdicts published as a
    table; values are then matched to the standard columns by each file's own
    header."""
    lines = feed(spark, root, "contact_feed")
    save_table(header_checks(lines), table_name("contact_header_checks"))
    return contact_rows(lines).select(*CONTACT_COLUMNS)


def check_contact_headers(spark: SparkSession, root: str) -> DataFrame:
    return header_checks(feed(spark, root, "contact_feed"))


def normalized_email(c: str = "email"):
    return F.lower(F.btrim(F.col(c), F.lit(" ")))


def contacts_dedup_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One row per normalised e-mail with its row count and the names and
    phone of its first row (by last, first name and phone, nulls last).  One
    partial aggregation, so a heavily shared address stays cheap."""
    rows = contact_rows(feed(spark, root, "contact_feed")).where(F.col("email").isNotNull())
    first = F.min(
        F.struct(
            F.col("last_name").isNull(), F.col("last_name"),
            F.col("first_name").isNull(), F.col("first_name"),
            F.col("phone1").isNull(), F.col("phone1"),
        ).alias("s")
    )
    agg = rows.groupBy(normalized_email().alias("email_norm")).agg(F.count(F.lit(1)).alias("n_rows"), first.alias("_f"))
    return agg.select(
        "email_norm",
        "n_rows",
        F.col("_f.first_name").alias("first_name"),
        F.col("_f.last_name").alias("last_name"),
        F.col("_f.phone1").alias("phone1"),
    )


def identity_labels(rows: DataFrame) -> DataFrame:
    """Each contact row (with ``feed_file``, ``line_no``) and ``label``: the
    smallest (file, line) of the records it is linked to through a shared
    normalised e-mail or phone1 digits, transitively."""
    node = F.struct(F.col("feed_file"), F.col("line_no"))
    email = normalized_email()
    phone = digits_only("phone1")
    keys = F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(phone != "", F.concat(F.lit("p:"), phone)),
    )
    edges = rows.select(node.alias("node"), F.explode(keys).alias("key"))
    labels = connected_components(edges, "node", "key")
    return rows.join(labels, node == labels["node"]).drop("node")


def contact_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of contact lines linked by a shared normalised
    e-mail or a shared phone1 (digits only)."""
    rows = contact_rows(feed(spark, root, "contact_feed"), keep=("feed_file", "line_no"))
    labelled = identity_labels(rows.select("feed_file", "line_no", "email", "phone1"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "label").select(
        "feed_file",
        "line_no",
        F.col("label.feed_file").alias("cluster_file"),
        F.col("label.line_no").alias("cluster_line"),
        "cluster_size",
    )


def contact_household_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of two or more contact records (people or households found
    more than once) with how many records, distinct e-mails, distinct phones
    and distinct names each holds."""
    rows = contact_rows(feed(spark, root, "contact_feed"), keep=("feed_file", "line_no"))
    labelled = identity_labels(rows)
    phone = digits_only("phone1")
    name = F.lower(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    summary = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(normalized_email()).alias("n_emails"),
        F.count_distinct(F.when(phone != "", phone)).alias("n_phones"),
        F.count_distinct(name).alias("n_names"),
    )
    return summary.where(F.col("n_records") > 1).select(
        F.col("label.feed_file").alias("cluster_file"),
        F.col("label.line_no").alias("cluster_line"),
        "n_records",
        "n_emails",
        "n_phones",
        "n_names",
    )


def known_customers(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """For each contact row (``feed_file, line_no``, names and city) the customers
    of the same city whose full name is equal or one typing error away: their
    number, the smallest distance, and the customer if only one is that close.

    Customers are first counted per city and name, and names are compared once,
    so a name that very many rows carry costs no more than others."""
    given = lambda c: F.when(normalize_name(c) != "", normalize_name(c))
    person = lambda first, last: [given("city").alias("place"), merge_fields(given(first), given(last)).alias("name")]
    people = contacts.select("feed_file", "line_no", *person("first_name", "last_name"))
    named = customers.select("custid", *person("firstname", "lastname")).dropna(subset=["place", "name"])
    carried = named.groupBy("place", F.col("name").alias("other")).agg(F.count(F.lit(1)).alias("n"), F.min("custid").alias("one"))
    close = one_typo_apart(people, named, "place", "name").join(carried, ["place", "other"])
    # At most one of the names is equal; it counts before those with an error.
    equal = F.struct("n", "one")
    found = close.groupBy("place", "name").agg(
        F.sum("n").alias("candidates"), F.min("distance").alias("distance"),
        F.coalesce(F.max(F.when(F.col("distance") == 0, equal)), F.struct(F.sum("n").alias("n"), F.min("one").alias("one"))).alias("best"),
    )
    return people.join(found, ["place", "name"], "left").select(
        "feed_file", "line_no", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), "distance",
        F.when(F.col("best.n") == 1, F.col("best.one")).alias("custid"),
    )


def match_contacts_to_customers(spark: SparkSession, root: str) -> DataFrame:
    """Which people in the contact exports are customers already, although the
    two share no id and a name may hold a typing error."""
    rows = contact_rows(feed(spark, root, "contact_feed"), keep=("feed_file", "line_no"))
    return known_customers(rows, table(spark, root, "db_customer"))
