"""SQL access: run SQL over named DataFrames and call the customer rules by
name from SQL.

The rules are registered as SQL functions whose bodies are SQL expressions,
so Catalyst inlines them like any built-in expression (no Python per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.rules import DEFAULT_CATEGORY, EMAIL_DOMAIN, PROFESSION_CATEGORIES
from feedwright.functions.text import CONTROL_AND_SPACE


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to DataFrames."""
    return spark.sql(query, **tables)


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip_sql(arg: str) -> str:
    chars = "".join(f"\\u{ord(c):04x}" for c in CONTROL_AND_SPACE)
    return f"btrim({arg}, '{chars}')"


def register_rules(spark: SparkSession, domain: str = EMAIL_DOMAIN) -> list[str]:
    """Create temporary SQL functions ``normalize_name(s)``,
    ``derive_email(name, id)`` and ``categorize(profession)``."""
    whens = " ".join(
        f"WHEN {_strip_sql('p')} IN ({', '.join(_quote(m) for m in members)}) THEN {_quote(group)}"
        for group, members in PROFESSION_CATEGORIES.items()
    )
    stripped = _strip_sql("name")
    statements = {
        "normalize_name": f"CREATE OR REPLACE TEMPORARY FUNCTION normalize_name(s STRING) RETURNS STRING RETURN upper({_strip_sql('s')})",
        "derive_email": (
            "CREATE OR REPLACE TEMPORARY FUNCTION derive_email(name STRING, id BIGINT) RETURNS STRING RETURN "
            f"concat(translate(concat(upper(substring({stripped}, 1, 1)), substring({stripped}, 2)), ' -', '..'), "
            f"CAST(id AS STRING), {_quote('@' + domain)})"
        ),
        "categorize": (
            "CREATE OR REPLACE TEMPORARY FUNCTION categorize(p STRING) RETURNS STRING RETURN "
            f"CASE {whens} ELSE {_quote(DEFAULT_CATEGORY)} END"
        ),
    }
    for stmt in statements.values():
        spark.sql(stmt)
    return list(statements)


# Curation written in SQL over a view of cleansed rows, using the rules above.
CURATE_SQL = """
SELECT custid, custprofession AS profession,
       coalesce(contains(custprofession, 'Pilot'), false) AS isapilot,
       'CustInfo' AS typeofdata, custage AS age,
       normalize_name(concat(custfname, ' ', custlname)) AS trimmedname,
       derive_email(concat(custfname, ' ', custlname), custid) AS mailid,
       categorize(custprofession) AS cat
FROM {cleansed}
WHERE custage > 20 AND NOT contains(custprofession, 'Reporter')
"""


def curate_in_sql(spark: SparkSession, cleansed: DataFrame) -> DataFrame:
    register_rules(spark)
    return sql_over_views(spark, CURATE_SQL, cleansed=cleansed)
