"""Comma-split readers for headerless, unquoted feeds such as the customer feed.

Each line is split with ``split(line, ',', -1)``; the field count, the strict
integer checks and the malformed-record rules are ordinary column expressions,
so the accepted set never depends on which columns a caller later selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.text import empty_to_null, is_strict_int, strict_int

CUSTOMER_FIELDS = ["custid", "custfname", "custlname", "custage", "custprofession"]

# Declared schema of the customer feed.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("custid", T.IntegerType()),
        T.StructField("custfname", T.StringType()),
        T.StructField("custlname", T.StringType()),
        T.StructField("custage", T.IntegerType()),
        T.StructField("custprofession", T.StringType()),
    ]
)

# The same feed declared with a 16-bit age and non-null key and first name.
CUSTOMER_DECLARED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("custfname", T.StringType(), False),
        T.StructField("custlname", T.StringType()),
        T.StructField("custage", T.ShortType()),
        T.StructField("custprofession", T.StringType()),
    ]
)

_INT_TYPES = {
    T.ByteType: "tinyint",
    T.ShortType: "smallint",
    T.IntegerType: "int",
    T.LongType: "bigint",
}


def _int_name(dtype: T.DataType) -> str | None:
    for cls, name in _INT_TYPES.items():
        if isinstance(dtype, cls):
            return name
    return None


def split_fields(line: Column | str = "line", sep: str = ",", drop_trailing_empty: bool = False) -> Column:
    """Array of fields split on every ``sep`` (no quoting).

    With ``drop_trailing_empty`` trailing empty fields are removed, as a JVM
    ``String.split`` does: ``'a,b,,'`` gives two fields."""
    c = F.col(line) if isinstance(line, str) else line
    if drop_trailing_empty:
        esc = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
        c = F.regexp_replace(c, rf"(?:{esc})+\z", "")
    return F.split(c, "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep, -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def typed_field(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of one text field: empty is NULL; integers are strict."""
    value = empty_to_null(raw)
    name = _int_name(dtype)
    if name is not None:
        return strict_int(value, name)
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def field_fits(raw: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field parses as ``dtype`` (empty always fits)."""
    name = _int_name(dtype)
    if name is not None:
        return (raw == "") | is_strict_int(raw, name)
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return (raw == "") | raw.try_cast(dtype).isNotNull()


def split_lines(
    lines: DataFrame,
    names: Sequence[str] = CUSTOMER_FIELDS,
    int_fields: Sequence[str] = ("custid", "custage"),
    sep: str = ",",
) -> DataFrame:
    """Accept lines with at least ``len(names)`` fields after trailing empty
    fields are dropped, whose ``int_fields`` are strict 32-bit integers.

    Text fields keep their exact stored value (empty stays empty); fields past
    the last name are ignored.  Accepted rows carry only the named columns."""
    parts = split_fields("line", sep, drop_trailing_empty=True)
    staged = lines.select(parts.alias("_f"))
    checks = [F.size("_f") >= len(names)]
    cols = []
    for i, n in enumerate(names):
        raw = _field(F.col("_f"), i)
        if n in int_fields:
            checks.append(is_strict_int(raw))
            cols.append(strict_int(raw).alias(n))
        else:
            cols.append(raw.alias(n))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return staged.where(ok).select(*cols)


def reject_lines(
    lines: DataFrame,
    min_fields: int = len(CUSTOMER_FIELDS),
    int_positions: Sequence[int] = (0, 3),
    sep: str = ",",
) -> DataFrame:
    """The exact complement of ``split_lines``: every line it does not accept,
    unchanged, with a reason (``too_few_fields`` or ``bad_number``)."""
    parts = split_fields("line", sep, drop_trailing_empty=True)
    nums_ok = None
    for p in int_positions:
        ok = is_strict_int(_field(parts, p))
        nums_ok = ok if nums_ok is None else nums_ok & ok
    reason = (
        F.when(F.size(parts) < min_fields, F.lit("too_few_fields"))
        .when(~nums_ok, F.lit("bad_number"))
    )
    return (
        lines.select("feed_file", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_delimited(
    lines: DataFrame,
    schema: T.StructType = CUSTOMER_SCHEMA,
    mode: str = "PERMISSIVE",
    sep: str = ",",
    enforce_not_null: bool = False,
    null_whole_row: bool = False,
) -> DataFrame:
    """Read unquoted delimited lines against ``schema``.

    Blank lines give no row.  ``PERMISSIVE`` keeps every other line, padding
    short records with NULL, ignoring extra fields and nulling only the fields
    that do not fit their type.  ``DROPMALFORMED`` drops lines whose field count
    differs from the schema or that hold a non-empty field not fitting its type;
    ``FAILFAST`` raises on the first such line.  Empty fields are NULL in every
    mode.  With ``null_whole_row`` a PERMISSIVE read nulls every field of a
    line holding a value that does not fit its type (short or long lines keep
    their values).  With ``enforce_not_null`` rows with a NULL in a non-nullable field are
    dropped afterwards, as a reader alone does not enforce nullability."""
    from feedwright.sources.csv_lines import keep_well_formed

    parts = split_fields("line", sep)
    staged = lines.where(F.col("line") != "").select(parts.alias("_f"))
    width = len(schema.fields)
    cols = [typed_field(_field(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    fits = F.lit(True)
    for i, f in enumerate(schema.fields):
        fits = fits & F.coalesce(field_fits(_field(F.col("_f"), i), f.dataType), F.lit(True))
    good = (F.size("_f") == width) & fits
    if null_whole_row and mode.upper() == "PERMISSIVE":
        cols = [F.when(fits, c).alias(f.name) for c, f in zip(cols, schema.fields)]
    out = keep_well_formed(staged, cols, good, mode, "malformed record in delimited feed")
    if enforce_not_null:
        required = [f.name for f in schema.fields if not f.nullable]
        if required:
            out = out.na.drop(subset=required)
    return out


def customer_rows(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Five-field customer rows: exactly five comma fields, text exactly as
    stored, empty fields NULL, custid and custage strict 32-bit integers."""
    parts = split_fields("line")
    staged = lines.select(*keep, parts.alias("_f")).where(F.size("_f") == len(CUSTOMER_FIELDS))
    return staged.select(
        *keep,
        *[typed_field(_field(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(CUSTOMER_SCHEMA.fields)]
    )


def infer_delimited_schema(lines: DataFrame, width: int, sep: str = ",", prefix: str = "_c") -> T.StructType:
    """Infer column types of an unquoted delimited feed in one aggregate.

    Each of the first ``width`` columns gets the narrowest of int, bigint,
    double and string that all its non-empty values fit.  Only the per-column
    verdicts reach the driver."""
    parts = split_fields("line", sep)
    staged = lines.where(F.col("line") != "").select(parts.alias("_f"))
    checks = []
    for i in range(width):
        v = _field(F.col("_f"), i)
        present = v.isNotNull() & (v != "")
        checks += [
            F.count_if(present & ~is_strict_int(v, "int")).alias(f"i{i}"),
            F.count_if(present & ~is_strict_int(v, "bigint")).alias(f"l{i}"),
            F.count_if(present & v.try_cast("double").isNull()).alias(f"d{i}"),
        ]
    verdict = staged.agg(*checks).first()
    fields = []
    for i in range(width):
        if verdict[f"i{i}"] == 0:
            dtype: T.DataType = T.IntegerType()
        elif verdict[f"l{i}"] == 0:
            dtype = T.LongType()
        elif verdict[f"d{i}"] == 0:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(f"{prefix}{i}", dtype))
    return T.StructType(fields)
