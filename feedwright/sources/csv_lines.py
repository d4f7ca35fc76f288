"""Quote-aware CSV parsing of feed lines.

Values come from Spark's own CSV parser (``from_csv``) applied to each line, so
quoting and escapes follow the chosen dialect.  The field count comes from a
quote-aware count of separators, and typing is done with strict column
expressions.  That makes the malformed-record decision explicit and independent
of which columns a caller selects, unlike a file scan in DROPMALFORMED mode,
whose kept set can change with column pruning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.dates import parse_date, parse_timestamp
from feedwright.functions.text import strict_int
from feedwright.sources.feeds import materialize

NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NEVER = "\u0000"


@dataclass(frozen=True)
class CsvDialect:
    """How a CSV feed is written.

    ``ltrim``/``rtrim`` remove spaces before/after unquoted values,
    ``null_tokens`` read as NULL, ``nan_tokens`` read as NaN in floating-point
    columns (``"0"`` for feeds that use zero to mean not a number), and
    ``max_chars`` caps a field's length; a longer field makes the line malformed.
    ``date_formats`` and ``timestamp_formats`` list accepted layouts."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"
    ltrim: bool = False
    rtrim: bool = False
    null_tokens: tuple[str, ...] = ("",)
    nan_tokens: tuple[str, ...] = ()
    max_chars: int | None = None
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    timestamp_formats: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss",)
    extra: Mapping[str, str] = field(default_factory=dict)

    def csv_options(self) -> dict[str, str]:
        opts = {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": str(self.ltrim).lower(),
            "ignoreTrailingWhiteSpace": str(self.rtrim).lower(),
            "nullValue": _NEVER,
            "emptyValue": "",
            "maxCharsPerColumn": "-1",
            "mode": "PERMISSIVE",
        }
        opts.update(self.extra)
        return opts


def _re_escape(ch: str) -> str:
    return "\\" + ch if ch in ".$^|?*+()[]{}\\-" else ch


def field_count(line: Column, dialect: CsvDialect) -> Column:
    """Number of fields on a line, not counting separators inside quotes."""
    q, e, s = _re_escape(dialect.quote), _re_escape(dialect.escape), _re_escape(dialect.sep)
    quoted = f"(?<=^|{s})\\s*{q}(?:[^{q}{e}]|{e}.)*{q}"
    collapsed = F.regexp_replace(line, quoted, "Q")
    return F.size(F.split(collapsed, s, -1))


def parse_values(line: Column, width: int, dialect: CsvDialect) -> Column:
    """Struct ``c0``..``c{width-1}`` of a line's values as text, NULL past the
    end.  Select it as a column once and read fields from that column, so the
    line is parsed once rather than once per field."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(line, schema, dialect.csv_options())


def _as_null(raw: Column, dialect: CsvDialect) -> Column:
    return F.when(~raw.isin(list(dialect.null_tokens)), raw)


def _typed(value: Column, dtype: T.DataType, dialect: CsvDialect) -> tuple[Column, Column]:
    """(typed value, fits) for a value that is already NULL for null tokens."""
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        name = {T.IntegerType: "int", T.LongType: "bigint", T.ShortType: "smallint", T.ByteType: "tinyint"}[type(dtype)]
        typed = strict_int(F.trim(value), name)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        number = F.when(value.rlike(NUMBER), F.trim(value).try_cast(dtype))
        if dialect.nan_tokens:
            number = F.when(value.isin(list(dialect.nan_tokens)), F.lit(float("nan")).cast(dtype)).otherwise(number)
        typed = number
    elif isinstance(dtype, T.DecimalType):
        typed = F.when(value.rlike(NUMBER), F.trim(value).try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        typed = F.coalesce(*[parse_date(value, p) for p in dialect.date_formats])
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        forms = [parse_timestamp(value, p) for p in dialect.timestamp_formats]
        forms += [parse_date(value, p).cast("timestamp") for p in dialect.date_formats]
        typed = F.coalesce(*forms)
        if isinstance(dtype, T.TimestampNTZType):
            typed = typed.cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        typed = F.lower(F.trim(value)).try_cast("boolean")
    else:
        typed = value.try_cast(dtype)
    fits = value.isNull() | typed.isNotNull()
    return typed, fits


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType,
    dialect: CsvDialect = CsvDialect(),
    mode: str = "DROPMALFORMED",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV ``lines`` (column ``line``) against ``schema``.

    A line is malformed when its field count differs from the schema, a field
    is longer than ``dialect.max_chars``, or a non-null value does not fit its
    type.  ``DROPMALFORMED`` drops such lines, ``FAILFAST`` raises on the first,
    ``PERMISSIVE`` keeps them with the misfit values NULL.  Columns in ``keep``
    (e.g. ``feed_file``) are carried through unchanged."""
    width = len(schema.fields)
    line = F.col("line")
    staged = lines.select(*keep, field_count(line, dialect).alias("_n"), parse_values(line, width, dialect).alias("_v"))
    typed_cols, good = [], F.col("_n") == width
    for i, f in enumerate(schema.fields):
        raw = F.col("_v").getField(f"c{i}")
        value = _as_null(raw, dialect)
        typed, fits = _typed(value, f.dataType, dialect)
        typed_cols.append(typed.alias(f.name))
        good = good & fits
        if dialect.max_chars is not None:
            good = good & F.coalesce(F.length(raw) <= dialect.max_chars, F.lit(True))
    return keep_well_formed(staged, [F.col(k) for k in keep] + typed_cols, good, mode, "malformed CSV record; aborting (FAILFAST)")


def keep_well_formed(staged: DataFrame, cols: Sequence[Column], good: Column, mode: str, message: str) -> DataFrame:
    """Apply a parse mode to typed columns computed from ``staged``.

    Each line yields zero or one row through a generator rather than a filter:
    a filter on the parse result would be pushed below the parse by the
    optimizer with the parse expression repeated inside it; the generator keeps
    one parse per line.  ``FAILFAST`` raises on the first line that is not
    ``good``; ``PERMISSIVE`` keeps every line with misfit values NULL."""
    mode = mode.upper()
    if mode == "PERMISSIVE":
        return materialize(staged.select(*cols))
    row = F.array(F.struct(*cols))
    if mode == "DROPMALFORMED":
        rows = F.when(good, row)
    elif mode == "FAILFAST":
        rows = F.when(good, row).otherwise(F.raise_error(F.lit(message)))
    else:
        raise ValueError(f"unknown mode {mode}")
    return staged.select(F.inline(rows))


def header_names(line: Column, dialect: CsvDialect = CsvDialect()) -> Column:
    """Header line split into trimmed, lower-cased names."""
    return F.transform(F.split(line, _re_escape(dialect.sep), -1), lambda n: F.lower(F.trim(n)))


#: Slices of a file's lines that are joined to its header separately.
HEADER_COPIES = 64


def parse_by_header(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse data lines whose files each have their own header.

    ``headers`` holds ``feed_file`` and ``names`` (array of header names); each
    value is matched to ``columns`` by name, so files whose columns come in
    another order are read correctly.  All values come back as text with the
    dialect's null tokens as NULL.  Each header meets its file's lines in
    ``HEADER_COPIES`` slices, so a shuffle spreads a large file over as many
    tasks."""
    width = len(columns)
    copies = headers.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))))
    sliced = lines.withColumn("_slice", F.coalesce(F.pmod("line_no", F.lit(HEADER_COPIES)), F.lit(0)))
    parsed = sliced.join(copies, ["feed_file", "_slice"]).select(
        *keep, "feed_file", "names", parse_values(F.col("line"), width, dialect).alias("_s")
    )
    staged = parsed.select(*keep, "feed_file", "names", F.array(*[F.col("_s").getField(f"c{i}") for i in range(width)]).alias("_v"))
    out = []
    for name in columns:
        pos = F.array_position(F.col("names"), name).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_v"), pos))
        out.append(_as_null(raw, dialect).alias(name))
    kept = [k for k in keep if k != "feed_file"] + (["feed_file"] if "feed_file" in keep else [])
    return materialize(staged.select(*kept, *out))
