"""Feed tables: text files stored as lines.

A feed table has ``feed_file string, line_no int, line string``; each row is one
line of one arriving file.  Keeping lines as rows lets Spark parse every line
in parallel, wherever the file boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["feed_file", "line_no", "line"]


def spread(lines: DataFrame) -> DataFrame:
    """Hash-spread feed lines that the scan delivers as a single split (one
    Parquet row group, small by construction), so per-line parsing runs on
    all cores instead of one.

    Lines are hashed by their identity (file and line number), which is unique
    per line, so repeated lines do not pile up in one task and placement is
    repeatable without a sort.  An input with more than one split, as any
    large input has, is returned unchanged: no shuffle is added at scale."""
    if lines.rdd.getNumPartitions() > 1:
        return lines
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "feed_file", "line_no")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed table (Parquet) of lines."""
    return spread(spark.read.parquet(path).select(*LINE_COLUMNS))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table data."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table_at(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def is_blank(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c == ""


def is_header(line_no: Column | str = "line_no") -> Column:
    """The first line of each file, for feeds whose files start with a header."""
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return c == 1


def data_lines(lines: DataFrame, header: bool) -> DataFrame:
    """Non-blank lines, without each file's header line when ``header``."""
    out = lines.where(~is_blank())
    return out.where(~is_header()) if header else out


def materialize(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once.

    The optimizer pushes a later filter below the projection that computed
    its columns by substituting their expressions into the filter, which would
    repeat an expensive parse (``from_json``, ``from_csv``) once per reference.
    Passing the row through a one-element generator keeps such filters above
    it, so each line is parsed once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
