"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, the only characters that separate words here.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds`` (a null id
    counts as empty text)."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return (F.crc32(key.cast("binary")) % folds).cast("int")


def labels_to_learn_from(labels: DataFrame, label: str, most: int = 100_000) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` labelled documents, the same
    ones each time, for a broadcast join: no text is shuffled to its label."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most))


def utf8(col: str) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(col), F.lit("")).cast("binary")


def slices(array: pa.Array, max_bytes: int = 8_000_000) -> Iterator[pa.Array]:
    """``array`` in runs of whole values of about ``max_bytes``, so that what a
    task builds beside its texts stays small.  At least one slice is given."""
    width = max(1, array.nbytes // max(1, len(array)))
    rows = max(1, max_bytes // width)
    for i in range(0, max(1, len(array)), rows):
        yield array.slice(i, rows)
