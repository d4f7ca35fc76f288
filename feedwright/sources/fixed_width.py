"""Fixed-width records sliced by character position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import strict_int

# (name, first character, last character, type) of the people layout.
PEOPLE_LAYOUT: list[tuple[str, int, int, str]] = [
    ("id", 1, 3, "int"),
    ("name", 4, 13, "string"),
    ("age", 14, 15, "int"),
]


def read_fixed_width(lines: DataFrame, layout: Sequence[tuple[str, int, int, str]] = PEOPLE_LAYOUT) -> DataFrame:
    """Slice each non-blank line by character position, trim spaces from each
    slice and type it.  Integers must be ASCII digits; text stays text (empty
    stays empty).  Characters past the layout are ignored."""
    cols = []
    for name, first, last, dtype in layout:
        piece = F.trim(F.substring(F.col("line"), first, last - first + 1))
        if dtype in ("int", "bigint", "smallint"):
            piece = strict_int(piece, dtype, signed=False)
        elif dtype != "string":
            piece = piece.try_cast(dtype)
        cols.append(piece.alias(name))
    return lines.where(F.col("line") != "").select(*cols)
