"""Matching names that may hold one typing error.

One edit touches one place in a text and leaves the rest alone.  So every text is
filed under what remains of it after a piece is left out, and an equality join
finds all candidates without comparing everyone to everyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Texts of at least LONG characters leave out one of PARTS parts, shorter ones a
#: single character: without a whole part, too many short names would look alike.
LONG = 8
PARTS = 4


def shortened(c: str) -> Column:
    """Hashes of a text's shortened forms.  Texts at most one edit apart share one.

    Parts are cut as for the text's own length and as for one character less, so
    that it meets texts that lack a character.  Texts of LONG characters may be one
    edit from either kind and are filed both ways."""
    size = F.length(c)
    without = lambda start, end: F.xxhash64(F.concat(F.substring(c, F.lit(1), start), F.substring(c, end + 1, size)))
    cut = lambda length, i: (length * i / PARTS).cast("int")
    parts = [without(cut(n, i), size - n + cut(n, i + 1)) for n in (size, size - 1) for i in range(PARTS)]
    none = F.array().cast("array<bigint>")
    at = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    single = F.concat(F.array(F.xxhash64(c)), F.transform(at, lambda i: without(i - 1, i)))
    return F.array_distinct(F.concat(F.when(size >= LONG, F.array(*parts)).otherwise(none), F.when(size <= LONG, single).otherwise(none)))


def one_typo_apart(left: DataFrame, right: DataFrame, within: str, name: str) -> DataFrame:
    """Pairs of distinct names, ``<name>`` and ``other``, with equal ``within``
    and at most one edit between them, and that ``distance``.  Nulls match
    nothing.  Repeated names are paired once, however many rows carry them."""
    forms = lambda df: df.select(within, name).dropna().distinct().select(within, name, F.explode(shortened(name)).alias("_form"))
    pairs = forms(left).join(forms(right).withColumnRenamed(name, "other"), [within, "_form"])
    distance = F.levenshtein(name, "other", 1)
    return pairs.select(within, name, "other", distance.alias("distance")).where("distance >= 0").distinct()
