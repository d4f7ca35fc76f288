"""Groups of near-duplicate texts by SimHash fingerprint.

Two fingerprints link when at most ``distance`` of their 64 bits differ.  The
bits form a ring of ``distance + 1`` segments.  By the pigeonring principle a
linking pair has a chain of consecutive segments, from some start on, whose
differences so far never exceed the chain's share of the budget: none in the
first segment, at most one in the first two, and so on.  So such a pair agrees
on one whole segment and on at least one half of the next, which is the key
that candidates meet by; the rest of the chain is tested before the full
Hamming distance.

Only distinct fingerprints are compared.  A key that many fingerprints share is
split into blocks, every pair of blocks is its own row, and each row gives just
enough links to connect its members, so no task holds an unbounded group and
no group gives all its pairs.

Defined results: null and wordless texts have fingerprint 0 and are grouped
like any other; equal texts always share a group; a group is named by its
smallest id; rows with a repeated id are kept; other columns are ignored.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read_table, utf8
from feedwright.operators.graph import connected_components
from feedwright.workspace import shared_dir

SEED = 42
BLOCK = 2_048
_SHINGLES_AT_ONCE = 65_536


def fingerprint_of(raw: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles."""
    words = raw.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = range(at, min(n, at + _SHINGLES_AT_ONCE))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in part], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def simhash(text: str = "text", shingle: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def fingerprint(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py(), shingle) for x in batch], pa.int64())

    return fingerprint.asNondeterministic()(utf8(text))


def _bits(start: int, end: int) -> int:
    """Mask of the bits from ``start`` to before ``end``."""
    return (1 << end) - (1 << start)


def ring(distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Per key its mask and its chain: masks of growing runs of segments, each
    with the most differences it may have."""
    m = distance + 1
    cut = [i * 64 // m for i in range(m + 1)]
    keys = []
    for i in range(m):
        chain, run = [], 0
        for k in range(m):
            s = (i + k) % m
            run |= _bits(cut[s], cut[s + 1])
            chain.append((run, (k + 1) * distance // m))
        a, b = cut[(i + 1) % m], cut[(i + 1) % m + 1]
        for half in (_bits(a, (a + b) // 2), _bits((a + b) // 2, b)):
            keys.append((_bits(cut[i], cut[i + 1]) | half, chain))
    return keys


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_members(members: np.ndarray, chain: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect all members reachable from each other: breadth-first
    search in which every member is reached once."""
    links, rest = [], members
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.arange(len(rest))
            for run, most in chain[1:]:  # the key covers the first segment
                near = near[np.bitwise_count((rest[near] ^ one) & np.uint64(run)) <= most]
            if len(near):
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                queue += list(found)
                rest = np.delete(rest, near)
    return links


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that connect the distinct values of ``fp`` in ``prints``
    exactly as all pairs within ``distance`` bits would."""
    keys = ring(distance)
    meets = prints.select(
        "fp",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(mask)).cast("long")).alias("v"))
            for k, (mask, _) in enumerate(keys)
        ])).alias("key"),
    ).select("fp", "key.t", "key.v")
    shared = meets.groupBy("t", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    rows = (
        meets.join(shared, ["t", "v"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("t", "v", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
    )

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(tables: pa.Array, members: pa.Array) -> pa.Array:
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        out = []
        for t, m in zip(tables.to_pylist(), members):
            m = np.unique(m.values.to_numpy(zero_copy_only=False)).view(np.uint64)
            out.append([{"a": signed(a), "b": signed(b)} for a, b in link_members(m, keys[t][1])])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return rows.select(F.explode(linked("t", "members")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``id_col, fp, component_id`` per row of ``docs``."""
    shared_dir(docs.sparkSession)
    hashed = docs.select(F.col(id_col).alias("id"), simhash(text, shingle).alias("fp")).checkpoint()
    prints = hashed.groupBy("fp").agg(F.min("id").alias("first"))
    named = prints
    if distance > 0:
        links = fingerprint_links(prints.select("fp"), distance)
        edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
        roots = connected_components(edges).withColumnsRenamed({"node": "fp", "label": "root"})
        joined = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
        firsts = joined.groupBy("root").agg(F.min("first").alias("first"))
        named = joined.select("fp", "root").join(firsts, "root").select("fp", "first")
    return hashed.join(named, "fp").select(F.col("id").alias(id_col), "fp", F.col("first").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per near-duplicate group, that with the smallest
    id.  A row that repeats both id and text counts once."""
    named = near_duplicate_groups(docs, id_col, text)
    stay = named.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_stays")).distinct()
    return docs.join(stay, docs[id_col].eqNullSafe(stay["_stays"]), "left_semi").dropDuplicates([id_col, text])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
