"""Finds benchmark questions and answers inside documents.

All windows of consecutive benchmark words go into one Aho-Corasick automaton
whose alphabet stands for whole words: each benchmark word gets a short code,
any other word a blank.  A document is read once, and covered words are mapped
back to character offsets of the original text.  Documents are never shuffled.

The automaton is sent to every task, so the benchmark's size is checked first.

Defined results: a null or empty text has no words and no hits; a benchmark
item without words matches nothing; an empty benchmark leaves every document
clean; repeated items and documents are handled like any other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read_table, utf8

#: Byte table that lower-cases A-Z and blanks every ASCII character other than letters and digits.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_HIT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
_HIT_DDL = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(raw: bytes) -> list[bytes]:
    return raw.translate(_PLAIN).split()


def _letters(k: int) -> str:
    """The k-th word as three characters from three separate ranges, so that a
    match can only begin at a word and no automaton node has many branches."""
    return chr(1 + k % 32) + chr(64 + k // 32 % 32) + chr(128 + k // 1024)


_OTHER = "\0\0\0"


def build_automaton(items: list[tuple[str, bytes]], window: int) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """Word alphabet and automaton over every window of the items."""
    alphabet: dict[bytes, str] = {}
    windows: dict[str, set[str]] = defaultdict(set)
    for item, raw in items:
        codes = [alphabet.setdefault(w, _letters(len(alphabet))) for w in words_of(raw)]
        for i in range(max(1, len(codes) - window + 1) if codes else 0):
            windows["".join(codes[i : i + window])].add(item)
    automaton = ahocorasick.Automaton()
    for coded, names in windows.items():
        automaton.add_word(coded, (len(coded) // 3, tuple(names)))
    if windows:
        automaton.make_automaton()
    return alphabet, automaton


def _character_spans(raw: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """Character offsets of runs of words, in one walk over the text."""
    starts = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_PLAIN))]
    spans, at, chars = [], 0, 0
    for first, last in runs:
        begin, end = starts[first][0], starts[last][1]
        chars += len(raw[at:begin].decode("utf-8", "replace"))
        width = len(raw[begin:end].decode("utf-8", "replace"))
        spans.append({"start": chars, "end": chars + width})
        at, chars = end, chars + width
    return spans


def scan(raw: bytes, alphabet: dict[bytes, str], automaton: ahocorasick.Automaton) -> dict:
    words = words_of(raw)
    found: dict = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    if not alphabet or not words:
        return found
    coded = "".join(map(alphabet.get, words, repeat(_OTHER)))
    hits, items = [], set()
    for end, (length, names) in automaton.iter(coded):
        last = end // 3
        hits.append((last - length + 1, last))
        items.update(names)
    if hits:
        runs: list[list[int]] = []
        for first, last in sorted(hits):
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last])
        found |= {"n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(items), "spans": _character_spans(raw, runs)}
    return found


def benchmark_hits(
    benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, max_benchmark_bytes: int = 64_000_000,
) -> Column:
    """Column over documents' ``text``: words, hit words, ids (as text) of the
    items with an occurring window, and the character spans of the hits.

    An item shorter than ``window`` words is one window."""
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), utf8(item_text).alias("t")
    )
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes, more than max_benchmark_bytes={max_benchmark_bytes}")
    shared = benchmark.sparkSession.sparkContext.broadcast([(r.i, bytes(r.t)) for r in items.collect()])

    @F.arrow_udf(_HIT_DDL)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet, automaton = build_automaton(shared.value, window)
        for batch in batches:
            yield pa.array([scan(x.as_py(), alphabet, automaton) for x in batch], _HIT)

    return hits.asNondeterministic()(utf8(text))


def clean_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, unchanged."""
    hit = "_benchmark_hits"
    return docs.withColumn(hit, benchmark_hits(benchmark, text)["n_hit"]).where(F.col(hit) == 0).drop(hit)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document."""
    hit = F.col("hit")
    found = read_table(spark, root, "documents").select(
        "doc_id", benchmark_hits(read_table(spark, root, "benchmark")).alias("hit")
    )
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hit["items"]), ","), 256).alias("items_sha256"),
        (hit["n_hit"] > 0).alias("contaminated"), hit["spans"].alias("spans"),
    )
