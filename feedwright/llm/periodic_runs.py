"""Runs of words that repeat with a period, found in one pass over each text.

A run is a stretch whose words equal those ``period`` words before, with the
smallest such period, at least ``REPEATS`` periods long and ``SHORTEST`` words,
and as long as it can be.  Words are read in order.  A word's earlier occurrence
opens the diagonal of its distance, or lag; every further word that equals the
one a lag before adds one to that lag's match length; a diagonal that ends long
enough is a run.

Not every earlier occurrence is worth a diagonal: in ``a a a a`` there are as
many as pairs of words.  For lags from ``b`` to ``2 * b - 1``, ``b`` a power of
two, only the nearest earlier occurrence of the last ``b`` words opens one.
That finds every run.  A period of ``q < 2 * b`` words has more than ``q / 2``
different blocks of ``b`` words, so one of them occurs once a period, and
exactly ``q`` words before is where it occurred last.  Shorter periods inside a
longer lag can't open it either, so a run always has its smallest period.

Defined results: a null or empty text has no runs and collapses to an empty
text; repeated rows are searched independently; other columns are kept, and one
named like the result is replaced.  Texts of any length are searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.word_arrays import by_size, split_texts

SHORTEST, REPEATS = 6, 4
RUN = "struct<start: long, length: long, period: long>"
RESULT = f"runs array<{RUN}>, collapsed string"


def earlier_occurrences(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions where diagonals open, their lags, and how many words match there.

    ``words`` holds the numbered words of several texts, ``begins`` the position
    where each word's text begins."""
    found = [(np.zeros(0, np.int64),) * 3]
    longest = int((np.arange(len(words)) - begins).max(initial=-1)) + 1
    name = words.astype(np.int64)  # of the block of words that ends at a position; -1 if it occurs once
    at, block = np.arange(len(words)), 1
    while len(at) and longest >= REPEATS * block:
        at = at[np.argsort(name[at], kind="stable")]
        same = name[at[1:]] == name[at[:-1]]
        here, lag = at[1:][same], (at[1:] - at[:-1])[same]
        near = (lag >= block) & (lag < 2 * block) & (here - lag - block + 1 >= begins[here])
        here, lag = here[near], lag[near]
        order = np.argsort(here)
        here, lag = here[order], lag[order]
        opens = np.ones(len(here), bool)  # the next word of an open diagonal opens nothing
        opens[1:] = (here[1:] != here[:-1] + 1) | (lag[1:] != lag[:-1])
        found.append((here[opens], lag[opens], np.full(opens.sum(), block)))
        # Blocks of twice the size: both halves must occur more than once.
        again = np.zeros(len(at), bool)
        again[1:] |= same
        again[:-1] |= same
        number = np.cumsum(np.concatenate([[True], ~same]))
        name = np.full(len(words), -1)
        name[at[again]] = number[again]
        at = np.sort(at[again])
        at = at[at - 2 * block + 1 >= begins[at]]
        at = at[name[at - block] >= 0]
        joined = name[at - block] * (len(words) + 1) + name[at]
        name[at] = joined
        block *= 2
    here, lag, matched = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((lag, here))
    return here[order], lag[order], matched[order]


def follow_diagonals(words: list, opened: Iterator[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs of one text as ``start, length, period``, from the diagonals that
    open in it: position, lag and matching words so far, by position."""
    runs, active = [], {}  # lag: match length

    def close(lag: int, end: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(SHORTEST, REPEATS * lag):
            runs.append((end - length, length, lag))

    i = 0
    for at, lag, matched in opened:
        while active and i < at:
            i += 1
            for open_lag in list(active):
                if words[i] == words[i - open_lag]:
                    active[open_lag] += 1
                else:
                    close(open_lag, i)
        i = at
        if lag not in active:
            first = at - matched + 1
            while first > lag and words[first - 1] == words[first - 1 - lag]:
                first -= 1
            active[lag] = at - first + 1
    while active:
        i += 1
        for open_lag in list(active):
            if i < len(words) and words[i] == words[i - open_lag]:
                active[open_lag] += 1
            else:
                close(open_lag, i)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _search(texts: pa.Array) -> pa.StructArray:
    split = split_texts(texts)
    words = split.words.dictionary_encode().indices.to_numpy()
    ends = split.ends
    here, lag, matched = earlier_occurrences(words, np.repeat(ends[:-1], np.diff(ends)))
    kept = np.ones(len(words), bool)
    runs, sizes = [], np.zeros(len(texts), np.int64)
    bounds = np.searchsorted(here, ends)
    for k in np.flatnonzero(np.diff(bounds)):
        part, begin = slice(bounds[k], bounds[k + 1]), ends[k]
        opened = zip((here[part] - begin).tolist(), lag[part].tolist(), matched[part].tolist())
        own = follow_diagonals(words[begin : ends[k + 1]].tolist(), opened)
        for start, length, period in own:
            kept[begin + start + period : begin + start + length] = False
        runs += own
        sizes[k] = len(own)
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    table = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
    left = np.concatenate([[0], np.cumsum(kept)])[ends]
    texts_left = pa.ListArray.from_arrays(pa.array(left, pa.int32()), split.words.filter(pa.array(kept)).cast(pa.string()))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets(sizes), table), pc.binary_join(texts_left, " ")], ["runs", "collapsed"]
    )


def _repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.concat_arrays([_search(part) for part in by_size(batch)] or [_search(batch)])


def find_runs(df: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """``df`` with a struct column ``into``: ``runs``, ordered by start and
    period, and ``collapsed``, the words joined by one space without those that
    a run repeats."""
    return df.withColumn(into, F.arrow_udf(_repeats, RESULT)(F.coalesce(F.col(f"`{text}`"), F.lit(""))))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; the first of equals."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of
    all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).select(
        "doc_id", "repeats.*", most_repeated(F.col("repeats.runs")).alias("top")
    )
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
