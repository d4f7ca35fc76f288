"""Phrases of two or three words that stand together more often than their parts.

Phrases are grown word by word, best first.  Words and pairs are counted over
the whole corpus.  A phrase that continues a pair can occur no more often than
the pair, so ``count(pair) / count(first word)`` bounds the score of everything
that starts with it.  Only pairs whose bound reaches the best scores wanted so
far are continued, and only their three-word phrases are counted.  The frontier
widens until every language has its full number of surviving phrases above
everything that was left out, ties included.

A phrase with ``a`` occurrences is cut after each of its words; with ``l`` and
``r`` occurrences of the two parts, its score is the lowest
``floor(1000000 * a * a / (l * r))``.  A pair that mostly occurs inside one
longer phrase is dropped.

Defined results: null and empty texts hold no words; a null language is ``und``;
repeated rows count each time; an empty table has no phrases; other columns are
ignored.  A text of any length is split whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.common import read_table
from feedwright.llm.word_arrays import by_size, split_texts
from feedwright.workspace import run_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
COUNTS = "lang string, phrase string, n long"
#: Pairs to continue are marked in a table of this many bits (a prime), however
#: many there are; two pairs on one bit only cause more phrases to be counted.
BITS = 33_554_393
#: Text that a task counts at once; fewer bytes take less memory and give more partial counts.
SLICE_BYTES = 3_000_000
#: The first frontier reaches down to the score at this multiple of the phrases wanted.
REACH = 2


class _Slice:
    """Words of some texts as numbers, with their languages and pieces."""

    def __init__(self, batch: pa.RecordBatch):
        split = split_texts(pc.ascii_lower(batch["text"]), b" \t", BREAKS)
        self.lengths = np.diff(split.ends)
        words, langs = split.words.dictionary_encode(), batch["lang"].dictionary_encode()
        self.words, self.langs = words.dictionary, langs.dictionary
        self.word = words.indices.to_numpy().astype(np.int64)
        self.lang = np.repeat(langs.indices.to_numpy().astype(np.int64), self.lengths)
        self.joined = split.pieces[1:] == split.pieces[:-1]  # words k and k + 1 share a piece

    def counts(self, lang: np.ndarray, *words: np.ndarray) -> pa.RecordBatch:
        """Occurrences of each distinct phrase, its words given as columns."""
        size = len(self.words)
        key, parts = lang * size + words[0], []
        for word in words[1:]:
            known, key = np.unique(key, return_inverse=True)
            parts.append(known)
            key = key * size + word
        known, n = np.unique(key, return_counts=True)
        columns = []
        for part in reversed(parts):
            columns.append(known % size)
            known = part[known // size]
        columns += [known % size]
        phrase = pc.binary_join_element_wise(*[self.words.take(pa.array(c)) for c in reversed(columns)], b" ")
        return _rows(self.langs.take(pa.array(known // size)), phrase.cast(pa.string()), n)


def _rows(lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        at = 0
        for texts in by_size(batch["text"], SLICE_BYTES):
            yield _Slice(batch.slice(at, len(texts)))
            at += len(texts)


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs; the empty phrase counts all words."""
    for s in _slices(batches):
        if not len(s.word):
            continue
        total = np.bincount(s.lang, minlength=len(s.langs))
        yield _rows(s.langs, pa.array([""] * len(s.langs)), total)
        yield s.counts(s.lang, s.word)
        both = np.flatnonzero(s.joined)
        if len(both):
            yield s.counts(s.lang[both], s.word[both], s.word[both + 1])


def _bit(lang, first, second):
    """Bit of a pair from the CRC-32 of its parts; Spark columns or numbers."""
    return (lang * 31 + first * 8191 + second * 131071) % BITS


def _count_triples(onward: np.ndarray, around: np.ndarray):
    """Counts of three-word phrases that begin with a pair marked in ``onward``
    or end with one marked in ``around``."""
    marked = lambda table, bit: (table[bit >> 3] >> (bit & 7)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = lambda values: np.array([zlib.crc32(v) for v in values.cast(pa.binary()).to_pylist()], np.int64)
        for s in _slices(batches):
            if len(s.word) < 3:
                continue
            word = crc(s.words)[s.word]
            bit = _bit(crc(s.langs)[s.lang[1:]], word[:-1], word[1:])
            wanted = marked(onward, bit)[:-1] | marked(around, bit)[1:]
            at = np.flatnonzero(wanted & s.joined[:-1] & s.joined[1:])
            if len(at):
                yield s.counts(s.lang[at], s.word[at], s.word[at + 1], s.word[at + 2])

    return count


def _marks(pairs: DataFrame) -> np.ndarray:
    """Bit table of ``lang, phrase`` pairs: 4 MB, however many they are."""
    crc = lambda c: F.crc32(c.cast("binary"))
    parts = F.split("phrase", " ")
    bit = _bit(crc(F.col("lang")), crc(parts[0]), crc(parts[1])) + 1
    table = np.zeros(BITS // 8 + 1 + 4096, np.uint8)
    rows = pairs.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    for at, bits in rows.collect():  # 1,025 rows at most
        table[4096 * (at - 1) : 4096 * at] = np.frombuffer(bits, np.uint8)[: len(table) - 4096 * (at - 1)]
    return table


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score, l, r`` of their lowest-scoring cut."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    side = lambda name, key: counts.select("lang", F.col("phrase").alias(key), F.col("n").alias(name))
    score = F.expr(
        "cast((1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div "
        "(cast(l as decimal(16, 0)) * cast(r as decimal(16, 0))) as bigint)"
    )
    return (
        cuts.withColumns({"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.size(words))})
        .join(side("l", "head"), ["lang", "head"]).join(side("r", "tail"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    )


def _best(phrases: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each language, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= count)


def mine_collocations(
    docs: DataFrame, per_language: int = 2000, min_count: int = 10, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's best phrases;
    ``n`` is the number of words in the language.

    Counts are exact up to 10^16.  Equal scores are ordered by more
    occurrences, then by phrase."""
    spark, base = docs.sparkSession, run_dir(docs.sparkSession, "collocations")
    texts = docs.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    def counted(counter, name: str) -> DataFrame:
        total = texts.mapInArrow(counter, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return saved(total.where((F.col("n") >= min_count) | (F.col("phrase") == "")), name)

    counts = counted(_count_words_and_pairs, "counts")
    pairs = counts.where(F.contains("phrase", F.lit(" ")))
    # What can follow a pair scores at most its share of the first word's occurrences.
    bound = F.expr("cast((1000000 * cast(a as decimal(16, 0))) div cast(l as decimal(16, 0)) as bigint)")
    scored = saved(_scored(pairs, counts).withColumn("bound", bound), "pairs")
    done, open_languages, reach = [], scored.select("lang").distinct(), REACH * per_language
    while True:
        step = len(done)
        # Everything from the frontier's edge upwards is settled in this step.
        edge = _best(scored, reach).groupBy("lang").agg(
            F.min(F.struct("score", "a")).alias("edge"), F.count(F.lit(1)).alias("reached")
        ).withColumn("all", F.col("reached") < reach)
        edge = saved(edge.join(open_languages, "lang"), f"edge{step}")
        near = scored.join(edge, "lang")
        above = F.col("all") | (F.struct("score", "a") >= F.col("edge"))
        promising = F.col("all") | (F.struct(F.col("bound").alias("score"), "a") >= F.col("edge"))
        triples = counted(_count_triples(_marks(near.where(above | promising)), _marks(near.where(above))), f"triples{step}")
        inside = triples.where("phrase != ''").select(
            "lang", F.explode(_pairs_in("phrase")).alias("phrase"), F.col("n").alias("longer")
        ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        free = near.where(above).join(inside, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (2 * F.col("longer") < F.col("a"))
        )
        columns = ["lang", "phrase", "a", "score", "l", "r", "all"]
        grown = _scored(triples, counts).join(edge, "lang").where(above)
        best = saved(_best(free.select(columns).unionByName(grown.select(columns)), per_language), f"best{step}")
        settled = best.groupBy("lang", "all").count().where(F.col("all") | (F.col("count") == per_language)).select("lang")
        done.append(best.join(settled, "lang"))
        open_languages = saved(edge.where(~F.col("all")).select("lang").join(settled, "lang", "left_anti"), f"open{step}")
        if open_languages.isEmpty():
            break
        reach *= 4
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    total = counts.where("phrase = ''").select("lang", "n")
    return found.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _pairs_in(phrase: str) -> Column:
    words = F.split(phrase, " ")
    return F.array(F.concat_ws(" ", words[0], words[1]), F.concat_ws(" ", words[1], words[2]))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return mine_collocations(read_table(spark, root, "documents"))
