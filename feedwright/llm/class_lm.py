"""Class-based n-gram language model with exchange clustering.

A text's probability is the product, over its words and one end token, of the
probability of the word's class after the previous word's class and of the word
within its class.  Exchange clustering gives each word the class that most
raises the likelihood of the training text.

Seeds come first: the most frequent words and, for all others, their last bytes
are clustered one by one.  From there every word of the training text chooses
its class by the classes of all its neighbours, in rounds.  The frequent words'
classes travel to the tasks (at most ``FREQUENT`` words).  The others choose in
the last round and stand with their seed class until then; their counts and
classes are joined, so only tables of classes reach Spark's driver.

Defined results: a null or empty text is its end token alone; without training
text every count is 0; repeated rows are scored one by one; rows with any id,
null too, are kept; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.common import fold_of, read_table, slices
from feedwright.workspace import shared_dir

#: Most words whose counts and classes are sent to every task.
FREQUENT = 200_000
#: Most words that are seeds of their own.
SEEDS = 600
CLASSES = 32
#: Times that words choose their class.
ROUNDS = 2
#: How often a word has a neighbour of a class; the classes after it follow those before it.
CONTEXT = np.dtype([("code", "<u2"), ("n", "<u4")])
#: Weight of the class's overall share in a transition's probability.
SMOOTHING = 1.0


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Number of tokens per text, and all tokens; a text's end is ''."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    ended = pc.if_else(pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " "))
    split = pc.ascii_split_whitespace(ended)
    return np.diff(split.offsets.to_numpy()), split.flatten().dictionary_encode()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``; the end token is ''."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                if len(part):
                    _, tokens = tokens_of(part)
                    n = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
                    yield pa.RecordBatch.from_arrays([tokens.dictionary, pa.array(n, pa.int64())], ["word", "n"])

    return texts.mapInArrow(counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def last_bytes(words: pa.Array) -> np.ndarray:
    """Last byte of each word; 256 for the end token."""
    data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    ends = np.frombuffer(words.buffers()[1] or b"\0" * 4, np.int32)[words.offset : words.offset + len(words) + 1]
    if not len(words):
        return np.zeros(0, np.int64)
    return np.where(ends[1:] > ends[:-1], data[np.maximum(ends[1:] - 1, 0)].astype(np.int64), 256)


class Types:
    """Type of each word: the listed words' own, and one per last byte for all others."""

    def __init__(self, listed: pa.Array, own: np.ndarray, last: np.ndarray, count: int):
        self.listed, self.own, self.last, self.count = listed, own, last, count
        self.end = int(last[256])

    def place(self, words: pa.Array) -> np.ndarray:
        """Position among the listed words, or -1."""
        return pc.fill_null(pc.index_in(words, value_set=self.listed), -1).to_numpy(zero_copy_only=False)

    def of_listed(self, words: pa.Array) -> np.ndarray:
        """Type of each listed word, -1 for others."""
        return np.append(self.own, -1)[self.place(words)]

    def of(self, words: pa.Array, place: np.ndarray | None = None) -> np.ndarray:
        own = np.append(self.own, -1)[self.place(words) if place is None else place]
        return np.where(own >= 0, own, self.last[last_bytes(words)])


def seed_types(frequent: list[str]) -> Types:
    """Frequent words 0, 1, ..., then the last bytes, then the end."""
    n = len(frequent)
    return Types(pa.array(frequent, pa.string()), np.arange(n), n + np.arange(257), n + 257)


def type_pairs(texts: DataFrame, types: Types) -> np.ndarray:
    """Matrix of how often one type follows another; its size is fixed."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(types.count**2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                if len(part):
                    _, tokens = tokens_of(part)
                    row = types.of(tokens.dictionary)[tokens.indices.to_numpy()]
                    before = np.concatenate([[types.end], row[:-1]])  # every text ends in the end type
                    total += np.bincount(before * types.count + row, minlength=len(total))
        at = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    matrix = np.zeros(types.count**2)
    for r in texts.mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        matrix[r.pair] = r.n
    return matrix.reshape(types.count, types.count)


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Class of each type.  Types start dealt out by frequency; each in turn
    moves to the class with the largest likelihood, until none moves."""
    left, right = pairs.sum(1), pairs.sum(0)
    order = np.argsort(-right, kind="stable")
    order = order[(left + right)[order] > 0]
    cls = np.zeros(len(pairs), np.int64)
    cls[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[cls]
    g = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for w in order:
            old, own = cls[w], pairs[w, w]
            member[w] = 0
            out, into = pairs[w] @ member, pairs[:, w] @ member
            g[old] -= out
            g[:, old] -= into
            g[old, old] -= own
            rows, cols = g.sum(1) + into, g.sum(0) + out  # with the type itself, wherever it goes
            gain = (_h(g + out) - _h(g)).sum(1) + (_h(g + into[:, None]) - _h(g)).sum(0)
            d = np.diag(g)
            gain += _h(d + out + into + own) - _h(d + out) - _h(d + into) + _h(d)
            gain -= _h(rows + left[w]) - _h(rows) + _h(cols + right[w]) - _h(cols)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            cls[w], member[w, new] = new, 1
            g[new] += out
            g[:, new] += into
            g[new, new] += own
            moved |= new != old
        if not moved:
            break
    return cls


def transitions(pairs: np.ndarray) -> np.ndarray:
    """P(class | previous class) from how often one class follows another."""
    share = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    return (pairs + SMOOTHING * share) / (pairs.sum(1, keepdims=True) + SMOOTHING)


def choose_classes(texts: DataFrame, known: Types, pairs: np.ndarray, every: bool) -> DataFrame:
    """``word, n, cls``: the likeliest class of each word, given its neighbours'
    classes; of the listed words only, unless ``every``."""
    k = known.count
    follow = np.log(transitions(pairs))
    gain = np.concatenate([follow - np.log(pairs.sum(0) + 1), follow.T])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                if not len(part):
                    continue
                _, tokens = tokens_of(part)
                index, table = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
                place = known.place(table)
                seq = known.of(table, place)[index]
                before, after = np.concatenate([[known.end], seq[:-1]]), np.concatenate([seq[1:], [known.end]])
                if not every:
                    listed = (place >= 0)[index]
                    index, before, after = index[listed], before[listed], after[listed]
                at, n = np.unique(np.concatenate([before, k + after]) + np.tile(index * 2 * k, 2), return_counts=True)
                found = np.empty(len(at), CONTEXT)
                found["code"], found["n"] = at % (2 * k), n
                word, sizes = np.unique(at // (2 * k), return_counts=True)
                ends = np.concatenate([[0], np.cumsum(sizes)]) * CONTEXT.itemsize
                packed = pa.Array.from_buffers(
                    pa.binary(), len(word), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)]
                )
                yield pa.RecordBatch.from_arrays([table.take(pa.array(word)), packed], ["word", "contexts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(words: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            cls = np.where(pc.equal(words, "").to_numpy(zero_copy_only=False), known.end, np.argmax(n @ gain, 1))
            total = n[:, :k].sum(1).astype(np.int64)
            return pa.RecordBatch.from_arrays([words, pa.array(total), pa.array(cls, pa.int32())], ["word", "n", "cls"])

        last, held = pa.array([], pa.string()), np.zeros((0, 2 * k))
        for batch in batches:  # in the order of the words
            if not len(batch):
                continue
            words = pa.concat_arrays([last, batch.column(0)]).dictionary_encode()
            owner = words.indices.to_numpy()[len(last):].astype(np.int64)
            sizes = pc.binary_length(batch.column(1)).to_numpy() // CONTEXT.itemsize
            found = np.frombuffer(b"".join(batch.column(1).to_pylist()), CONTEXT)
            at = np.repeat(owner, sizes) * 2 * k + found["code"]
            n = np.bincount(at, found["n"], len(words.dictionary) * 2 * k).reshape(-1, 2 * k)
            n[: len(held)] += held
            yield chosen(words.dictionary[:-1], n[:-1])
            last, held = words.dictionary[-1:], n[-1:]
        yield chosen(last, held)

    found = texts.mapInArrow(contexts, "word string, contexts binary")
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word string, n bigint, cls int")


@dataclass
class ClassModel:
    """What the tasks need to score, all of fixed size, and every word's count and class."""

    words: DataFrame  # word, n, cls
    tokens: int
    distinct: int
    known: Types  # classes of the frequent words; by last byte, those of words that the training text lacks
    follow: np.ndarray  # log10 of P(class | previous class)
    within: np.ndarray  # per class, log10 of its tokens + words + 1
    frequent_counts: np.ndarray


def rare_tokens(row: pa.Array, sizes: np.ndarray, tokens: pa.DictionaryArray, seq: np.ndarray, end: int) -> list[pa.Array]:
    """``row, at, word, before, after`` of each token without a class in
    ``seq``; a neighbour's class is -1 if that is missing too."""
    rare = np.nonzero(seq < 0)[0]
    before, after = np.concatenate([[end], seq[:-1]]), np.concatenate([seq[1:], [end]])
    return [
        row.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[rare])), pa.array(rare, pa.int64()),
        tokens.dictionary.take(tokens.indices.take(pa.array(rare))),
        pa.array(before[rare], pa.int32()), pa.array(after[rare], pa.int32()),
    ]


def with_classes(found: DataFrame, words: DataFrame, known: Types) -> DataFrame:
    """Adds ``n`` and ``cls`` of the word to each rare token, and the class of a
    rare token before it.  Rows without ``at`` are kept as they are."""
    byte = F.conv(F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10).cast("int")
    unseen = F.get(F.lit(known.last.tolist()), byte)
    cls = F.when(F.col("at").isNotNull(), F.coalesce("cls", unseen)).cast("int")
    previous = F.lag("cls").over(Window.partitionBy("row").orderBy("at"))
    return found.join(words, "word", "left").withColumn("cls", cls).withColumn(
        "before", F.when(F.col("before") < 0, previous).otherwise(F.col("before"))
    )


def class_pairs(texts: DataFrame, words: DataFrame, known: Types) -> np.ndarray:
    """Matrix of how often one class follows another, over all words."""
    k = known.count

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * k, np.int64)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                if not len(part):
                    continue
                row = batch.column(0).slice(at, len(part))
                at += len(part)
                sizes, tokens = tokens_of(part)
                seq = known.of_listed(tokens.dictionary)[tokens.indices.to_numpy()]
                before = np.concatenate([[known.end], seq[:-1]])
                both = (seq >= 0) & (before >= 0)
                total += np.bincount(before[both] * k + seq[both], minlength=k * k)
                rare = rare_tokens(row, sizes, tokens, seq, known.end)
                yield pa.RecordBatch.from_arrays([*rare, pa.array(np.ones(len(rare[0]), np.int64))], names)
        pair = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([
            pa.array(-1 - pair), pa.nulls(len(pair), pa.int64()), pa.array([f" {p} " for p in pair], pa.string()),
            pa.array(pair // k, pa.int32()), pa.array(pair % k, pa.int32()), pa.array(total[pair]),
        ], names)

    names = ["row", "at", "word", "before", "after", "times"]
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "text")
    found = rows.mapInArrow(parts, "row bigint, at bigint, word string, before int, after int, times bigint")
    pair = lambda a, b: F.col(a) * k + F.col(b)
    both = F.array(pair("before", "cls"), F.when(F.col("after") >= 0, pair("cls", "after")))
    pairs = F.when(F.col("at").isNull(), F.array(pair("before", "after"))).otherwise(both)
    counted = with_classes(found, words.select("word", "cls"), known).select("times", F.explode(pairs).alias("pair"))
    matrix = np.zeros(k * k)
    for r in counted.where("pair is not null").groupBy("pair").agg(F.sum("times").alias("n")).collect():
        matrix[r.pair] = r.n
    return matrix.reshape(k, k)


def _cutoff(bands: list[tuple[int, int]], most: int) -> int:
    """Lowest band so that it and those above hold at most ``most`` words."""
    held, low = 0, max([b for b, _ in bands], default=0) + 1
    for band, n in sorted(bands, reverse=True):
        if (held := held + n) > most:
            break
        low = band
    return low


def train_class_model(texts: DataFrame, classes: int = CLASSES) -> ClassModel:
    """Train on the string column ``text``."""
    shared_dir(texts.sparkSession)
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    band = F.floor(8 * F.log2("n")).cast("int")
    words = word_counts(texts).withColumn("band", band).checkpoint()
    bands = words.groupBy("band").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n")).collect()
    tokens, distinct = sum(r.n for r in bands), sum(r.v for r in bands)
    sizes = [(r.band, r.v) for r in bands]
    listed = (F.col("band") >= _cutoff(sizes, FREQUENT)) | (F.col("word") == "")
    frequent = words.where(listed).select("word", "n").collect() or [Row(word="", n=0)]
    frequent.sort(key=lambda r: (-r.n, r.word))
    seeds = seed_types([r.word for r in frequent if r.word][:SEEDS])

    pairs = type_pairs(texts, seeds)
    cls = exchange_clusters(pairs, classes)
    member = np.eye(classes)[cls]
    pairs = member.T @ pairs @ member
    table = pa.array([r.word for r in frequent], pa.string())
    known = Types(table, cls[seeds.of(table)], cls[seeds.last], classes)
    least = min([r.n for r in frequent if r.word], default=2**62)  # none listed: none collected
    for left in reversed(range(ROUNDS)):
        chosen = choose_classes(texts, known, pairs, every=not left)
        if not left:
            chosen = chosen.checkpoint()
        found = {r.word: r.cls for r in chosen.where((F.col("n") >= least) | (F.col("word") == "")).collect()}
        known = Types(table, np.array([found.get(r.word, known.end) for r in frequent]), known.last, classes)
        if left:
            pairs = type_pairs(texts, known)

    # A word that the training text lacks has the class of most words with its last byte.
    held = np.zeros((257, classes))
    byte = F.conv(F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10).cast("int")
    for r in chosen.groupBy(F.coalesce(byte, F.lit(256)).alias("b"), "cls").agg(F.count(F.lit(1)).alias("v")).collect():
        held[r.b, r.cls] = r.v
    last = np.where(held.any(1), held.argmax(1), known.last)
    known = Types(table, known.own, last, classes)
    pairs = class_pairs(texts, chosen, known)
    return ClassModel(
        chosen, tokens, distinct, known, np.log10(transitions(pairs)), np.log10(pairs.sum(0) + held.sum(0) + 1),
        np.array([r.n for r in frequent], np.int64),
    )


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, base_score, score`` per row; the base score
    is that of single words with add-one smoothing.

    A task scores what it can from the frequent words and passes on each other
    word of a text, whose count a join adds."""
    m = docs.sparkSession.sparkContext.broadcast((model.known, model.follow, model.within, model.frequent_counts))
    base_room = math.log10(model.tokens + model.distinct + 1)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, follow, within, counts = m.value
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2)):
                if not len(texts):
                    continue
                row, ids = batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts))
                at += len(texts)
                sizes, tokens = tokens_of(texts)
                index, table = tokens.indices.to_numpy(), tokens.dictionary
                place = known.place(table)
                n = np.where(place >= 0, counts[place] if len(counts) else 0, 0)
                seq = known.of_listed(table)[index]
                before = np.concatenate([[known.end], seq[:-1]])
                step = np.where((seq >= 0) & (before >= 0), follow[before, seq], 0) - np.where(seq >= 0, within[seq], 0)
                starts = np.cumsum(sizes) - sizes
                add = lambda x: np.add.reduceat(x, starts)
                common = add(np.log10(n + 1.0)[index])
                nothing = lambda n, *types: [pa.nulls(n, t) for t in types]
                yield pa.RecordBatch.from_arrays([
                    row, *nothing(len(row), pa.int64()), pc.binary_join_element_wise(pa.scalar(" "), pc.cast(row, pa.string()), ""),
                    *nothing(len(row), pa.int32(), pa.int32()), ids, pa.array(sizes.astype(np.int64)),
                    pa.array(add((n[index] > 0).astype(np.int64))), pa.array(common - sizes * base_room),
                    pa.array(common + add(step)),
                ], names=names)
                rare = rare_tokens(row, sizes, tokens, seq, known.end)
                yield pa.RecordBatch.from_arrays(
                    [*rare, *nothing(len(rare[0]), ids.type, pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names
                )

    names = ["row", "at", "word", "before", "after", "id", "n_tokens", "n_known", "base_score", "score"]
    schema = f"row bigint, at bigint, word string, before int, after int, id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    found = with_classes(rows.mapInArrow(parts, schema), model.words, model.known)
    follow, within = F.lit(model.follow.ravel().tolist()), F.lit(model.within.tolist())
    k = model.known.count
    count = F.log10(F.coalesce("n", F.lit(0)) + 1)
    step = F.get(follow, F.col("before") * k + F.col("cls")) - F.get(within, F.col("cls"))
    onward = F.when(F.col("after") >= 0, F.get(follow, F.col("cls") * k + F.col("after"))).otherwise(0.0)
    total = lambda x: F.coalesce(F.sum(F.when(F.col("at").isNotNull(), x)), F.lit(0))
    return found.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + total(F.col("n").isNotNull().cast("int"))).alias("n_known"),
        (F.max("base_score") + total(count)).alias("base_score"),
        (F.max("score") + total(count + step + onward)).alias("score"),
    ).drop("row")


def document_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    model = train_class_model(docs.where(~held_out).select("text"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
