"""Byte-pair encoding and decoding through a table of distinct words.

White space always ends a token, so a text's ids are its words' ids in order.
Each slice of texts is split into words, those that no earlier slice of the
task had are encoded once, and the ids are joined back by word position.  Decoding joins ids with the
vocabulary's pieces.  Texts are never shuffled, and ids equal those of encoding
the whole text.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows and other columns change nothing.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read_table
from feedwright.llm.word_arrays import by_size

MOST_WORDS = 500_000
SLICE_BYTES = 1_000_000


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordIds:
    """Ids of the words met so far in a task, so that a word is encoded once for
    many slices.  The table starts anew once it holds more than ``most`` words."""

    def __init__(self, tokenizer, most: int = MOST_WORDS):
        self.tokenizer, self.most = tokenizer, most
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _encode(self, words: list[str]) -> pa.ListArray:
        ids, ends = array("i"), array("i", [0])
        for word in words:
            ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))

    def of(self, words: list[str]) -> pa.ListArray:
        """Ids of each of the distinct ``words``."""
        if len(self.places) > self.most:
            self._clear()
        new = [word for word in words if word not in self.places]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.ids = pa.concat_arrays([self.ids, self._encode(new)])
        return self.ids.take(pa.array([self.places[word] for word in words], pa.int32()))


def encode_slice(known: WordIds, texts: pa.Array) -> pa.ListArray:
    split = pc.ascii_split_whitespace(texts)
    table = split.flatten().dictionary_encode()
    found = known.of(table.dictionary.to_pylist()).take(table.indices)
    ends = found.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), found.flatten())


def pieces_of(tokenizer) -> pa.Array:
    """The vocabulary's pieces by id, special tokens included."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values(), default=0) + 1, "", object)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces, pa.string())


def decode_slice(pieces: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Texts of ids, for tokenizers without a decoder of their own, whose pieces
    are joined by one space."""
    ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten())), " ")


def encode_and_decode(definition: str, text: str = "text") -> Column:
    """``ids`` of a text column and the text they decode to, ``decoded``;
    ``definition`` is the tokenizer file's content.  Both come from one step, so
    a task holds one tokenizer and a slice of texts."""

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks use the cores
        tokenizer = _tokenizer(definition)
        known, pieces = WordIds(tokenizer), pieces_of(tokenizer)
        for batch in batches:
            for texts in by_size(batch, SLICE_BYTES):
                ids = encode_slice(known, texts)
                yield pa.StructArray.from_arrays([ids, decode_slice(pieces, ids)], ["ids", "decoded"])

    return F.arrow_udf(coded, "ids array<int>, decoded string").asNondeterministic()(F.coalesce(F.col(text), F.lit("")))


def load_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content, read on the driver; the folder defaults to
    the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` of every document."""
    definition = load_definition(tokenizer_dir)
    return docs.select("doc_id", encode_and_decode(definition).alias("coded")).select("doc_id", "coded.*")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of ids and decoded text per document."""
    coded = encode_documents(read_table(spark, root, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
