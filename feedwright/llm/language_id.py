"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is bound from its
letters' vectors, each permuted (rotated) by its place, and a text is the sum
(bundle) of its trigrams.  A language's prototype is the bundle of its texts;
a text belongs to the language whose prototype has the largest cosine with it.
Prototypes are centred on their mean, which removes what all languages share.

Letter vectors are drawn from the character's number and a fixed seed, so any
task can make them and no table is shipped.  Training sums vectors within each
task first; only one vector per language reaches the driver.

Defined results: texts that are null or hold no letter give ``und`` and score
0, as does every text when no labelled text exists; ties go to the
alphabetically first language; repeated rows and other columns change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import fold_of, read_table

DIMENSIONS = 1024
SEED = 20_240_501
_RANGE = 0x110000


class Letters:
    """Vectors of the letters seen so far; every other character is a gap."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.row = np.full(_RANGE, -1, np.int32)
        self.vectors = np.empty((0, dimensions), np.int8)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Row per character; row 0 is the gap."""
        rows = self.row[codes]
        if (rows < 0).any():
            new = np.unique(codes[rows < 0])
            known = len(self.vectors)
            drawn = []
            for c in [0, *new.tolist()] if not known else new.tolist():
                if c == 0 or chr(c).isalpha():
                    self.row[c] = known + len(drawn)
                    drawn.append(np.random.default_rng([SEED, c]).integers(0, 2, self.dimensions, np.int8) * 2 - 1)
                else:
                    self.row[c] = 0
            if drawn:
                self.vectors = np.concatenate([self.vectors, np.array(drawn, np.int8)])
            rows = self.row[codes]
        return rows

    def bundle(self, text: str) -> np.ndarray | None:
        """Sum of the text's trigram vectors; None without a letter."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        if not len(codes):
            return None
        rows = self.rows(codes)
        if not rows.any():
            return None
        rows = np.concatenate([[0], rows, [0]]).astype(np.int64)
        rows = rows[np.concatenate([[True], (rows[1:] != 0) | (rows[:-1] != 0)])]  # one gap between words
        base = len(self.vectors)
        grams, counts = np.unique((rows[:-2] * base + rows[1:-1]) * base + rows[2:], return_counts=True)
        total = np.zeros(self.dimensions)
        for i in range(0, len(grams), 2048):
            g, n = grams[i : i + 2048], counts[i : i + 2048]
            bound = np.roll(self.vectors, 2, 1)[g // base // base] * np.roll(self.vectors, 1, 1)[g // base % base]
            total += n.astype(np.float32) @ (bound * self.vectors[g % base]).astype(np.float32)
        return total


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """Summed vector per language over rows with a label.  The result has one
    vector per language, whatever the number of texts."""

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}
        for batch in batches:
            for t, name in zip(*batch.columns):
                if (v := letters.bundle(t.as_py())) is not None:
                    name = name.as_py()
                    sums[name] = sums[name] + v if name in sums else v
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([np.rint(v).astype(np.int64) for v in sums.values()], pa.list_(pa.int64()))],
            names=["lang", "vector"],
        )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sums = (
        rows.mapInArrow(bundles, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector").alias("i", "v"))
        .groupBy("lang", "i").agg(F.sum("v").alias("v"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("v"))
        .select("lang", F.col("v.v").alias("vector"))
    )
    return {r.lang: [float(x) for x in r.vector] for r in sums.collect()}


def predict_language(prototypes: dict[str, list[float]], text: str = "text") -> Column:
    """Struct column ``lang, score``; the score is the cosine, at least 0."""
    names = sorted(prototypes)
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    known = unit(np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS))
    centre = known.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS)
    known = unit(known - centre)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = Letters()
        for batch in batches:
            langs, scores = [], []
            for t in batch:
                t = t.as_py()
                v = letters.bundle(t) if t and names else None
                if v is None:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                v = v / max(np.linalg.norm(v), 1e-9) - centre
                cosines = known @ (v / max(np.linalg.norm(v), 1e-9))
                best = int(np.argmax(cosines))
                langs.append(names[best])
                scores.append(float(np.clip(cosines[best], 0, 1)))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(F.col(text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read_table(spark, root, "documents")
    held_out = fold_of("doc_id", 3) == 1
    prototypes = language_prototypes(docs.where(~held_out))
    guess = F.col("guess")
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(prototypes).alias("guess")).select(
        "doc_id", "held_out", guess["lang"].alias("lang_pred"), guess["score"].alias("score")
    )
