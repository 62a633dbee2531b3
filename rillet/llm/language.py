"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.session import read_table, ship_package

#: Lengths of the character n-grams that the kernel blends.
SPECTRUM = (1, 2, 3, 4)
#: N-grams are hashed to this many places.
PLACES = 1 << 15
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams of letters the whole text has; None if it has no letter.

    The text is lower-cased, and every run of other characters counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype(np.uint32)
    same = np.zeros(len(codes), bool)
    same[1:] = ~letter[1:] & ~letter[:-1]
    codes = np.concatenate([[np.uint32(32)], codes[~same], [np.uint32(32)]])
    found = np.zeros(PLACES, bool)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, max(SPECTRUM) + 1):
        if n > len(codes):
            break
        grams = grams[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        if n in SPECTRUM:
            found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return found


class KernelModel:
    """One-versus-rest kernel ridge regression on Nyström features of the presence kernel.

    ``k(x, y)`` is the number of n-grams that both texts have, over the geometric mean of
    the numbers that each has. Landmarks are training texts, spread evenly over the classes.
    """

    def __init__(self, presence: np.ndarray, labels: np.ndarray, landmarks: int, ridge: float):
        self.classes, codes = np.unique(labels, return_inverse=True)
        turn = np.zeros(len(codes), int)
        for c in range(len(self.classes)):
            turn[codes == c] = np.arange((codes == c).sum())
        chosen = np.argsort(turn, kind="stable")[:landmarks]
        unit = self._unit(presence)
        self.landmarks = unit[chosen].T.copy()
        values, vectors = np.linalg.eigh((unit[chosen] @ self.landmarks).astype(float))
        good = values > 1e-6 * values[-1]
        root = vectors[:, good] / np.sqrt(values[good])
        features = np.hstack([(unit @ self.landmarks) @ root, np.ones((len(unit), 1))])
        weight = 1 / np.bincount(codes)[codes]
        target = np.where(codes[:, None] == np.arange(len(self.classes)), 1.0, 0.0)
        gram = (features * weight[:, None]).T @ features + ridge * np.eye(features.shape[1])
        solved = np.linalg.solve(gram, (features * weight[:, None]).T @ target)
        self.weights, self.bias = (root @ solved[:-1]).astype(np.float32), solved[-1].astype(np.float32)

    @staticmethod
    def _unit(presence: np.ndarray) -> np.ndarray:
        found = presence.astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    def predict(self, presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and score (0 to 1) of each row."""
        scores = self._unit(presence) @ self.landmarks @ self.weights + self.bias
        return self.classes[scores.argmax(axis=1)], np.clip(scores.max(axis=1), 0, 1).astype(float)


def fit(labelled: DataFrame, per_class: int = 400, landmarks: int = 128, ridge: float = 1e-3) -> KernelModel | None:
    """Learn from ``(id, text, lang)``; None if there is nothing to learn from.

    The fit uses a bounded sample: about ``per_class`` texts of every language, drawn by a hash
    of id and text. Executors turn whole texts into n-gram presences, so that the driver gets 4 kB per text.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(sizes), "lang").where(draw < F.lit(per_class) / F.col("count")).select("lang", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, x) for lang, text in zip(batch["lang"], batch["text"]) if (x := ngram_presence(text)) is not None]
            yield pd.DataFrame({"lang": [x for x, _ in found], "bits": [np.packbits(x).tobytes() for _, x in found]})

    got = sample.mapInPandas(run, "lang string, bits binary").toPandas()
    if got.empty:
        return None
    got = got.sort_values(["lang", "bits"], ignore_index=True)
    presence = np.unpackbits(np.frombuffer(b"".join(got["bits"]), np.uint8).reshape(len(got), -1), axis=1)
    return KernelModel(presence, got["lang"].to_numpy(str), landmarks, ridge)


def predict(docs: DataFrame, model: KernelModel | None, text_col: str = "text", batch: int = 64) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from each whole text in place of the text column.

    Kernel values of ``batch`` texts against all landmarks are one matrix product. A text that is
    null or has no letter gets ``und`` with score 1; without a model every other text gets ``und``
    with score 0. Columns named like the results are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rest = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    shared = spark.sparkContext.broadcast(model)
    schema = docs.select(rest).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in batches:
            langs, scores = [], []
            for at in range(0, rows.num_rows, batch):
                found = [ngram_presence(t) for t in rows.column(rows.num_columns - 1).slice(at, batch).to_pylist()]
                known = [x for x in found if x is not None]
                got = iter(zip(*model.predict(np.array(known))) if known and model else ((UNKNOWN, 0.0) for _ in known))
                for x in found:
                    lang, score = (UNKNOWN, 1.0) if x is None else next(got)
                    langs.append(str(lang))
                    scores.append(float(score))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=schema.names)

    return docs.select(*rest, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by CRC-32 of the id as text, is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def identify(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every row of ``docs``, learned from its labelled part.

    Null ids are in the training part. See :func:`fit` for the options and :func:`predict` for odd texts.
    """
    held = F.coalesce(held_out(), F.lit(False))
    model = fit(docs.where(~held).select(F.col("doc_id").alias("id"), "text", "lang"), **options)
    return predict(docs.select("doc_id", held.alias("held_out"), "text"), model)


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text of ``documents``."""
    return identify(read_table(spark, tables, "documents"))


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``min_score``."""
    held = F.coalesce(held_out(), F.lit(False))
    model = fit(docs.where(~held).select(F.col("doc_id").alias("id"), "text", "lang"))
    scored = predict(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("lang_pred") != UNKNOWN).where(F.col("score") >= min_score).select(
        *(F.col("row")[name].alias(name) for name in docs.columns))
