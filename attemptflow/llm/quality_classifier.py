"""Scoring document quality by how well good and bad examples help to compress a text.

One zstandard dictionary is built from good labelled text and one from bad. A
text is compressed with each; it resembles the side that makes it smaller. The
normalised difference of both sizes, with the compression ratio, which gives
away text that only repeats itself, is calibrated to a probability by logistic
regression on labelled documents that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

TRAINING_DOCUMENTS = 1500     # labelled documents of each class that training takes at most
TRAINING_CHARACTERS = 20_000  # longer documents are scored but not trained on
DICTIONARY_BYTES = 300_000    # 400 of each example when the sample is full
LEVEL = 3
ACCEPT_SCORE = 0.7


class Model(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[bytes]) -> bytes:
    """Excerpts of all examples, end to end."""
    share = DICTIONARY_BYTES // max(1, len(texts))
    return b"".join(t[len(t) // 3:][:share] for t in texts)


def compression_features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: 1, the normalised size difference, and the compression ratio with its square."""
    # A dictionary needs some content; a blank line stands for one without examples.
    tools = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                      dict_data=zstandard.ZstdCompressionDict(
                                          d or b" " * 7 + b"\n", dict_type=zstandard.DICT_TYPE_RAWCONTENT))
             for d in (good, bad)]
    sizes = np.array([[len(tool.compress(t)) for tool in tools] for t in texts], float).reshape(-1, 2)
    lengths = np.array([len(t) for t in texts], float)
    difference = (sizes[:, 1] - sizes[:, 0]) / sizes.sum(axis=1)
    ratio = np.log(sizes.sum(axis=1) / 2 / np.maximum(lengths, 1))
    ratio = np.clip(ratio, -6, 1)
    return np.stack([np.ones(len(texts)), 10 * difference, ratio, ratio**2], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    penalty = 1e-2 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from at most ``TRAINING_DOCUMENTS`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other
    values are ignored. With no example of a class its dictionary is empty, and
    with none at all every text scores 0.5.
    """
    rows = labels.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    picked = [rows.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        TRAINING_DOCUMENTS).select("doc_id", F.lit(q).alias("quality")) for q in (0, 1)]
    texts = docs.where((F.length("text") > 0) & (F.length("text") <= TRAINING_CHARACTERS)).select("doc_id", "text")
    # The sample's size is bounded, so it can go to every task.
    sample = sorted(texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").collect())
    examples = {q: [r.text.encode() for r in sample if r.quality == q] for q in (0, 1)}
    held = {q: e[1::2] for q, e in examples.items()}
    good, bad = (_dictionary(examples[q][::2]) for q in (1, 0))
    if not held[0] + held[1]:
        return Model(good, bad, (0.0,) * 4)
    x = compression_features(held[0] + held[1], good, bad)
    first, *others = _logistic(x, np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    if held[0] and held[1]:
        # The sample has as many documents of either class; the score has to know how common each is.
        counts = dict(rows.groupBy("quality").count().collect())
        first += float(np.log(counts[1] / counts[0] * len(held[0]) / len(held[1])))
    return Model(good, bad, (first, *others))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The probability that each document is good, and whether it reaches ``ACCEPT_SCORE``.

    Takes ``doc_id`` and ``text``; other columns are ignored and never affect a
    score. Null text counts as empty. Returns ``doc_id``, ``score``,
    ``predicted`` (1 or 0), one row per row of ``docs``.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            z = compression_features(texts, model.good, model.bad) @ np.array(model.weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by id, that training doesn't see."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
