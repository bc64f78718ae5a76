"""A text quality classifier on learned subword vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import Texts, hash_words, mix, slices, texts_of, words_of

BUCKETS = 1 << 18
DIMENSIONS = 8
CHARACTERS = 3
SAMPLE_PER_CLASS = 2000
"""Labelled documents of each class on which the model is fitted, at most."""
EPOCHS = 5
LEARNING_RATE = 0.5
ACCEPTED = 0.7


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each word, each run of three bytes, and each word that repeats the one before it."""
    words = words_of(texts)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_words(texts, words)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    data = texts.data.astype(np.uint64)
    grams = mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:])
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    inside = owner[:-2] == owner[2:]
    owner = np.concatenate([words.text, words.text[again], owner[:-2][inside]])
    features = np.concatenate([hashes, np.full(len(again), 1, np.uint64), grams[inside]])
    return owner, (features & np.uint64(BUCKETS - 1)).astype(np.int64)


def fit_quality(texts: Texts, labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Learn a vector for each bucket, and a softmax layer on a text's mean vector, by stochastic gradient descent.

    Returns what each bucket adds to the log-odds of class 1, which is all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    rows = []
    for i in range(len(labels)):
        a, b = texts.offsets[i:i + 2]
        _, features = subwords(Texts(texts.data[a:b], np.array([0, b - a])))
        features, counts = np.unique(features, return_counts=True)
        rows.append((features, (counts / max(1, counts.sum())).astype(np.float32)))
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        i = order[step % len(rows)]
        features, counts = rows[i]
        mean = counts @ vectors[features]
        scores = np.exp((mean @ output) - (mean @ output).max())
        error = scores / scores.sum()
        error[labels[i]] -= 1
        error *= LEARNING_RATE * (1 - step / steps) / max(2 * share[labels[i]], 0.02)
        back = output @ error
        output -= np.outer(mean, error)
        # Without the root, the many subwords of a long text would hardly move.
        vectors[features] -= np.outer(counts, back) * len(features) ** 0.5
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float64)


def quality_scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each text."""
    n = len(texts.offsets) - 1
    owner, features = subwords(texts)
    total, counts = np.bincount(owner, weights[features], n), np.bincount(owner, minlength=n)
    return 1 / (1 + np.exp(-total / np.maximum(counts, 1)))


def scored_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    The model learns from at most 2000 labelled documents of each class, and never from those
    whose ``crc32(doc_id)`` leaves the remainder 2 when divided by 4 (``held_out``).  It
    reads nothing but texts.  Whole texts are scored; a text without words, or one that is null, gets 0.5.
    ``predicted`` is 1 from a score of 0.7.  A null id counts as not held out.
    """
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
    sample = labelled_sample(docs, labels.where(~held_out), [label], SAMPLE_PER_CLASS, doc_id, text)
    weights = fit_quality(texts_of(sample.column("text")), sample.column(label).to_numpy().astype(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = quality_scores(texts_of(batch.column("text")), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             ["doc_id", "held_out", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text")) \
        .mapInArrow(run, f"doc_id {dict(docs.dtypes)[doc_id]}, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def run_scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, as the ``labels`` table marks it."""
    return scored_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))
