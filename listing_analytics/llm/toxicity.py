"""Toxicity categories predicted by a chain of linear models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import Texts, Words, hash_words, lower, mix, slices, texts_of, without_marks, words_of

STEMS = (4, 5, 6)
"""Lengths, in bytes, of the word beginnings that count as features beside whole words."""
SAMPLE_PER_CLASS = 2000
"""Labelled documents of each combination of labels on which the chain is fitted, at most."""
LEAST_DOCUMENTS = 4
LEAST_DEVIATIONS = 4.0
"""A feature is used if it is in this many sample texts, and this much more or less frequent in one class."""
FOLDS = 3
STEPS = 300
REJECTED = 0.25


def features_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each feature: words, word beginnings, word endings as written, and repeated words."""
    words = words_of(texts)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    plain, low = without_marks(texts, words), lower(texts)
    whole = hash_words(low, plain)
    owner, found = [words.text], [whole]
    for size in STEMS:
        longer = np.flatnonzero(plain.end - plain.start > size)
        start = plain.start[longer]
        owner.append(words.text[longer])
        found.append(hash_words(low, Words(start, start + size, owner[-1])) ^ np.uint64(size))
    ends = Words(np.maximum(words.end - 2, words.start), words.end, words.text)
    again = np.flatnonzero((whole[1:] == whole[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    owner += [words.text, words.text[again]]
    found += [hash_words(texts, ends) ^ np.uint64(1), np.full(len(again), 2, np.uint64)]
    return np.concatenate(owner), np.concatenate(found)


class Link(NamedTuple):
    """One model of the chain: known features, their weights, one weight for each earlier category, and a constant."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def _known(owner: np.ndarray, found: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and place in ``features`` (sorted) for the features that are there."""
    if not len(features) or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The last 16 bits rule most features out before the search.
    marked = np.zeros(1 << 16, bool)
    marked[(features & np.uint64(0xFFFF)).astype(np.int64)] = True
    likely = marked[(found & np.uint64(0xFFFF)).astype(np.int64)]
    owner, found = owner[likely], found[likely]
    place = np.minimum(np.searchsorted(features, found), len(features) - 1)
    there = features[place] == found
    pairs = np.unique(owner[there] * len(features) + place[there])
    return pairs // len(features), pairs % len(features)


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _probability(link: Link, n: int, row: np.ndarray, place: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return _logistic(np.bincount(row, link.weights[place], n) + earlier @ link.earlier + link.constant)


def _sample_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features that several sample texts have (sorted), and the pairs of text and feature number."""
    owners, hashes = [], []
    for i in range(len(texts.offsets) - 1):
        a, b = texts.offsets[i:i + 2]
        own = np.unique(features_of(Texts(texts.data[a:b], np.array([0, b - a])))[1])
        owners.append(np.full(len(own), i))
        hashes.append(own)
    row, found = np.concatenate([np.zeros(0, np.int64), *owners]), np.concatenate([np.zeros(0, np.uint64), *hashes])
    features, code, total = np.unique(found, return_inverse=True, return_counts=True)
    often = total >= LEAST_DOCUMENTS
    number, kept = np.cumsum(often) - 1, often[code]
    return features[often], row[kept], number[code[kept]]


def _fit(features: np.ndarray, row: np.ndarray, code: np.ndarray, label: np.ndarray, earlier: np.ndarray) -> Link:
    """Logistic regression on the features that tell the classes apart, by gradient steps of adapted length."""
    n, positive = len(label), label.sum()
    total = np.bincount(code, minlength=len(features))
    within = np.bincount(code, label[row], len(features))
    expected = total * positive / max(n, 1)
    apart = np.abs(within - expected) / np.sqrt(np.maximum(expected * (1 - total / max(n, 1)), 0.25))
    used = (total >= LEAST_DOCUMENTS) & (apart >= LEAST_DEVIATIONS)
    number, kept = np.cumsum(used) - 1, used[code]
    row, place, k = row[kept], number[code[kept]], int(used.sum())
    weights = np.zeros(k + earlier.shape[1] + 1)
    squares = np.full(len(weights), 1e-3)
    both = 0 < positive < n
    for _ in range(STEPS if both else 0):
        odds = np.bincount(row, weights[:k][place], n) + earlier @ weights[k:-1] + weights[-1]
        error = _logistic(odds) - label
        slope = np.concatenate([np.bincount(place, error[row], k), error @ earlier, [error.sum()]]) / n
        slope[:-1] += 1e-5 * weights[:-1]
        squares += slope ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
    constant = weights[-1] if both else (30.0 if positive else -30.0)
    return Link(features[used], weights[:k], weights[k:-1], float(constant))


def fit_chain(texts: Texts, labels: np.ndarray) -> list[Link]:
    """One model for each column of ``labels``; later ones also get the earlier categories' probabilities.

    For the texts of the sample, these come from models fitted on the other folds,
    so a later model learns how far it can trust them on texts that are new.
    """
    features, row, code = _sample_features(texts)
    n, chain = len(labels), []
    fold = np.arange(n) % FOLDS
    earlier = np.zeros((n, 0))
    for k in range(labels.shape[1]):
        label = labels[:, k].astype(float)
        chain.append(_fit(features, row, code, label, earlier))
        if k + 1 == labels.shape[1]:
            break
        held = np.zeros(n)
        for f in range(FOLDS):
            rest = np.flatnonzero(fold != f)
            number = np.full(n, -1)
            number[rest] = np.arange(len(rest))
            inside = number[row] >= 0
            link = _fit(features, number[row[inside]], code[inside], label[rest], earlier[rest])
            place = np.searchsorted(link.features, features[code])
            there = np.isin(features, link.features)[code]
            held[fold == f] = _probability(link, n, row[there], place[there], earlier)[fold == f]
        earlier = np.column_stack([earlier, held])
    return chain


def predict_chain(texts: Texts, chain: Sequence[Link]) -> np.ndarray:
    """Probability of each category for each text, each fed by those before it."""
    n = len(texts.offsets) - 1
    owner, found = features_of(texts)
    out = np.zeros((n, 0))
    for link in chain:
        out = np.column_stack([out, _probability(link, n, *_known(owner, found, link.features), out)])
    return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: Sequence[str], doc_id: str = "doc_id",
                    text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Probability of each category for every document: ``doc_id``, one column for each category, ``rejected``.

    The columns named in ``carry`` come along in a struct ``carried``, so that no join by id is needed.

    ``labels`` has a 0/1 column for each category.  The order of ``categories`` is that of the chain; the
    last one decides, and ``rejected`` tells that its probability is 0.25 or more.  The chain is fitted on at
    most 2000 labelled documents for each combination of labels.  Whole texts are scored.  Null and empty
    texts get the probabilities of a text without any known feature.  Each row gives one row.
    """
    sample = labelled_sample(docs, labels, categories, SAMPLE_PER_CLASS, doc_id, text)
    known = np.column_stack([sample.column(c).to_numpy() for c in categories])
    chain = fit_chain(texts_of(sample.column("text")), known)
    shared = docs.sparkSession.sparkContext.broadcast([tuple(link) for link in chain])
    names = [f"p{k}" for k in range(len(categories))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = [Link(*x) for x in shared.value]
        for batch in slices(batches):
            scores = predict_chain(texts_of(batch.column("text")), links)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, scores.T)], [*kept, *names])

    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *carried)
    kept = [c for c in rows.columns if c != "text"]
    schema = ", ".join([*(f"{c} {dict(rows.dtypes)[c]}" for c in kept), *(f"{n} double" for n in names)])
    return rows.mapInArrow(run, schema) \
        .select("doc_id", *(F.col(n).alias(c) for n, c in zip(names, categories)),
                (F.col(names[-1]) >= REJECTED).alias("rejected"), *kept[1:])


def label_categories(labels: DataFrame) -> DataFrame:
    """The two categories that the ``labels`` table marks: junk (text of low quality), then toxic text."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the ``labels`` table."""
    return toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           label_categories(spark.read.parquet(f"{tables_dir}/labels.parquet")), ["junk", "toxic"])
