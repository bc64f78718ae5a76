"""Documents drawn by how much their word sequences resemble a target text, with n-gram hashes from prefix CRCs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .words import byte_set, lower, slices, texts_of, words_of

BUCKETS = 10_000
SEED = 7
SMALLEST = 20
"""Words that a document must have to be drawn."""
SHARE = 25
"""Percentage of these documents that is drawn."""

BETWEEN = np.arange(256) < 128
BETWEEN &= ~byte_set("0123456789abcdefghijklmnopqrstuvwxyz")
"""Bytes between words, once A-Z are in lower case: all of ASCII but digits and letters."""


@cache
def _shifts() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that move a CRC past further zero bytes, which is a linear map over GF(2).

    Each table holds the result for every value of each of the four bytes.  The first array has the tables for
    0 to 63 zero bytes, the list those for 64, 128, 256 and so on.
    """
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    small = np.empty((64, 4, 256), np.uint32)
    small[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, 64):
        small[n] = one[small[n - 1] & 255] ^ (small[n - 1] >> 8)
    large = [one[small[63] & 255] ^ (small[63] >> 8)]
    while len(large) < 40:
        large.append(_moved(large[-1], large[-1]))
    return small, large


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0, crcs & 255] ^ table[1, crcs >> 8 & 255] ^ table[2, crcs >> 16 & 255] ^ table[3, crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC contributes to the CRC of a text that goes on for so many bytes more."""
    small, large = _shifts()
    few = lengths & 63
    out = small[few, 0, crcs & 255] ^ small[few, 1, crcs >> 8 & 255] ^ small[few, 2, crcs >> 16 & 255] ^ small[few, 3, crcs >> 24]
    rest = lengths >> 6
    for table in large:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _moved(out[odd], table)
        rest = rest >> 1
    return out


def ngram_crcs(column: pa.Array, longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC of every run of 1 to ``longest`` words, the number of its text, and the words of each text.

    The words of all texts stand in one line with a space before each, which is read once.  The running CRC is kept at
    the end of each word.  That of a run follows from the two at its ends: the first, moved past the run, cancels
    all that comes before.
    """
    texts = lower(texts_of(column))
    words = words_of(texts, BETWEEN)
    sizes = words.end - words.start
    n_words = np.bincount(words.text, minlength=len(column))
    if not len(sizes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), n_words
    ends = np.cumsum(sizes + 1)
    line = np.full(ends[-1], 32, np.uint8)
    letters = np.flatnonzero(~BETWEEN[texts.data])
    line[np.arange(len(letters)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = texts.data[letters]
    view, begin, crc, running = memoryview(line), 0, 0, []
    for end in ends.tolist():
        crc = crc32(view[begin:end], crc)
        running.append(crc)
        begin = end
    after = np.array(running, np.uint32)
    # One byte more, the space before the next word.
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    register = np.append(np.uint32(0), after[:-1]) ^ np.uint32(0xFFFFFFFF)
    before = one[(register ^ 32) & 255] ^ one[0] ^ register >> 8 ^ np.uint32(0xFFFFFFFF)
    crcs, text = [], []
    for n in range(longest):
        first = np.flatnonzero(words.text[n:] == words.text[:len(sizes) - n])
        last = first + n
        crcs.append(after[last] ^ shifted(before[first], ends[last] - ends[first] + sizes[first]))
        text.append(words.text[first])
    return np.concatenate(crcs), np.concatenate(text), n_words


def _counted(longest: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            crcs, _, _ = ngram_crcs(batch.column("text"), longest)
            counts += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words fall in each bucket.  Every task sends one row for each bucket at most."""
    rows = texts.select(F.col(text).alias("text")).mapInArrow(_counted(longest, buckets), "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much likelier it is in the target, rounded down."""
    s, t, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            crcs, text, n_words = ngram_crcs(batch.column("text"), longest)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, text, gains[crcs % np.uint32(len(gains))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def resampled(docs: DataFrame, target: DataFrame, share: int = SHARE, smallest: int = SMALLEST, longest: int = 2,
              buckets: int = BUCKETS, seed: int = SEED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its likeness to the target texts, and its place in the draw.

    Returns ``doc_id, n_words, n_features, weight, score, rank``.  Features are all runs of 1 to ``longest`` words, with
    repeats.  ``weight`` is the mean gain of their buckets, 0 without words.  ``score`` adds
    Gumbel noise that follows from the id, so that the highest scores are a draw by weight without replacement.  Of
    the documents with at least ``smallest`` words, ``share`` percent are drawn; ``rank`` counts them from 1 and is
    null for all others.  Ties go to the smaller id, null ids last; a null id has the noise of an empty one.  Repeated rows
    count one by one.  Null texts have no words.

    All rows are counted.  Only the counts of the buckets, and how many documents have each score, reach the driver: both are whole
    numbers in a range that does not grow with the data.  The noise spreads any group of copies over thousands
    of scores, so no task ranks more than a small share of the rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(docs, "text", longest, buckets), bucket_counts(target, text, longest, buckets))
    weighed = docs.mapInArrow(_weighed(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    folder = new_run_dir(spark, "importance_sampling")
    weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).write.parquet(folder)
    scored = spark.read.schema("doc_id long, n_words long, n_features long, weight long, score long").parquet(folder)

    open_to_draw = F.col("n_words") >= smallest
    counts = sorted(scored.where(open_to_draw).groupBy("score").count().collect(), reverse=True)
    drawn, above, places = share * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if above >= drawn:
            break
        places.append((score, above))
        above += n
    last = places[-1][0] if places else None
    in_reach = open_to_draw & (F.col("score") >= last) if places else F.lit(False)
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    places = spark.createDataFrame(places, "score long, above long")
    ranked = scored.where(in_reach).withColumn("place", F.row_number().over(order)).join(F.broadcast(places), "score") \
        .withColumn("rank", F.col("above") + F.col("place")) \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank") \
        .unionByName(scored.where(~in_reach).select(*columns, F.lit(None).cast("long").alias("rank")))


def run_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark; the others have no rank."""
    return resampled(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     spark.read.parquet(f"{tables_dir}/benchmark.parquet")) \
        .select("doc_id", "n_features", "weight", "score", "rank")
