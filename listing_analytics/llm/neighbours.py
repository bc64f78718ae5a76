"""Nearest neighbours by largest inner product, found in windows of shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CURVES = 12
"""Curves at most; fewer are used if they find enough."""
DIMENSIONS = 6
BITS = 4
"""Each curve fills a cube of 6 projected dimensions with 16 steps each."""
RANGES = (10, 20, 40, 80, 160, 320)
"""Numbers of equal ranges into which curves may be cut.  A query looks through its own and the one on either side."""
RECALL = 0.95
"""Share of the nearest vectors that the curves must find in the sample.  In the whole table neighbours lie closer, so more are found."""
TESTED = 256
"""Vectors of the sample for which that is measured, about."""
SAMPLE = 10_000
"""Distinct vectors on which the steps and the ranges are fitted, about."""
CELL_ROWS = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each integer point (one row each), by Skilling's transformation."""
    cells = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        for axis in cells:
            high = (axis & bit) > 0
            swap = np.where(high, 0, (cells[0] ^ axis) & (bit - 1))
            cells[0] ^= np.where(high, bit - 1, swap)
            axis ^= swap
        bit >>= 1
    for k in range(1, len(cells)):
        cells[k] ^= cells[k - 1]
    flip = np.zeros(cells.shape[1], np.int64)
    for k in range(bits - 1, 0, -1):
        flip ^= np.where(cells[-1] & (1 << k), (1 << k) - 1, 0)
    cells ^= flip
    key = np.zeros(cells.shape[1], np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in cells:
            key = key << 1 | axis >> k & 1
    return key


class Curves(NamedTuple):
    """Largest norm, and for each curve its projection, the steps of each dimension, and the keys at which ranges begin."""

    norm: float
    projections: np.ndarray
    steps: np.ndarray
    starts: np.ndarray

    def ranges(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The range of each vector on each curve.

        One more dimension evens out the norms, which turns the largest inner product into the least distance.
        """
        length = np.linalg.norm(vectors, axis=1)
        size = np.maximum(length, 1e-300) if query else np.full(len(vectors), self.norm)
        level = np.sqrt(np.maximum(0, 1 - (length / size) ** 2))
        even = np.column_stack([vectors / size[:, None], level])
        out = np.empty((len(vectors), len(self.projections)), np.int64)
        for k, projection in enumerate(self.projections):
            placed = even @ projection
            cells = np.column_stack([np.searchsorted(s, placed[:, d]) for d, s in enumerate(self.steps[k])])
            out[:, k] = np.searchsorted(self.starts[k], hilbert_keys(cells, BITS), "right")
        return out


def fit_curves(vectors: np.ndarray, norm: float, ranges: int, seed: int = 1) -> Curves:
    """Random projections whose steps hold equal numbers of the sample, shifted by a random part of a step."""
    rng = np.random.default_rng(seed)
    n_dimensions, n_steps = vectors.shape[1] + 1, 1 << BITS
    use = min(DIMENSIONS, n_dimensions)
    projections = np.stack([np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))[0][:, :use] for _ in range(CURVES)])
    level = np.sqrt(np.maximum(0, 1 - (np.linalg.norm(vectors, axis=1) / norm) ** 2))
    even = np.column_stack([vectors / norm, level])
    steps, starts = [], []
    for projection in projections:
        placed = even @ projection
        shares = np.clip((np.arange(1, n_steps) - rng.random((use, 1)) / 2) / n_steps, 0, 1)
        steps.append([np.quantile(placed[:, d], shares[d]) for d in range(use)])
        cells = np.column_stack([np.searchsorted(s, placed[:, d]) for d, s in enumerate(steps[-1])])
        starts.append(np.quantile(hilbert_keys(cells, BITS), np.arange(1, ranges) / ranges))
    return Curves(norm, projections, np.array(steps), np.array(starts))


def choose_curves(vectors: np.ndarray, norm: float, k: int) -> Curves:
    """The curves and ranges that find enough of the k nearest vectors with the fewest inner products.

    This is measured within the given sample.  Clustered vectors get many narrow ranges, others few wide ones.  Where no
    choice finds enough, or ranges would hold fewer than k others, one range holds all.
    """
    asked = np.arange(0, len(vectors), 1 + len(vectors) // TESTED)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best, least = fit_curves(vectors, norm, 1), np.inf
    best = best._replace(projections=best.projections[:1], steps=best.steps[:1], starts=best.starts[:1])
    for ranges in RANGES:
        if len(vectors) < ranges * (k + 1):
            break
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        curves = fit_curves(vectors, norm, ranges)
        apart = curves.ranges(vectors, False)[nearest] - curves.ranges(vectors[asked], True)[:, None]
        enough = np.flatnonzero(np.logical_or.accumulate(np.abs(apart) <= 1, axis=2).mean((0, 1)) >= RECALL)
        if len(enough) and (enough[0] + 1) / ranges < least:
            n, least = enough[0] + 1, (enough[0] + 1) / ranges
            best = curves._replace(projections=curves.projections[:n], steps=curves.steps[:n], starts=curves.starts[:n])
    return best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _ranged(shared, k: int | None = None):
    """Each vector once for each curve; queries (without ``k``) also for the ranges beside their own.

    On the first curve, vectors with more than k ids stand in every third range instead, so that each query meets them.
    A query that missed one could lose all its results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = Curves(*shared.value)
        last = curves.starts.shape[1]

        def placed(batch: pa.RecordBatch, curve: int, at: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), curve)), pa.array(at), *batch.columns],
                                              ["curve", "range", *batch.schema.names])

        for batch in batches:
            if not batch.num_rows:
                continue
            ranges = curves.ranges(_matrix(batch.column("vector")), k is None)
            everywhere = np.zeros(len(ranges), bool) if k is None else \
                pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False) > k
            common = batch.filter(pa.array(everywhere))
            for at in sorted({*range(1, last + 1, 3), last}) if common.num_rows else ():
                yield placed(common, 0, np.full(common.num_rows, at))
            for curve in range(ranges.shape[1]):
                for side in (-1, 0, 1) if k is None else (0,):
                    at = ranges[:, curve] + side
                    yield placed(batch, curve, at).filter(pa.array((at >= 0) & (at <= last) & ~(everywhere & (curve == 0))))
    return run


def _nearest(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        """The k best candidates of one cell for each of its queries.

        A row is a vector with its smallest ids.  One vector more than k is looked at, as the query's own may have no other id.
        """
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(rows) and len(queries):
            lists, vectors = rows.column("ids").combine_chunks(), _matrix(rows.column("vector"))
            ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            begins = np.cumsum(sizes) - sizes
            asked, points = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
            for at in range(0, len(asked), 256):
                some = slice(at, at + 256)
                scores = points[some] @ vectors.T
                # Ties at the end are kept whole.
                bar = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(sizes) > k else np.full(len(scores), -np.inf)
                i, j = np.nonzero(scores >= bar[:, None] - (1e-9 * np.abs(bar[:, None]) if len(sizes) > k else 0))
                # Summed row by row, so that a vector gets the same score in every cell.
                score = (points[some][i] * vectors[j]).sum(axis=1)
                n = sizes[j]
                each = np.repeat(begins[j] - np.cumsum(n) + n, n) + np.arange(n.sum())
                query, found, score = np.repeat(asked[some][i], n), ids[each], np.repeat(score, n)
                other = query != found
                for column, values in zip(out, (query, found, score)):
                    column.append(values[other])
        query, found, score = map(np.concatenate, out)
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return pa.table({"query_id": query, "vec_id": found, "score": score}).filter(pa.array(place < k))
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id, rank`` (from 1), ``vec_id, score``.

    Nearness is the inner product in double precision; ties go to the smaller id.  A row is never its own
    neighbour.  Vectors that are null or zero, have null or non-finite components, a null id, or another length than
    most take no part.  Repeated rows count once.

    Every distinct vector stands on up to 12 curves, with as many of its ids as a result can hold.  :func:`choose_curves` fits them to
    the data.  Work grows with the product of rows and queries; how fast depends on how well the vectors cluster.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")) \
        .where("id is not null and vector is not null") \
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))) \
        .where(F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"]).withColumn("code", F.xxhash64("vector"))
    sizes = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_distinct("code").alias("distinct"), F.count_if("asks").alias("asking"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    most = sizes.orderBy(F.desc("n"), "length").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most["length"])
    sample = rows.where(F.pmod(F.xxhash64("code"), F.lit(most["distinct"])) < SAMPLE).select("code", "vector") \
        .dropDuplicates(["code"]).select("vector").toArrow()
    curves = choose_curves(_matrix(sample.column(0)), most["square"] ** 0.5, k)
    ranges = curves.starts.shape[1] + 1
    shared = spark.sparkContext.broadcast(tuple(curves))
    # Cells hold a bounded number of rows and of queries: both are split by id, and meet in every combination.
    row_parts, query_parts = (1 + n // (ranges * CELL_ROWS) for n in (most["distinct"], 3 * most["asking"]))
    # The limit cuts copies before they are shuffled, so a vector may have any number of them.
    copies = Window.partitionBy("code", "vector").orderBy("id")
    distinct = rows.select("code", "vector", "id").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1) \
        .groupBy("code", "vector").agg(F.collect_list("id").alias("ids"))
    schema = "curve long, range long, {} vector array<double>"
    cell = ["curve", "range", "row_part", "query_part"]
    placed = distinct.select("ids", "vector").mapInArrow(_ranged(shared, k), schema.format("ids array<long>,")) \
        .withColumn("row_part", F.pmod(F.xxhash64("ids"), F.lit(row_parts))) \
        .withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))
    asked = rows.where("asks").select("id", "vector").mapInArrow(_ranged(shared), schema.format("id long,")) \
        .withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(query_parts))) \
        .withColumn("row_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_parts - 1).cast("long"))))
    found = placed.groupBy(*cell).cogroup(asked.groupBy(*cell)) \
        .applyInArrow(_nearest(k), "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
