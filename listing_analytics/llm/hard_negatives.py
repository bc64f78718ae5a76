"""Hard negatives for anchors, by integer scores, with angles to reference directions to leave out what cannot count."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

SCALE = 256
REFERENCES = 16
SAMPLE = 2048
"""Rows from which the reference directions are picked, about.  They decide how much is left out, never what is found."""
GROUP = 128
"""Rows with similar angles that are judged together."""
BLOCK_ROWS = 1 << 17
LEAST_ROWS = 1024
"""Rows of one task, at most and, if there are more than a few, at least."""
ANCHORS_AT_ONCE = 2048


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), kind)


def spread_directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Unit vectors from the given ones, each as far as can be from those before it."""
    length = np.linalg.norm(vectors, axis=1)
    units = vectors[length > 0] / length[length > 0, None]
    if not len(units):
        return np.zeros((1, vectors.shape[1]))
    chosen = [0]
    nearest = units @ units[0]
    for _ in range(min(n, len(units)) - 1):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _with_angles(directions: np.ndarray) -> Callable:
    """Store with each row its angles to the reference directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.float64)
            if not len(vectors):
                continue
            length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)
            angles = np.arccos(np.clip(vectors @ directions.T / length[:, None], -1, 1))
            column = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(directions))
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.list_(pa.float64()))],
                                             [*batch.schema.names, "angles"])
    return run


def score_bounds(angles: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray, least: float,
                 most: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that each vector can have with any row of a group.

    ``low`` and ``high`` enclose the group's angles to each reference, ``least`` and ``most`` its norms.  Two directions
    are at least as far apart as their angles to a third differ, and at most as far as these add up to.  The
    bounds are widened by more than rounding can take away.
    """
    apart = np.maximum(0, np.maximum(angles - high, low - angles).max(axis=1))
    around = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1)
    near, far = np.cos(apart), np.cos(np.clip(around, 0, np.pi))
    slack = 1 + 1e-6 * length * most
    return (length * np.minimum(far * least, far * most) - slack, length * np.maximum(near * least, near * most) + slack)


def first_of_each(owner: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each owner: highest scores, ties by smaller row."""
    order = np.lexsort((row, -score, owner))
    begins = np.searchsorted(owner[order], owner[order])
    return order[np.arange(len(order)) - begins < k]


def _groups(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows that are close to the same reference and at a similar angle to it, with their angles."""
    angles = _matrix(rows.column("angles"), np.float64)
    nearest = angles.argmin(axis=1)
    order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
    edges = np.flatnonzero(np.diff(nearest[order])) + 1
    for part in np.split(order, edges):
        for at in range(0, len(part), GROUP):
            some = np.sort(part[at:at + GROUP])
            yield some, angles[some].min(axis=0), angles[some].max(axis=0)


def _exact(vectors: np.ndarray, others: np.ndarray) -> bool:
    """Whether inner products, and all sums on the way, are whole numbers that doubles can hold."""
    return float(np.abs(vectors).max(initial=0)) * float(np.abs(others).max(initial=0)) * max(1, vectors.shape[1]) < 2.0 ** 53


def _first_in_windows(asked: pa.Table, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, groups: list, k: int,
                      same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, window, row and score of the first ``k`` rows that each anchor has in each of its windows."""
    wanted, angles = _matrix(asked.column("vector"), np.int64), _matrix(asked.column("angles"), np.float64)
    own, label = asked.column("id").to_numpy(), asked.column("label").to_numpy()
    windows = asked.column("windows").combine_chunks()
    n_windows = windows.value_lengths().to_numpy()
    begins = np.cumsum(n_windows) - n_windows
    low, high = (windows.flatten().field(f).to_numpy() for f in ("low", "high"))
    # What a row must beat to be among the first k: a score, and for equal scores an id (rows are in the order of ids).
    bar, worst = low.copy(), np.full(len(low), len(ids))
    if _exact(codes, wanted):
        codes, wanted = codes.astype(np.float64), wanted.astype(np.float64)
    length = np.linalg.norm(wanted.astype(np.float64), axis=1)
    none = np.zeros(0, np.int64)
    found = none, none, none
    for some, least_angles, most_angles, least, most in groups:
        floor, ceiling = score_bounds(angles, length, least_angles, most_angles, least, most)
        overlap = (np.repeat(ceiling, n_windows) >= bar) & (np.repeat(floor, n_windows) <= high)
        reach = np.flatnonzero(np.logical_or.reduceat(overlap, begins))
        if not len(reach):
            continue
        scores = (wanted[reach] @ codes[some].T).astype(np.int64)
        fits = ((labels[some] == label[reach, None]) == same_label) & (ids[some] != own[reach, None])
        n = n_windows[reach]
        anchor = np.repeat(np.arange(len(reach)), n)
        window = np.repeat(begins[reach] - np.cumsum(n) + n, n) + np.arange(len(anchor))
        score, bars = scores[anchor], bar[window, None]
        i, j = np.nonzero(fits[anchor] & (score <= high[window, None])
                          & ((score > bars) | (score == bars) & (some < worst[window, None])))
        if not len(i):
            continue
        again = np.isin(found[0], window[i])
        joined = [np.concatenate([old[again], new]) for old, new in zip(found, (window[i], score[i, j], some[j]))]
        first = first_of_each(*joined, k)
        request, value, row = (x[first] for x in joined)
        found = tuple(np.concatenate([old[~again], new]) for old, new in zip(found, (request, value, row)))
        last = np.flatnonzero(np.append(request[1:] != request[:-1], True))
        full = last[last - np.searchsorted(request, request[last]) == k - 1]
        bar[request[full]], worst[request[full]] = value[full], row[full]
    request, value, row = found
    owner = np.repeat(np.arange(len(own)), n_windows)[request]
    return own[owner], request - begins[owner], ids[row], value


def _search(k: int, same_label: bool) -> Callable:
    """One block of rows against one of anchors, which are taken a few at a time."""
    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64),) * 4]
        if len(rows) and len(asked):
            rows = rows.sort_by("id")
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            codes = _matrix(rows.column("vector"), np.int64)
            lengths = np.linalg.norm(codes.astype(np.float64), axis=1)
            groups = [(some, *angles, lengths[some].min(), lengths[some].max()) for some, *angles in _groups(rows)]
            parts += [_first_in_windows(asked.slice(at, ANCHORS_AT_ONCE), ids, labels, codes, groups, k, same_label)
                      for at in range(0, len(asked), ANCHORS_AT_ONCE)]
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), map(np.concatenate, zip(*parts)))))
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    A component x counts as the whole number floor(``scale`` * x), and scores are inner products of these.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each, the result has the first ``negatives`` rows of
    other labels whose score is from ``least`` to ``most`` percent of the positive's: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.  Ties go to the smaller id.

    Rows with a null id or label, a null vector, or null or non-finite components take no part, nor do vectors of another length than
    most, or with components so large that scores could leave 64 bits.  Of rows with equal ids, the smallest counts.

    Every row is stored with its angles to a few reference directions.  They limit the score that a group of rows can have with an
    anchor.  Only groups whose limits overlap with what is still wanted are scored.  Rows and anchors are split into blocks of bounded size, whatever
    their labels or copies, and each pair of blocks is one task.  Vectors without clusters leave few groups out, and work then grows
    with the product of rows and anchors.
    """
    spark = vectors.sparkSession
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")) \
        .where("id is not null and label is not null and vector is not null") \
        .withColumn("limit", F.sqrt(F.lit(2.0 ** 61) / F.greatest(F.size("vector"), F.lit(1)))) \
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < F.col("limit"))))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None or not lengths["length"]:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == lengths["length"]).groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")) \
        .select("id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"), "row.asks")
    share = F.pmod(F.xxhash64("id"), F.lit(lengths["count"])) < SAMPLE
    sample = rows.where(share).orderBy("id").select("vector").toArrow()
    directions = spread_directions(_matrix(sample.column(0), np.float64)) if len(sample) else np.eye(1, lengths["length"])
    folder = new_run_dir(spark, "hard_negatives")
    schema = "id long, label long, vector array<long>, asks boolean, angles array<double>"
    rows.mapInArrow(_with_angles(directions), schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    n_rows, n_anchors = stored.count(), stored.where("asks").count()
    row_blocks = max(1 + n_rows // BLOCK_ROWS,
                     min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n_rows // LEAST_ROWS))
    anchor_blocks = 1 + n_anchors // BLOCK_ROWS
    block = ["row_block", "anchor_block"]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = stored.drop("asks").withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")) \
        .withColumn("anchor_block", every(anchor_blocks))

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The first ``k`` rows over all blocks for each of an anchor's windows."""
        asked = asked.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int")) \
            .withColumn("row_block", every(row_blocks))
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return dealt.groupBy(*block).cogroup(asked.groupBy(*block)) \
            .applyInArrow(_search(k, same_label), "anchor_id long, window long, id long, score long") \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = stored.where("asks").drop("asks")
    limit = F.lit(1 << 62)
    whole = F.array(F.struct((-limit).alias("low"), limit.alias("high")))
    found = search(anchors.withColumn("windows", whole), positives, True)
    score = F.col("score").cast("decimal(20,0)")
    windows = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.ceil(score * least / 100).cast("long").alias("low"), F.floor(score * most / 100).cast("long").alias("high"),
        F.col("id").alias("positive_id"), "score"))).alias("windows"))
    asked = anchors.join(windows, "id").checkpoint()
    near = search(asked, negatives, False)
    pairs = asked.select(F.col("id").alias("anchor_id"), F.posexplode("windows").alias("window", "positive"))
    return near.join(pairs.withColumn("window", F.col("window").cast("long")), ["anchor_id", "window"]) \
        .select("anchor_id", F.col("positive.positive_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
