"""Near-duplicate documents: fast similarity sketches, banding, and exact checks of the full shingle sets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .components import components
from .words import mix, shingle_sets, slices, texts_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4
"""With 32 bands of 4 values, a pair at the least similarity shares no band once in 190,000 times."""

SKETCH_VALUES = 512
LEAST_AGREEING = 345
"""How many of the 512 sketch values agree before two full sets are compared: four standard deviations below
the 384 expected at the least similarity."""
BLOCK = 512
CELL_ROWS = 50_000


def sketch(owner: np.ndarray, shingles: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Sketch of each text's shingle set: ``size`` values (a power of two), two of which agree as often as the sets overlap.

    In each of the first ``size`` rounds, every shingle falls into one random
    place, which keeps the smallest value.  Values of earlier rounds are smaller
    than those of later ones, so a text drops out once all of its places are filled.
    The next ``size`` rounds fill one given place each, which ends every set.
    """
    places = np.full(n_texts * size, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * size):
        if not len(shingles):
            break
        value = mix(shingles ^ mix(np.array([turn + 1], np.uint64)))
        at = (value & np.uint64(size - 1)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(places, owner * size + at, (value >> np.uint64(10)) | np.uint64(turn << 54))
        open_texts = (places.reshape(n_texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        stay = open_texts[owner]
        owner, shingles = owner[stay], shingles[stay]
    return places.reshape(n_texts, size)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the number of its shingles, and a key for its whole set and for each band of its sketch."""
    for batch in slices(batches, max_bytes=1 << 20):
        n = batch.num_rows
        owner, shingles = shingle_sets(texts_of(batch.column("text")), SHINGLE_WORDS)
        sizes = np.bincount(owner, minlength=n)
        total = np.zeros(n, np.uint64)
        np.add.at(total, owner, mix(shingles))
        keys = [mix(total ^ mix(sizes.astype(np.uint64)))]
        values = sketch(owner, shingles, n, SKETCH_VALUES).reshape(n, BANDS, -1)
        for band in range(BANDS):
            key = np.full(n, band + 1, np.uint64)
            for row in range(ROWS_PER_BAND):
                key = mix(key ^ values[:, band, row])
            keys.append(key)
        table = np.stack(keys, axis=1)
        sketches = np.ascontiguousarray(mix(values.reshape(n, -1)).astype(np.uint8))
        lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (BANDS + 1), table.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), lists,
             pa.array([row.tobytes() for row in sketches], pa.binary())],
            ["doc_id", "n_shingles", "keys", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose full shingle sets are similar enough."""
    for batch in slices(slices(batches, "text_a"), "text_b"):
        n, sides = batch.num_rows, []
        for name in ("text_a", "text_b"):
            owner, shingles = shingle_sets(texts_of(batch.column(name)), SHINGLE_WORDS)
            sides.append((np.searchsorted(owner, np.arange(n + 1)), shingles))
        (at_a, a), (at_b, b) = sides
        same = np.array([len(np.intersect1d(a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]], assume_unique=True))
                         for i in range(n)], np.int64)
        union = np.diff(at_a) + np.diff(at_b) - same
        yield batch.select(["a", "b"]).filter(pa.array((union > 0) & (100 * same >= SIMILARITY_PERCENT * union)))


def _agreeing(table: pa.Table) -> pa.Table:
    """Pairs of different components with much the same sketch, from each cell of two blocks of one bucket.

    A pair that shares several buckets comes from the first of them only.
    """
    table = table.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
    cell = [table.column(name).to_numpy() for name in ("key", "low", "high")]
    starts = np.flatnonzero(np.append(True, np.any([np.diff(c) != 0 for c in cell], axis=0))) if len(table) else []
    ids, component, block = (table.column(name).to_numpy() for name in ("doc_id", "component", "block"))
    sizes = table.column("n_shingles").to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)
    keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, stop in zip(starts, np.append(starts[1:], len(table))):
        rows = np.arange(first, stop)
        if component[rows].min() == component[rows].max():
            continue
        one, other = rows[block[rows] == cell[1][first]], rows[block[rows] == cell[2][first]]
        for at in range(0, len(one), 64):
            some = one[at:at + 64]
            agree = (sketches[some][:, None, :] == sketches[other][None, :, :]).sum(axis=2) >= LEAST_AGREEING
            agree &= component[some][:, None] != component[other][None, :]
            agree &= 100 * np.minimum(sizes[some][:, None], sizes[other][None, :]) >= \
                SIMILARITY_PERCENT * np.maximum(sizes[some][:, None], sizes[other][None, :])
            i, j = np.nonzero(agree)
            i, j = some[i], other[j]
            shared = (keys[i] == keys[j]).argmax(axis=1)
            here = keys[i, shared] == cell[0][first]
            left.append(ids[i[here]])
            right.append(ids[j[here]])
    left, right = np.concatenate(left), np.concatenate(right)
    return pa.table({"a": np.maximum(left, right), "b": np.minimum(left, right)})


def _written(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by similar texts: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if at least 75 of 100 of their joint distinct
    five-word shingles (A-Z lower-cased) are common to both.  ``component_id`` is
    the smallest id that links reach, and ``kept`` marks the document that has it.
    Texts without words, null ones too, have no shingles, are linked with nothing
    and stay.  Rows with a null id stay, each with a null component.  Repeated
    rows share their component.

    Each document is first compared with one other, the smallest id of the buckets
    that it shares most often, which joins a group of copies at the cost of one comparison
    each.  In buckets that still hold several components, all sketches are then
    compared block by block, and pairs that agree are checked on their full sets,
    so no link between components is lost.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = _written(docs.mapInArrow(_band_keys, "doc_id long, n_shingles long, keys array<long>, sketch binary"), folder)
    members = keyed.where("n_shingles > 0 and doc_id is not null").select("doc_id", F.explode("keys").alias("key"))
    leaders = members.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").select("key", "leader")
    members = _written(members.join(leaders, "key"), folder)
    texts = _written(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), folder)

    shared = members.where("doc_id > leader").groupBy(F.col("doc_id").alias("a"), F.col("leader").alias("b")).count()
    nearest = shared.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    links = _similar(nearest, texts, folder)
    groups = _written(components(links), folder)
    missed = _written(_apart_but_alike(members, keyed, groups).join(nearest, ["a", "b"], "left_anti"), folder)
    groups = components(links.unionByName(_similar(missed, texts, folder)))
    return keyed.select("doc_id", "n_shingles") \
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _apart_but_alike(members: DataFrame, keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs from one bucket that are in different components although their sketches agree.

    A bucket is cut into blocks by id, and each pair of blocks is a cell of its
    own, so a bucket of any size spreads over many tasks of bounded size.
    """
    labelled = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")).distinct()
    mixed = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")) \
        .where("least < most").select("key", "blocks")
    dealt = labelled.join(mixed, "key") \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")) \
        .join(keyed.select("doc_id", "n_shingles", "sketch", "keys").dropDuplicates(["doc_id"]), "doc_id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("key", "doc_id", "component", "n_shingles", "sketch", "keys", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    rows = mixed.join(labelled, "key").agg(F.sum("blocks")).first()[0] or 0
    cells = F.pmod(F.xxhash64("key", "low", "high"), F.lit(1 + rows // CELL_ROWS))
    return dealt.groupBy(cells.alias("cells")).applyInArrow(_agreeing, "a long, b long").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return _written(sides.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"), folder)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
