"""Shards of near equal bytes by histogram sort, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

PROBES = 1024
"""Candidate boundaries in each open interval and round."""
TOLERANCE = 0.01
"""How far a boundary may be off, as a share of one shard's bytes."""
ROWS_PER_PART = 100_000
KEY_BITS = 63


def _splitters(keys: DataFrame, shards: int) -> list[int]:
    """Keys at which each shard but the first begins.

    Every round counts the exact bytes in equal parts of the intervals that still
    hold a splitter, and keeps the part in which it lies, until that part holds
    few enough bytes or a single key.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    width = 1 << KEY_BITS
    # For each splitter: the interval's start, the bytes below it, and the bytes in it.
    state = {k: (0, 0, total) for k in range(1, shards)}
    done: dict[int, int] = {}
    while state:
        step = max(1, width // PROBES)
        starts = sorted({low for low, _, _ in state.values()})
        start = reduce(lambda other, low: F.when(F.col("key").between(low, low + width - 1), F.lit(low)).otherwise(other),
                       starts, F.lit(None).cast("long"))
        counted: dict[int, list[tuple[int, int]]] = {low: [] for low in starts}
        rows = keys.withColumn("start", start).where("start is not null") \
            .groupBy("start", F.expr(f"(key - start) div {step}").alias("part")).agg(F.sum("size").alias("size")).collect()
        for row in sorted(rows):
            counted[row["start"]].append((row["part"], row["size"]))
        for k, (low, below, _) in list(state.items()):
            target, part, size = total * k / shards, 0, 0
            for part, size in counted[low]:
                if below + size >= target:
                    break
                below += size
            low += part * step
            if size <= TOLERANCE * total / shards or step == 1:
                done[k] = low if target - below <= size / 2 else low + step
                del state[k]
            else:
                state[k] = (low, below, size)
        width = step
    return [done[k] for k in sorted(done)]


def sharded(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with a ``shard`` from 0 and a gapless ``slot`` in it: ``doc_id, text, shard, slot``.

    Shards hold near equal bytes, where a document counts its UTF-8 bytes plus one.
    Documents are ordered by a hash of the text and then of the id, so equal texts share
    a shard, unless a boundary has to cut a group that holds more than 1 % of a shard.  Null
    texts count as empty, and null ids and repeated rows like all others.

    Only keys and sizes are counted to find the boundaries.  The texts move once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    by_text = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 31))
    by_id = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    docs = docs.withColumn("key", F.shiftleft(by_text, 32) + by_id)
    folder = new_run_dir(spark, "sharding")
    docs.select("key", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size")) \
        .write.parquet(folder)
    keys = spark.read.schema("key long, size long").parquet(folder)
    shard = reduce(lambda n, low: n + (F.col("key") >= low).cast("int"), _splitters(keys, shards), F.lit(0))
    parts = 1 + keys.count() // (ROWS_PER_PART * shards) + int(spark.conf.get("spark.sql.shuffle.partitions")) // shards
    # The low bits come from the id alone, so parts are even, whatever the texts.
    place = [shard.alias("shard"), (F.col("key") % parts).alias("part")]
    counts = keys.select(*place).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "part").orderBy("key", "doc_id")
    return docs.select("doc_id", "text", "key", *place).join(offsets, ["shard", "part"]) \
        .select("doc_id", "text", "shard", (F.col("before") + F.row_number().over(order) - 1).alias("slot"))


def run_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes among eight shards."""
    text = F.coalesce("text", F.lit(""))
    return sharded(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
