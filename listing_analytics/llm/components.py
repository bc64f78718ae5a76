"""Connected components of a link table by alternating star contractions, in Spark joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    ``large`` moves only neighbours above the node, otherwise only those below it.
    The smallest neighbour comes from an aggregate and is joined back, so a node
    with very many links is never gathered in one place.
    """
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        ways = ways.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = ways.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    moved = ways.join(least, "node")
    if large:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another one; the component is its smallest node.

    Links with a null end, and links of a node to itself, add nothing.  Each
    round is checkpointed, so lost executors cost no more than one round.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _stars(_stars(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = now
