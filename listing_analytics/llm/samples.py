"""Bounded samples of labelled documents on which classifiers are fitted."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTS = 64


def labelled_sample(docs: DataFrame, labels: DataFrame, classes: Sequence[str], per_class: int,
                    doc_id: str = "doc_id", text: str = "text") -> pa.Table:
    """Texts and labels of at most ``per_class`` documents for each combination of the label columns.

    The ids whose hashes are smallest are taken, so the choice does not depend on the order of
    rows.  Rows with a null label take no part.  The chosen ids are broadcast; their number has this bound.
    """
    chosen = labels.select(F.col(doc_id).alias("labelled_id"), *classes).dropna().dropDuplicates(["labelled_id"]) \
        .withColumn("part", F.pmod(F.xxhash64("labelled_id"), F.lit(PARTS)))
    # First in each part of a class, then in the class, so that no task sorts all labels of a frequent class.
    for group in [*classes, "part"], classes:
        order = Window.partitionBy(*group).orderBy(F.xxhash64("labelled_id"), "labelled_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).drop("place")
    chosen = chosen.drop("part")
    texts = docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text"))
    table = texts.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", *classes).toArrow()
    return table.sort_by("labelled_id")
