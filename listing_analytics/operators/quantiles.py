"""Per-model price bounds and outlier trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = "phone_model_name"
VALUE = "product_price"


def value_counts(rows: DataFrame, keys: Sequence[str], value: str = VALUE) -> DataFrame:
    """One ``(keys, value, n)`` row per distinct value of each group (null values included).

    This is the only step that reads the rows.  It aggregates partially before
    the shuffle and the shuffle is keyed on ``(keys, value)``, so a group
    holding a third of all rows is spread over many tasks instead of being
    merged in one.
    """
    return rows.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group from a :func:`value_counts` table.

    Per group, the distinct values are sorted and their running counts give
    each value's rank range.  Quantile ``p`` sits at rank ``(n - 1) * p``
    (0-based, null values left out): the value at the floor rank when the rank
    is whole or both neighbours are equal, otherwise the weighted mean of the
    values at the floor and ceiling ranks.  This is the definition of Spark's
    ``percentile`` and of pandas' ``quantile(interpolation='linear')``.

    The sort holds a group's distinct values, not its rows, so its size is
    bounded by the value domain (for cleaned prices, the price band).  The
    final aggregate reuses the window's partitioning: no further shuffle.

    Returns ``keys``, ``n_rows`` (all rows, nulls included), ``min_value``,
    ``max_value`` and ``q0``, ``q1`` ... in the order of ``probs``.
    """
    keys = list(keys)
    valid = F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(*keys, "_v", "_n", (F.sum(valid).over(running) - valid).alias("_start"),
                           F.sum(valid).over(whole).alias("_valid"))
    start, end = F.col("_start"), F.col("_start") + F.col("_n")
    aggs = [F.sum("_n").alias("n_rows"), F.first("_valid").alias("_valid"),
            F.min("_v").alias("min_value"), F.max("_v").alias("max_value")]
    for i, p in enumerate(probs):
        pos = (F.col("_valid") - F.lit(1)).cast("double") * F.lit(float(p))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = F.col("_v").isNotNull() & (start <= rank) & (rank < end)
            aggs.append(F.max(F.when(covers, F.col("_v").cast("double"))).alias(f"_{side}{i}"))
    per_group = ranked.groupBy(*keys).agg(*aggs)
    out = [*keys, "n_rows", "min_value", "max_value"]
    for i, p in enumerate(probs):
        pos = (F.col("_valid") - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        mixed = (hi_rank - pos) * lo + (pos - lo_rank) * hi
        out.append(F.when(F.col("_valid") == F.lit(0), F.lit(None).cast("double"))
                   .when((lo_rank == hi_rank) | (lo == hi), lo).otherwise(mixed).alias(f"q{i}"))
    return per_group.select(*out)


def exact_quantiles(rows: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = VALUE) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``keys``; see :func:`quantiles_from_counts`."""
    return quantiles_from_counts(value_counts(rows, keys, value), keys, probs)


def price_bounds(rows: DataFrame, group: str = GROUP, value: str = VALUE,
                 lower_q: float = 0.05, upper_q: float = 0.95, decimals: int = 4) -> DataFrame:
    """Exact interpolated quantiles per group, rounded to ``decimals``.

    The result has one row per group; groups are model labels from the rule
    table, so it is small enough to be broadcast back to the rows.
    """
    return bounds_from_counts(value_counts(rows, [group], value), [group], lower_q, upper_q, decimals)


def bounds_from_counts(counts: DataFrame, keys: Sequence[str],
                       lower_q: float = 0.05, upper_q: float = 0.95, decimals: int = 4) -> DataFrame:
    """:func:`price_bounds` per ``keys`` from a :func:`value_counts` table."""
    q = quantiles_from_counts(counts, keys, [lower_q, upper_q])
    return q.select(*keys, "n_rows",
                    F.round(F.col("q0"), decimals).alias("lower"),
                    F.round(F.col("q1"), decimals).alias("upper"))


def with_bounds(rows: DataFrame, bounds: DataFrame, group: str) -> DataFrame:
    """Attach each row's group bounds; a null group has bounds like any other."""
    bounds = bounds.select(F.col(group).alias("_group"), "lower", "upper")
    return rows.join(bounds, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def split_by_bounds(rows: DataFrame, bounds: DataFrame, group: str = GROUP, value: str = VALUE) -> DataFrame:
    """Attach each row's group bounds and a ``side``: null inside (inclusive), 'low' or 'high' outside.

    ``bounds`` has one row per group (model labels come from the rule table),
    so Spark normally broadcasts it.
    """
    v = F.col(value).cast("double")
    side = F.when(v < F.col("lower"), F.lit("low")).when(v > F.col("upper"), F.lit("high"))
    return with_bounds(rows, bounds, group).withColumn("side", side)


def trim_outliers(rows: DataFrame, bounds: DataFrame, group: str = GROUP, value: str = VALUE) -> DataFrame:
    """Rows priced within their group's bounds, both inclusive; columns unchanged."""
    v = F.col(value).cast("double")
    kept = with_bounds(rows, bounds, group) \
        .where((v >= F.col("lower")) & (v <= F.col("upper")))
    return kept.select(*rows.columns)


def median_summary(rows: DataFrame, keys: list[str], value: str = VALUE) -> DataFrame:
    """n_rows, min, interpolated median and max of ``value`` per ``keys``."""
    q = exact_quantiles(rows, keys, [0.5], value)
    return q.select(*keys, "n_rows", F.col("min_value").alias("min_price"), F.col("q0").alias("median_price"),
                    F.col("max_value").alias("max_price"))
