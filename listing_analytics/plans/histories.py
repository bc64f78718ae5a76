"""Results that later runs extend instead of working them out anew: price bounds by day, and a vocabulary with lasting ids.

Every run writes a folder of its own and marks it when it is whole.  The newest marked folder is what the next run
builds on, so a run that was stopped leaves nothing behind that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.classify import classify_models
from ..operators.cleaning import clean_listings
from ..sources.tables import list_subdirs, path_exists, write_marker
from .context import Inputs, out_or_new
from .training import Corpus, TrainingParams, flagged_listings, split_pairs

MODEL = "phone_model_name"
BEFORE = -(1 << 31)
"""Stands for the day of counts that earlier runs left."""


class Runs:
    """Folders of finished runs in the order of their names, which are times or days."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def finished(self) -> list[tuple[str, str]]:
        """Name and folder of each finished run, oldest first."""
        folders = [(name, f"{self.path}/{name}/{attempt}") for name in list_subdirs(self.spark, self.path)
                   for attempt in list_subdirs(self.spark, f"{self.path}/{name}")]
        return [(name, folder) for name, folder in folders if path_exists(self.spark, f"{folder}/_DONE")]

    def new(self, name: str) -> str:
        return f"{self.path}/{name}/{uuid.uuid4().hex}"

    def finish(self, folder: str) -> None:
        write_marker(self.spark, f"{folder}/_DONE")


# ---------------------------------------------------------------- price bounds by day

def _running_bounds(lower: float, upper: float):
    """For one model: bounds of all its prices up to each day, from its counts of prices by day.

    The table has one row for each day and price, so its size is bounded by the price band, not by the listings.
    """
    def run(table: pa.Table) -> pa.Table:
        values, place = np.unique(table.column("price").to_numpy(), return_inverse=True)
        day, n = table.column("day").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(day, kind="stable")
        counts, rows = np.zeros(len(values), np.int64), []
        for part in np.split(order, np.flatnonzero(np.diff(day[order])) + 1):
            np.add.at(counts, place[part], n[part])
            if day[part[0]] == BEFORE:
                continue
            ends = np.cumsum(counts)
            bounds = []
            for q in (lower, upper):
                rank = (ends[-1] - 1) * q
                low, high = np.floor(rank), np.ceil(rank)
                a, b = (float(values[np.searchsorted(ends, r, "right")]) for r in (low, high))
                bounds.append(a if a == b else (high - rank) * a + (rank - low) * b)
            rows.append((int(day[part[0]]), int(n[part].sum()), int(ends[-1]), *bounds))
        columns = list(zip(*rows)) or [()] * 5
        name = pa.array([table.column(MODEL)[0].as_py()] * len(rows), pa.string())
        return pa.table([name, *(pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]))],
                        [MODEL, "day", "n_new", "n_rows", "lower", "upper"])
    return run


def run_update_price_bounds_daily(spark: SparkSession, tables_dir: str, last_day: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Price bounds of each phone model after each day on which it has new listings.

    A run reads only listings dated after the last day that an earlier run on the same ``out_dir`` added, up to
    ``last_day`` (``yyyy-MM-dd``, by default the latest date), and adds them to the counts of prices which that run left.
    Listings that turn up later with an earlier date are not added.
    """
    runs = Runs(spark, f"{out_or_new(spark, out_dir, 'update_price_bounds_daily')}/price_bounds")
    inputs = Inputs(spark, tables_dir)
    finished = runs.finished()
    rows = inputs.table("listing_master").where("product_date is not null")
    if finished:
        rows = rows.where(F.col("product_date") >= F.date_add(F.lit(finished[-1][0]).cast("date"), 1).cast("timestamp_ntz"))
    if last_day:
        rows = rows.where(F.col("product_date") < F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz"))
    folder = runs.new("draft")
    classify_models(clean_listings(rows, inputs.rules), inputs.rules) \
        .groupBy(MODEL, F.unix_date(F.to_date("product_date")).alias("day"), F.col("product_price").alias("price")) \
        .agg(F.count("*").alias("n")).write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    latest = new.agg(F.date_from_unix_date(F.max("day"))).first()[0]
    if latest:
        folder = runs.new(str(latest))
        before = spark.read.parquet(f"{finished[-1][1]}/counts").withColumn("day", F.lit(BEFORE)) if finished else new.limit(0)
        counts = before.unionByName(new)
        counts.groupBy(MODEL, "price").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
        counts.groupBy(MODEL).applyInArrow(_running_bounds(0.05, 0.95),
                                           f"{MODEL} string, day int, n_new long, n_rows long, lower double, upper double") \
            .select(MODEL, F.date_from_unix_date("day").alias("day"), "n_new", "n_rows", F.round("lower", 4).alias("lower"),
                    F.round("upper", 4).alias("upper")).write.parquet(f"{folder}/bounds")
        runs.finish(folder)
    folders = [f"{folder}/bounds" for _, folder in runs.finished()]
    schema = f"{MODEL} string, day date, n_new long, n_rows long, lower double, upper double"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- vocabulary

def extended(saved: DataFrame, current: DataFrame, time: dt.datetime, cap: int) -> DataFrame:
    """Saved tokens with their ids, and new ones of the current vocabulary with the next ids below ``cap``, in its order.

    Both have fewer than ``cap`` rows.  ``count`` is a token's count in the current vocabulary, 0 if it is not there.
    """
    last = saved.agg(F.max("id")).first()[0] or 1
    new = current.join(saved.select("token"), "token", "left_anti") \
        .withColumn("id", (F.row_number().over(Window.orderBy("id")) + last).cast("int")).where(F.col("id") < cap) \
        .select("token", "id", F.lit(str(time)).cast("timestamp_ntz").alias("added_at"), "count")
    return saved.drop("count").join(current.select("token", "count"), "token", "left") \
        .select("token", "id", "added_at", F.coalesce("count", F.lit(0)).alias("count")).unionByName(new)


def run_extend_vocabulary_weekly(spark: SparkSession, tables_dir: str, as_of: str | None = None, n_weeks: int = 4,
                                 out_dir: str | None = None) -> DataFrame:
    """The training vocabulary after a run every seven days up to ``as_of``, by default the latest listing date.

    An id never changes, so a price model that was saved with an earlier vocabulary can read new listings.  Runs that
    an earlier call on the same ``out_dir`` finished are not repeated.  Listings are cleaned once for all runs of a call.
    """
    runs = Runs(spark, f"{out_or_new(spark, out_dir, 'extend_vocabulary_weekly')}/vocabulary")
    schema = "token string, id int, added_at timestamp_ntz, count long"
    inputs, params, flagged = Inputs(spark, tables_dir), TrainingParams(), None
    last = dt.datetime.fromisoformat(as_of) if as_of else inputs.table("listing_master").agg(F.max("product_date")).first()[0]
    for weeks in range(n_weeks, -1, -1) if last else ():
        time = last - dt.timedelta(days=7 * weeks)
        name, finished = time.strftime("%Y-%m-%dT%H-%M-%S.%f"), runs.finished()
        if finished and finished[-1][0] >= name:
            continue
        folder = runs.new(name)
        saved = spark.read.schema(schema).parquet(f"{finished[-1][1]}/tokens") if finished else spark.createDataFrame([], schema)
        if flagged is None:
            flagged_listings(inputs).write.parquet(f"{folder}/cleaned")
            flagged = spark.read.parquet(f"{folder}/cleaned")
        pairs = split_pairs(flagged.where(F.col("product_date") <= F.lit(str(time)).cast("timestamp_ntz")), params)
        current = Corpus(inputs, params, stage=f"{folder}/build", pairs=pairs).vocabulary()
        extended(saved, current, time, params.vocab_cap).write.parquet(f"{folder}/tokens")
        runs.finish(folder)
    finished = runs.finished()
    return spark.read.schema(schema).parquet(f"{finished[-1][1]}/tokens") if finished else spark.createDataFrame([], schema)
