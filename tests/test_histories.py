"""Runs that extend what earlier runs left give the same as one run over everything."""

import datetime as dt

from pyspark.sql import functions as F

from listing_analytics.plans import histories as H
from listing_analytics.plans.prices import run_model_price_bounds
from tests.compare import normalise


def test_price_bounds_in_one_run_and_in_three(spark, odd_dir, scratch, monkeypatch):
    whole = H.run_update_price_bounds_daily(spark, odd_dir, out_dir=f"{scratch}/whole")
    latest = whole.groupBy("phone_model_name").agg(F.max_by(F.struct("n_rows", "lower", "upper"), "day").alias("r"))
    assert normalise(latest.select("phone_model_name", "r.*").collect()) == normalise(run_model_price_bounds(spark, odd_dir).collect())
    parts = f"{scratch}/parts"
    H.run_update_price_bounds_daily(spark, odd_dir, "2026-04-20", parts)
    with monkeypatch.context() as stopped:
        stopped.setattr(H.Runs, "finish", lambda *_: None)
        H.run_update_price_bounds_daily(spark, odd_dir, "2026-05-20", parts)
    H.run_update_price_bounds_daily(spark, odd_dir, "2026-05-20", parts)
    for _ in range(2):
        got = H.run_update_price_bounds_daily(spark, odd_dir, out_dir=parts)
        assert normalise(got.collect()) == normalise(whole.collect())


def test_running_bounds_of_two_prices():
    import pyarrow as pa
    table = pa.table({"phone_model_name": ["a", "a"], "day": pa.array([1, 2], pa.int32()), "price": [10, 20], "n": [1, 1]})
    assert H._running_bounds(0.05, 0.95)(table).to_pylist() == [
        {"phone_model_name": "a", "day": 1, "n_new": 1, "n_rows": 1, "lower": 10.0, "upper": 10.0},
        {"phone_model_name": "a", "day": 2, "n_new": 1, "n_rows": 2, "lower": 10.5, "upper": 19.5}]


def test_vocabulary_ids_last(spark):
    first, second = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 8)
    none = spark.createDataFrame([], "token string, id int, added_at timestamp_ntz, count long")
    one = H.extended(none, spark.createDataFrame([("a", 2, 9), ("b", 3, 5)], "token string, id int, count long"), first, 6)
    two = H.extended(one, spark.createDataFrame([("c", 2, 8), ("a", 3, 7), ("d", 4, 6), ("e", 5, 1)],
                                                "token string, id int, count long"), second, 6)
    assert sorted(map(tuple, two.collect())) == [("a", 2, first, 7), ("b", 3, first, 0), ("c", 4, second, 8), ("d", 5, second, 6)]


def test_vocabulary_week_by_week(spark, odd_dir, scratch):
    last = "2026-06-30 00:00:00"
    whole = H.run_extend_vocabulary_weekly(spark, odd_dir, last, 1, f"{scratch}/whole")
    H.run_extend_vocabulary_weekly(spark, odd_dir, "2026-06-23 00:00:00", 0, f"{scratch}/parts")
    got = H.run_extend_vocabulary_weekly(spark, odd_dir, last, 0, f"{scratch}/parts")
    assert normalise(got.collect()) == normalise(whole.collect()) and got.count() > 0


def test_listings_are_cleaned_once_for_all_weeks(spark, odd_dir, scratch, monkeypatch):
    calls = []
    clean = H.flagged_listings
    monkeypatch.setattr(H, "flagged_listings", lambda inputs: calls.append(1) or clean(inputs))
    H.run_extend_vocabulary_weekly(spark, odd_dir, "2026-06-30 00:00:00", 2, scratch)
    assert len(calls) == 1
