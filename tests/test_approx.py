"""Queries for large histories keep within 2 % (prices) and 5 % (counts) of the exact values for every group."""

from listing_analytics.operators.quantiles import price_bounds
from listing_analytics.plans import ingest, prices


def test_price_bounds_of_every_model(spark, sf001):
    def rows(job):
        return {r.phone_model_name: (r.n_rows, r.lower, r.upper) for r in job(spark, sf001).collect()}

    got, want = rows(prices.run_approx_model_price_bounds), rows(prices.run_model_price_bounds)
    assert set(got) == set(want)
    for model, (n, lower, upper) in want.items():
        assert got[model][0] == n
        assert abs(got[model][1] - lower) <= 0.02 * lower and abs(got[model][2] - upper) <= 0.02 * upper


def test_bounds_between_two_far_prices(spark):
    rows = [("m", 100_000)] * 50 + [("m", 200_000)] * 950
    df = spark.createDataFrame(rows, "phone_model_name string, product_price bigint").repartition(5)
    assert price_bounds(df).first().lower == 195_000


def test_distinct_listings_of_every_day(spark, sf001):
    exact = {(r.product_domain, r.day): r.n_listings for r in ingest.run_listings_per_day(spark, sf001).collect()}
    got = {(r.product_domain, r.day): r.approx_listings
           for r in ingest.run_approx_distinct_listings_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
