"""Physical plan shape: narrow cleaning, no Python in the hot path, bounded broadcasts, partition independence."""

import io
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from listing_analytics.functions.rules import load_rules
from listing_analytics.operators.classify import classify_models
from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.operators.quantiles import price_bounds, trim_outliers
from listing_analytics.plans import prices, training
from listing_analytics.plans.context import Inputs
from listing_analytics.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_is_one_narrow_stage_with_pushed_filters(spark, sf001):
    inputs = Inputs(spark, sf001)
    plan = plan_of(clean_listings(inputs.table("listing_master"), inputs.rules))
    assert "Exchange" not in plan
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for term in ("EqualTo(product_state,true)", "GreaterThan(product_price,50000)", "LessThan(product_price,3500000)"):
        assert term in pushed
    assert not any(node in plan for node in PYTHON_NODES)


def test_price_and_training_plans_run_no_python(spark, sf001):
    for df in (prices.run_model_price_bounds(spark, sf001), prices.run_model_price_summary(spark, sf001),
               training.run_encode_pad_sequences(spark, sf001)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_bounds_shuffle_on_model_and_price_and_join_by_broadcast(spark, sf001):
    inputs = Inputs(spark, sf001)
    labelled = classify_models(clean_listings(inputs.table("listing_master"), inputs.rules), inputs.rules)
    bounds_plan = plan_of(price_bounds(labelled))
    assert "hashpartitioning(phone_model_name" in bounds_plan
    assert "product_price" in bounds_plan.split("hashpartitioning(phone_model_name", 1)[1].split(")", 1)[0]
    assert "percentile" not in bounds_plan.lower()
    trim_plan = plan_of(trim_outliers(labelled, price_bounds(labelled)))
    assert "BroadcastHashJoin" in trim_plan


def test_trimming_ignores_partitioning(spark, sf001):
    rules = load_rules(read_table(spark, sf001, "model_rules"))
    listings = read_table(spark, sf001, "listing_master")

    def trimmed(df):
        labelled = classify_models(clean_listings(df, rules), rules)
        return Counter(tuple(r) for r in trim_outliers(labelled, price_bounds(labelled)).collect())

    base = trimmed(listings)
    assert base
    assert trimmed(listings.repartition(13, F.rand(5))) == base
    assert trimmed(listings.coalesce(1)) == base


def test_training_steps_read_listings_once(spark, odd_dir):
    # Listings are read while the pairs are written; the result is built on these alone.
    result = training.run_encode_pad_sequences(spark, odd_dir)
    assert not [f for f in result.inputFiles() if "listing_master" in f]
