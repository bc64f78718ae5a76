"""Incremental jobs: reruns add nothing, streams equal the batch jobs, restarts neither lose nor repeat."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from listing_analytics.plans import ingest, prices, refresh
from listing_analytics.plans.context import Inputs
from listing_analytics.operators.classify import classify_models
from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.sources.tables import read_table
from listing_analytics.streaming import jobs as S


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def copy_table(spark, src_dir, dst_dir, name, where=None, mode="errorifexists"):
    df = read_table(spark, src_dir, name)
    if where is not None:
        df = df.where(where)
    df.write.mode(mode).parquet(f"{dst_dir}/{name}.parquet")


def test_ingest_json_rerun_appends_nothing(spark, sf001, scratch):
    first = ingest.run_ingest_json_source(spark, sf001, out_dir=scratch)
    n = first.count()
    assert n > 0
    ledger = spark.read.parquet(f"{scratch}/seen_codes")
    assert ledger.count() == n
    assert ingest.run_ingest_json_source(spark, sf001, out_dir=scratch).count() == 0


def test_ingest_html_only_sold_rows(spark, sf001, scratch):
    out = ingest.run_ingest_html_source(spark, sf001, out_dir=scratch)
    assert out.count() > 0 and out.where(~F.col("product_state")).count() == 0
    assert ingest.run_ingest_html_source(spark, sf001, out_dir=scratch).count() == 0


def test_upsert_twice_adds_nothing(spark, sf001, scratch):
    once = ingest.run_upsert_canonical_listings(spark, sf001, out_dir=scratch)
    twice = ingest.run_upsert_canonical_listings(spark, sf001, out_dir=scratch)
    assert rows(once) == rows(twice)
    assert once.count() > read_table(spark, sf001, "listing_master").count()


def test_stream_clean_restart_equals_batch(spark, sf001, scratch):
    tables = f"{scratch}/tables"
    copy_table(spark, sf001, tables, "model_rules")
    copy_table(spark, sf001, tables, "listing_master", F.col("product_code") % 2 == 0)
    out = f"{scratch}/out"
    S.run_stream_clean_listings(spark, tables, out_dir=out)
    copy_table(spark, sf001, tables, "listing_master", F.col("product_code") % 2 == 1, mode="append")
    second = S.run_stream_clean_listings(spark, tables, out_dir=out)
    inputs = Inputs(spark, sf001)
    expected = clean_listings(inputs.table("listing_master"), inputs.rules)
    assert rows(second) == rows(expected)
    assert rows(S.run_stream_clean_listings(spark, tables, out_dir=out)) == rows(expected)


def test_process_pending_equals_batch(spark, odd_dir, scratch):
    got = S.run_process_pending_listings(spark, odd_dir, out_dir=scratch)
    inputs = Inputs(spark, odd_dir)
    assert rows(got) == rows(classify_models(clean_listings(inputs.table("listing_master"), inputs.rules),
                                             inputs.rules))
    assert rows(S.run_process_pending_listings(spark, odd_dir, out_dir=scratch)) == rows(got)


def test_feed_state_upsert_over_two_batches(spark, sf001, scratch):
    tables = f"{scratch}/tables"
    copy_table(spark, sf001, tables, "feed_products", F.col("product_date") < "2026-05-15")
    out = f"{scratch}/out"
    S.run_stream_feed_state_upsert(spark, tables, out_dir=out)
    copy_table(spark, sf001, tables, "feed_products",
               (F.col("product_date") >= "2026-05-15") | F.col("product_date").isNull(), mode="append")
    got = S.run_stream_feed_state_upsert(spark, tables, out_dir=out)
    feed = read_table(spark, sf001, "feed_products")
    want = feed.groupBy("product_code").agg(
        F.coalesce(F.max(F.col("product_state") == "판매완료"), F.lit(False)).alias("sold"),
        F.max("product_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))
    assert rows(got) == rows(want.select("product_code", "sold", "last_date", "n_rows"))


def test_unseen_stream_equals_new_codes(spark, sf001, scratch):
    got = S.run_ingest_unseen_stream(spark, sf001, out_dir=scratch)
    want = ingest.run_new_listing_codes(spark, sf001)
    assert rows(got) == rows(want)
    assert rows(S.run_ingest_unseen_stream(spark, sf001, out_dir=scratch)) == rows(want)


def test_dedup_stream_one_row_per_key(spark, odd_dir, scratch):
    got = S.run_dedup_listings_stream(spark, odd_dir, out_dir=scratch)
    keys = Counter((r.product_domain, r.product_code) for r in got.collect())
    lm = read_table(spark, odd_dir, "listing_master")
    assert set(keys) == {(r.product_domain, r.product_code) for r in lm.collect()}
    assert max(keys.values()) == 1


def test_stream_json_details_equals_batch(spark, odd_dir, scratch):
    got = S.run_stream_json_listing_details(spark, odd_dir, out_dir=scratch)
    want = ingest.run_json_listing_details(spark, odd_dir)
    assert rows(got) == rows(want)


def test_daily_refresh_restart(spark, sf001, scratch):
    first = refresh.run_daily_listing_refresh(spark, sf001, out_dir=scratch)
    again = refresh.run_daily_listing_refresh(spark, sf001, out_dir=scratch)
    assert rows(first) == rows(again) and first.count() > 0
    assert first.columns == prices.run_trim_model_prices(spark, sf001).columns
