"""Listings over time: worked cases made up for these tests, and reference SQL over whole tables."""

import datetime as dt

import pytest

from listing_analytics.plans import lifecycle as L
from listing_analytics.plans import reference_sql as R
from listing_analytics.plans.context import Inputs
from listing_analytics.sources.tables import SCHEMAS
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job, sql", [(L.run_days_to_sale_by_model, R.DAYS_TO_SALE_BY_MODEL),
                                      (L.run_reconcile_raw_and_canonical, R.RAW_AND_CANONICAL_DIFFERENCES)])
def test_equals_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def test_first_sale_counts(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 5, day, hour)
    on, sold = "판매중", "판매완료"
    reads = [(1, on, at(1)), (1, sold, at(3, 12)), (1, on, at(4)), (1, sold, at(9)),  # offered again after its sale
             (2, sold, at(1)), (2, on, at(2)), (2, sold, at(5)),                      # sold when first seen
             (3, on, at(1)), (3, on, at(1)), (4, sold, at(2)), (4, on, at(1))]
    rows = spark.createDataFrame([(0, 0, c, None, s, t) for c, s, t in reads], SCHEMAS["feed_reads"])
    assert dict(map(tuple, L.sale_times(rows).collect())) == {1: 2.5 * L.DAY, 3: None, 4: L.DAY}


def test_median_by_hours(spark):
    values = {"even": [1, 5, 2 * L.HOUR, 9 * L.HOUR], "odd": [7, 7, 8], "same hour": [3, 1, 2, 10], "one": [4]}
    rows = spark.createDataFrame([(k, v) for k, x in values.items() for v in [*x, None]], "name string, v long")
    assert dict(map(tuple, L.median_by_hours(rows, "name", "v").collect())) == \
        {"even": (5 + 2 * L.HOUR) / 2, "odd": 7, "same hour": 2.5, "one": 4}


def test_corrected_replacement_renames_listings(spark, odd_dir, scratch):
    rules = Inputs(spark, odd_dir).table("model_rules")
    day = dt.datetime(2026, 5, 1)
    titles = ["갤럭시 노트20 Ultra", "갤럭시 노트20 Ultra", "갤럭시 s21", "갤럭시 s22 ultra", "갤럭시 없음 ultra"]
    rows = [(k, "중고나라", t, 500_000, "깨끗하게 사용한 휴대폰 팝니다", day, True, "서울") for k, t in enumerate(titles)]
    rows += [(9, "중고나라", titles[0], 500_000, "깨끗하게 사용한 휴대폰 팝니다", None, True, "서울")]
    spark.createDataFrame(rows, SCHEMAS["listing_master"]).write.parquet(f"{scratch}/listing_master.parquet")
    rules.write.parquet(f"{scratch}/model_rules.parquet")
    got = L.run_relabel_after_rule_change(spark, scratch, out_dir=f"{scratch}/out")
    assert sorted((r.product_code, r.product_title, r.old_name, r.new_name) for r in got.collect()) == [
        (0, "갤럭시 노트20 울트라", "갤럭시 z폴드", "갤럭시 노트20울트라"),
        (1, "갤럭시 노트20 울트라", "갤럭시 z폴드", "갤럭시 노트20울트라"),
        (3, "갤럭시 s22 울트라", "갤럭시 s22", "갤럭시 s22울트라"),
        (4, "갤럭시 없음 울트라", "갤럭시 z폴드", None)]
    labelled = spark.read.parquet(f"{scratch}/out/labelled/v=00000001")
    assert sorted(r.product_code for r in labelled.collect()) == [0, 1, 2, 3]
    assert L.run_relabel_after_rule_change(spark, scratch, "no such", "x").isEmpty()
