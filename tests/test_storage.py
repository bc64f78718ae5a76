"""Stored tables: division by day, and the erasure of a seller.  All listings here are made up."""

import datetime as dt
import json
from collections import Counter

import pytest

from listing_analytics.functions.json_text import without_items
from listing_analytics.plans import ingest, storage
from listing_analytics.plans import reference_sql as R
from listing_analytics.plans.context import Inputs
from listing_analytics.sources.tables import SCHEMAS, SnapshotTable
from listing_analytics.streaming import jobs as streaming
from tests.compare import assert_same, duck

FEED = "중고나라"


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def product(code, seller, day=dt.datetime(2026, 5, 1), state="판매중"):
    return code, "아이폰 12", 500_000, "깨끗하게 사용한 휴대폰 팝니다", day, seller, True, state, "서울"


def page(payload_id, kind, body, code=None, day=dt.datetime(2026, 5, 3), source=FEED):
    return payload_id, source, kind, code, None, day, body


@pytest.mark.parametrize("job, sql", [(storage.run_partition_raw_by_day, R.RAW_ROWS_PER_DAY),
                                      (ingest.run_plan_next_fetch, R.PLANNED_FETCHES),
                                      (streaming.run_stream_sold_transitions, R.FIRST_REPORTED_SALES)])
def test_equals_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def test_days_hold_all_rows_and_are_read_alone(spark, odd_dir, scratch):
    for _ in range(2):
        storage.run_partition_raw_by_day(spark, odd_dir, out_dir=scratch)
    for name in storage.RAW_TABLES:
        folder = SnapshotTable(spark, f"{scratch}/{name}").current_path()
        rows, given = storage.read_days(spark, folder, name), Inputs(spark, odd_dir).table(name)
        assert Counter(map(tuple, rows.drop("day").collect())) == Counter(map(tuple, given.collect()))
        some = storage.read_days(spark, folder, name, since="2026-06-20")
        plan = some._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan and "PushedFilters: []" in plan
        assert some.count() == rows.where("day >= '2026-06-20'").count()


def test_items_are_cut_out_of_json_text():
    text = ' {"a": [1, {"items": 0}], "data": {"n": 1.50, "items": [ {"seq": 1}, "\\u0041]", 3e2 ,[ ]]}, "z": null} '
    assert without_items(text, ["data", "items"], {0, 2}) == text.replace('[ {"seq": 1}, "\\u0041]", 3e2 ,[ ]]', '["\\u0041]", [ ]]')
    assert json.loads(without_items(text, ["data", "items"], {0, 1, 2, 3}))["data"]["items"] == []


def test_seller_is_erased_everywhere(spark, odd_dir, scratch):
    items = [{"seq": 1, "storeSeq": 7}, {"seq": 4, "storeSeq": 8, "price": 1.50}, {"seq": 3, "storeSeq": 7}, {"seq": 2, "storeSeq": 8}, None]
    body, other = json.dumps({"data": {"items": items}}), json.dumps({"data": {"items": items[1:2]}})
    day = dt.datetime(2026, 5, 2)
    write(spark, f"{scratch}/in",
          feed_products=[product(1, 7), product(1, 8), product(2, 7), product(4, 8), product(4, 8), product(5, None)],
          feed_reads=[(9, 0, code, 1, "판매중", day) for code in (1, 3, 4, 4)],
          listing_master=[(code, domain, "아이폰 12", 500_000, "깨끗하게 사용한 휴대폰 팝니다", day, True, "서울")
                          for code, domain in [(1, FEED), (1, "번개장터"), (3, FEED), (4, FEED)]],
          fetched_pages=[page(1, "feed", body), page(2, "sold_feed", other), page(3, "feed", body[:-3]), page(4, "feed", None),
                         page(5, "description", "<html>", 3), page(6, "description", "<html>", 4),
                         page(7, "detail", "cut off", 1, source="번개장터"), page(8, "feed", "{}")])
    Inputs(spark, odd_dir).table("model_rules").write.parquet(f"{scratch}/in/model_rules.parquet")

    def run():
        return {name: counts for name, *counts in storage.run_erase_seller(spark, f"{scratch}/in", 7, f"{scratch}/out").collect()}

    assert run() == {"feed_products": [3, 0, 3], "feed_reads": [2, 0, 2], "listing_master": [2, 0, 2], "fetched_pages": [3, 1, 5]}
    left = Inputs(spark, SnapshotTable(spark, f"{scratch}/out/tables").current_path())
    bodies = {r.payload_id: r.body for r in left.table("fetched_pages").collect()}
    assert bodies == {1: '{"data": {"items": [{"seq": 4, "storeSeq": 8, "price": 1.5}, null]}}', 2: other, 6: "<html>", 7: "cut off", 8: "{}"}
    assert {(r.product_domain, r.product_code) for r in left.table("labelled").collect()} == {("번개장터", 1), (FEED, 4)}
    assert run() == {"feed_products": [0, 0, 3], "feed_reads": [0, 0, 2], "listing_master": [0, 0, 2], "fetched_pages": [0, 0, 5]}


def test_sales_are_dated_whichever_side_comes_first(spark, scratch):
    def sold(payload_id, day, *codes):
        items = [{"seq": c, "sortDate": "2026-05-01 00:00:00"} for c in codes]
        return page(payload_id, "sold_feed", json.dumps({"data": {"items": items}}), day=day)

    def run():
        return dict(map(tuple, streaming.run_stream_sold_transitions(spark, f"{scratch}/in", out_dir=f"{scratch}/out").collect()))

    first = dt.datetime(2026, 5, 1)
    later, latest = first + dt.timedelta(days=5), first + dt.timedelta(days=14)
    write(spark, f"{scratch}/in", feed_products=[product(1, 1), product(3, 1, None), product(4, 1, state="판매완료"), product(5, 1)],
          fetched_pages=[sold(1, later, 1, 2, 3, 4), sold(2, latest, 5)])
    assert run() == {1: later}
    # A product that comes after its page, an earlier page that comes late, and repeats.
    write(spark, f"{scratch}/in", feed_products=[product(2, 1), product(1, 1)], fetched_pages=[sold(3, first, 1), sold(4, later, 2)])
    assert run() == {1: first, 2: later}
    assert run() == {1: first, 2: later}
