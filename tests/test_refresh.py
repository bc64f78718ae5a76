"""Daily runs that build on each other equal the single jobs run one after the other over whole tables."""

import pytest
from pyspark.sql import functions as F

from listing_analytics import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from listing_analytics.operators import conform as C
from listing_analytics.operators.classify import classify_models
from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.operators.quantiles import price_bounds, trim_outliers
from listing_analytics.plans import refresh
from listing_analytics.plans.context import Inputs
from listing_analytics.plans.ingest import new_feed_rows, new_html_rows, new_json_rows
from listing_analytics.sources import payloads as P
from tests.compare import normalise

DAYS = ["2026-06-28", "2026-06-29", "2026-06-30"]


def whole_table_runs(inputs):
    """Every job over whole tables, day after day."""
    names = ("json_listings_raw", "html_listings_raw", "feed_products", "listing_master", "seen_codes")
    json_raw, html_raw, feed, master, ledger = (inputs.table(n) for n in names)
    for day in DAYS:
        as_of = f"{day} 23:59:59.999999"
        pages = inputs.table("fetched_pages").where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))

        def seen(domain):
            return ledger.where(F.col("product_domain") == domain)
        new = new_json_rows(pages, seen(DOMAIN_JSON)).checkpoint()
        html = new_html_rows(pages, seen(DOMAIN_HTML)).checkpoint()
        ledger = ledger.unionByName(new.select(F.lit(DOMAIN_JSON).alias("product_domain"), F.col("ledger_code").alias("product_code"))) \
            .unionByName(html.select(F.lit(DOMAIN_HTML).alias("product_domain"), F.col("ledger_code").alias("product_code")))
        json_raw, html_raw = json_raw.unionByName(new.drop("ledger_code")), html_raw.unionByName(html.drop("ledger_code"))
        feed = C.update_feed_sold_state(feed.unionByName(new_feed_rows(pages, feed, as_of)), P.json_sold_feed_ids(pages, as_of),
                                        as_of).checkpoint()
        master = C.upsert_listings(master, C.conform_json_source(json_raw), C.conform_html_source(html_raw, as_of),
                                   C.recent_feed_listings(feed, as_of)).checkpoint()
        master = C.conform_feed_source(master, feed, as_of) \
            .unionByName(master.where(F.col("product_domain") != DOMAIN_FEED)).checkpoint()
    labelled = classify_models(clean_listings(master, inputs.rules), inputs.rules)
    return master, trim_outliers(labelled, price_bounds(labelled))


class Stopped(Exception):
    pass


def test_days_build_on_each_other(spark, odd_dir, scratch, monkeypatch):
    master, trimmed = whole_table_runs(Inputs(spark, odd_dir))
    want = normalise(master.collect())

    # The run is stopped before each marker in turn, once, and then started again.
    stops = set()
    mark = refresh.write_marker

    def stopped_once(spark, path):
        step = path.split("/")[-3]
        if step not in stops:
            stops.add(step)
            raise Stopped
        mark(spark, path)
    monkeypatch.setattr(refresh, "write_marker", stopped_once)
    while len(stops) < 6:
        with pytest.raises(Stopped):
            refresh.run_catch_up_daily_runs(spark, odd_dir, DAYS[0], DAYS[0], out_dir=scratch)
    for last in DAYS[0], DAYS[2], DAYS[2]:
        got = refresh.run_catch_up_daily_runs(spark, odd_dir, DAYS[0], last, out_dir=scratch)
    assert normalise(got.drop("added_on").collect()) == want
    assert {str(r[0]) for r in got.select("added_on").distinct().collect()} <= {"None", *DAYS}
    assert normalise(refresh.run_daily_listing_refresh(spark, odd_dir, f"{DAYS[2]} 23:59:59.999999", out_dir=scratch).collect()) \
        == normalise(trimmed.collect())
    with pytest.raises(ValueError):
        refresh.run_catch_up_daily_runs(spark, odd_dir, "2026-06-01", "2026-06-01", out_dir=scratch)


def test_payloads_are_parsed_once_for_all_days(spark, odd_dir, monkeypatch):
    parsed, parse = [], refresh.P._parsed
    monkeypatch.setattr(refresh.P, "_parsed", lambda pages: parsed.append(pages) or parse(pages))
    counts = []
    for last in DAYS[:2]:
        parsed.clear()
        refresh.run_catch_up_daily_runs(spark, odd_dir, DAYS[0], last)
        counts.append(len(parsed))
    assert counts[0] == counts[1] > 0
