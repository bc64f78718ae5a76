"""Jobs that write can run again on the same folder, and after a run that stopped half-way."""

import pytest

from listing_analytics.plans import ingest, prices, training


@pytest.mark.parametrize("job", [
    prices.run_clean_listings, prices.run_classify_listing_models, prices.run_trim_model_prices,
    prices.run_cleaning_rejects, ingest.run_conform_json_source, ingest.run_conform_html_source,
    ingest.run_payload_quarantine, training.run_export_training_set])
def test_second_run_returns_the_same_rows(spark, odd_dir, scratch, job):
    first = sorted(map(repr, job(spark, odd_dir, out_dir=scratch).collect()))
    assert sorted(map(repr, job(spark, odd_dir, out_dir=scratch).collect())) == first


def test_second_export_replaces_the_first(spark, odd_dir, scratch):
    rows = training.run_export_training_set(spark, odd_dir, out_dir=scratch).count()
    assert training.run_export_training_set(spark, odd_dir, out_dir=scratch).count() == rows
    assert spark.read.parquet(f"{scratch}/training_set").count() == rows


def test_sold_products_stay_sold_in_later_runs(spark, odd_dir, scratch):
    def sold(as_of):
        rows = ingest.run_update_feed_sold_state(spark, odd_dir, as_of, scratch)
        return rows.where("product_state = '판매완료'").count()
    before = sold("2026-07-01 00:00:00")
    assert sold("2026-09-01 00:00:00") == before


@pytest.mark.parametrize("job", [prices.run_clean_listings, prices.run_classify_listing_models])
def test_stopped_first_insert_does_not_block_the_next_run(spark, odd_dir, scratch, job):
    for table in ("cleaned", "labelled"):
        spark.range(1).write.parquet(f"{scratch}/{table}/batch=stopped/_temporary/0")
    assert job(spark, odd_dir, out_dir=scratch).count() > 0


def test_second_ingest_inserts_nothing(spark, odd_dir, scratch):
    for job in (ingest.run_ingest_json_source, ingest.run_ingest_html_source, ingest.run_ingest_feed_source):
        job(spark, odd_dir, out_dir=scratch)
        assert job(spark, odd_dir, out_dir=scratch).isEmpty()


def test_ids_are_recorded_after_a_stop_between_rows_and_ledger(spark, odd_dir, scratch, monkeypatch):
    append = ingest.AppendTable.append

    def stopped(table, rows, keep=()):
        if table.path.endswith("seen_codes"):
            raise InterruptedError
        return append(table, rows, keep)
    with monkeypatch.context() as patch:
        patch.setattr(ingest.AppendTable, "append", stopped)
        with pytest.raises(InterruptedError):
            ingest.run_ingest_json_source(spark, odd_dir, out_dir=scratch)
    n_rows = spark.read.parquet(f"{scratch}/json_listings_raw").count()
    assert n_rows > 0 and ingest.run_ingest_json_source(spark, odd_dir, out_dir=scratch).isEmpty()
    assert spark.read.parquet(f"{scratch}/seen_codes").distinct().count() == n_rows


def test_unfinished_batch_does_not_block_the_next_run(spark, odd_dir, scratch):
    path = f"{scratch}/json_listings_raw/batch=stopped/_temporary/0"
    spark.range(1).write.parquet(path)
    ledger = f"{scratch}/seen_codes/batch=stopped/_temporary/0"
    spark.range(1).write.parquet(ledger)
    assert ingest.run_ingest_json_source(spark, odd_dir, out_dir=scratch).count() > 0
