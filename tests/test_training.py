"""The training set against a plain-Python rebuild of every step, and the price model against the mean."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from listing_analytics.functions.rules import STOP_TAG, load_rules
from listing_analytics.operators import model as M
from listing_analytics.operators.classify import classify_models
from listing_analytics.operators.cleaning import CleaningParams, clean_listings
from listing_analytics.plans import training
from listing_analytics.plans.context import Inputs
from listing_analytics.sources.tables import SCHEMAS, SnapshotTable, list_subdirs, read_table

TOKEN = re.compile("[ᄀ-ᇿㄱ-ㆎ가-힣]+|[a-z]+|[0-9]+")


def script_tag(tok):
    if tok.isdigit():
        return "Number"
    if re.fullmatch("[a-z]+", tok):
        return "Alpha"
    return "Noun"


def test_training_set_matches_python(spark, sf001, scratch):
    pairs = training.run_train_test_split(spark, sf001).collect()
    full = training.run_training_pairs(spark, sf001).collect()
    lex = read_table(spark, sf001, "morph_lexicon").collect()
    stop_tags = set(load_rules(read_table(spark, sf001, "model_rules")).patterns(STOP_TAG))
    lemma, tag = {}, {}
    for r in lex:
        lemma[r.surface] = min(lemma.get(r.surface, r.lemma), r.lemma)
        tag[r.surface] = min(tag.get(r.surface, r.tag), r.tag)

    def toks(text):
        return [lemma.get(t, t) for t in TOKEN.findall((text or "").lower())]

    tag_counts = Counter()
    for r in full:
        for field in (r.product_title, r.product_info):
            for t in TOKEN.findall((field or "").lower()):
                tag_counts[t] += 1
    train_counts = Counter()
    for r in pairs:
        if r.split == "train":
            train_counts.update(toks(r.text))
    stop = {t for t in tag_counts if tag.get(t, script_tag(t)) in stop_tags}
    stop |= {t for t, c in train_counts.items() if c <= 30}
    kept_counts = Counter()
    for r in pairs:
        if r.split == "train":
            kept_counts.update(t for t in toks(r.text) if t not in stop)
    ranked = sorted(kept_counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10655]
    vocab = {t: i + 2 for i, (t, _) in enumerate(ranked)}

    def encode(text):
        ids = [vocab.get(t, 1) for t in toks(text) if t not in stop][:150]
        return tuple([0] * (150 - len(ids)) + ids)

    want = Counter((r.product_domain, r.product_code, r.split, encode(r.text), r.product_price) for r in pairs)
    got_df = training.run_build_training_set(spark, sf001, out_dir=scratch)
    got = Counter((r.product_domain, r.product_code, r.split, tuple(r.ids), r.product_price)
                  for r in got_df.collect())
    assert got == want
    assert {r.token: r.id for r in spark.read.parquet(
        f"{scratch}/training_set_build/v=00000001/vocabulary").collect()} == vocab
    for side in ("token_counts", "stopwords", "labels", "labels_csv"):
        assert spark.read.format("csv" if side.endswith("csv") else "parquet").option("header", "true") \
            .load(f"{scratch}/training_set_build/v=00000001/{side}").count() > 0


def test_price_model_beats_mean(spark, sf001):
    metrics = {r.metric: r.value for r in training.run_fit_price_model(spark, sf001).collect()}
    assert set(metrics) == {"rmse", "mae", "baseline_rmse", "n_test"}
    assert metrics["n_test"] > 0
    assert metrics["rmse"] < metrics["baseline_rmse"]


def test_listings_on_sale_are_priced_with_the_saved_model(spark, sf001, odd_dir, scratch):
    first = training.run_price_listings_on_sale(spark, sf001, out_dir=scratch).collect()
    models = list_subdirs(spark, scratch)
    again = training.run_price_listings_on_sale(spark, sf001, out_dir=scratch).collect()
    assert len(models) == 1 and list_subdirs(spark, scratch) == models
    assert Counter(first) == Counter(again)
    mean = training.run_predict_listing_prices(spark, sf001, out_dir=scratch).where("split = 'train'") \
        .selectExpr("avg(product_price)").first()[0]
    assert sum(abs(r.predicted_price - r.product_price) for r in first) < sum(abs(mean - r.product_price) for r in first)

    on_sale = read_table(spark, odd_dir, "listing_master").where("not product_state")
    cleaned = clean_listings(on_sale, load_rules(read_table(spark, odd_dir, "model_rules")), CleaningParams(require_sold=False))
    labelled = classify_models(cleaned, load_rules(read_table(spark, odd_dir, "model_rules")))
    odd = training.run_price_listings_on_sale(spark, odd_dir, out_dir=f"{scratch}/odd").collect()
    assert len(odd) == labelled.count() and all(r.predicted_price == r.predicted_price for r in odd)


def test_saved_model_prices_the_current_listings(spark, sf001, odd_dir, scratch):
    def keys(df):
        return Counter((r.product_domain, r.product_code, r.split, r.product_price) for r in df.collect())

    saved = training.save_price_model(spark, sf001, scratch)
    trained = training.run_predict_listing_prices(spark, sf001, out_dir=scratch)
    assert keys(trained) == keys(training.run_train_test_split(spark, sf001))
    # Other tables with the same model stand for a table that has changed since the model was saved.
    assert keys(training.run_predict_listing_prices(spark, odd_dir, out_dir=scratch)) == \
        keys(training.run_train_test_split(spark, odd_dir)) != keys(trained)
    before = M.predict(PipelineModel.load(f"{saved}/price_model"), SnapshotTable(spark, f"{saved}/training_set").read())
    assert Counter((r.product_code, r.prediction) for r in before.collect()) == \
        Counter((r.product_code, r.predicted_price) for r in trained.collect())


def test_backtest_ignores_what_comes_later(spark, sf001, scratch):
    inputs = Inputs(spark, sf001)
    for name in ("model_rules", "morph_lexicon"):
        inputs.table(name).write.parquet(f"{scratch}/{name}.parquet")
    inputs.table("listing_master").where("product_date < '2026-06-15'").write.parquet(f"{scratch}/listing_master.parquet")
    early = training.run_backtest_price_model(spark, scratch, n_weeks=1).first()
    assert str(early.week_start) == "2026-06-08" and early.n_train > 1000 and early.n_test > 100
    assert early.rmse < early.baseline_rmse
    inputs.table("listing_master").where("product_date >= '2026-06-15' and product_date < '2026-06-22'") \
        .write.mode("append").parquet(f"{scratch}/listing_master.parquet")
    again = {r.week_start: r for r in training.run_backtest_price_model(spark, scratch, n_weeks=2).collect()}[early.week_start]
    assert again[:3] == early[:3] and again.rmse == pytest.approx(early.rmse, rel=1e-3)


def test_backtest_reads_texts_once_for_all_weeks(spark, sf001, monkeypatch):
    split_texts, tokens = [], training.K.raw_tokens
    monkeypatch.setattr(training.K, "raw_tokens", lambda text: split_texts.append(text) or tokens(text))
    counts = []
    for n_weeks in 1, 3:
        split_texts.clear()
        assert training.run_backtest_price_model(spark, sf001, n_weeks=n_weeks).count() == n_weeks
        counts.append(len(split_texts))
    assert counts[0] == counts[1]


def test_backtest_of_a_few_rows(spark, odd_dir, scratch):
    inputs = Inputs(spark, odd_dir)
    for name in ("model_rules", "morph_lexicon"):
        inputs.table(name).write.parquet(f"{scratch}/{name}.parquet")
    # Made-up listings: two weeks, with too few words to learn from.
    rows = [(k, "번개장터", "아이폰 12", 500_000 + k, "깨끗하게 사용한 휴대폰 팝니다", dt.datetime(2026, 5, 4 + k), True, "서울")
            for k in (0, 1, 2, 8)]
    rows += [(1, "번개장터", "아이폰 12", 500_001, "깨끗하게 사용한 휴대폰 팝니다", dt.datetime(2026, 5, 12), True, "서울")]
    spark.createDataFrame(rows, SCHEMAS["listing_master"]).write.parquet(f"{scratch}/listing_master.parquet")
    got = {str(r[0]): tuple(r[1:]) for r in training.run_backtest_price_model(spark, scratch).collect()}
    # Only the middle price lies within the bounds of the first week, and the same listing comes again in the second.
    assert got == {"2026-05-04": (0, 0, None, None), "2026-05-11": (1, 0, None, None)}
