"""Worked examples: title labelling, price trimming, boundaries and text steps."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from listing_analytics.functions import text as X
from listing_analytics.functions.rules import load_rules
from listing_analytics.operators import conform as C
from listing_analytics.operators import corpus as K
from listing_analytics.operators.classify import classify_models
from listing_analytics.operators.cleaning import clean_listings, cleaning_rejects
from listing_analytics.operators.quantiles import price_bounds, trim_outliers
from listing_analytics.sources.tables import SCHEMAS, read_table

LISTING = SCHEMAS["listing_master"]
DAY = dt.datetime(2026, 5, 1, 12, 0, 0)
INFO = "상태 아주 좋습니다 깨끗해요"


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return load_rules(read_table(spark, sf001, "model_rules"))


def listing(code, title, price=500000, info=INFO, state=True, location="역삼동", domain="번개장터", date=DAY):
    return (code, domain, title, price, info, date, state, location)


TITLES = [
    ("아이폰 13 Pro Max 128GB", "아이폰13프로맥스"),
    ("아이폰12 mini", "아이폰12미니"),
    ("아이폰 XS Max", "아이폰xs맥스"),
    ("[급처] 아이폰 11", "아이폰11"),
    ("아이폰 SE", "아이폰se1"),
    ("아이폰 SE 256", "아이폰se2"),
    ("iPhone 13", None),
    ("갤럭시 S21 Rose", "아이폰se1"),
    ("갤럭시 S21+", "갤럭시 s21"),
    ("갤럭시 S22 울트라", "갤럭시 s22울트라"),
    ("갤럭시 S22 Ultra", "갤럭시 s22"),
    ("갤럭시 노트20 Ultra", "갤럭시 z폴드"),
    ("갤럭시 S10 512GB", "갤럭시 s10 5g"),
    ("갤럭시 S9 플러스", "갤럭시 9플러스"),
    ("Galaxy Z Flip 5G", "갤럭시 z플립 5g"),
    ("갤럭시 A52s", "갤럭시 a52s"),
    ("아이폰 13 케이스", "blocked"),
    ("아이폰 12 pro max256", "blocked"),
    ("강북 아이폰11", "blocked"),
    ("샤오미 폰", "no brand"),
]


def test_title_rules(spark, rules):
    rows = [listing(i, t) for i, (t, _) in enumerate(TITLES)]
    df = spark.createDataFrame(rows, LISTING)
    labelled = {r.product_code: r.phone_model_name for r in classify_models(clean_listings(df, rules), rules).collect()}
    reasons = {r.product_code: r.reason for r in cleaning_rejects(df, rules).collect()}
    for i, (title, expected) in enumerate(TITLES):
        if expected == "blocked":
            assert reasons.get(i) == "blocklist", title
        elif expected == "no brand":
            assert reasons.get(i) == "no_brand", title
        else:
            assert i not in reasons, title
            assert labelled.get(i) == expected, title


@pytest.mark.parametrize("prices,lower,upper,kept", [
    ([10], 10, 10, [10]),
    ([10, 20], 10.5, 19.5, []),
    ([10, 20, 30], 11, 29, [20]),
    ([10, 10, 10], 10, 10, [10, 10, 10]),
    ([10, 10, 20, 30, 300], 10, 246, [10, 10, 20, 30]),
])
def test_price_trimming(spark, prices, lower, upper, kept):
    df = spark.createDataFrame([("m", p) for p in prices], "phone_model_name string, product_price bigint")
    b = price_bounds(df).collect()[0]
    assert (b.lower, b.upper, b.n_rows) == (lower, upper, len(prices))
    got = sorted(r.product_price for r in trim_outliers(df, price_bounds(df)).collect())
    assert got == sorted(kept)


def test_cleaning_boundaries(spark, rules):
    rows = [listing(1, "아이폰 13", 50000), listing(2, "아이폰 13", 50001), listing(3, "아이폰 13", 3499999),
            listing(4, "아이폰 13", 3500000), listing(5, "아이폰 13", info="가" * 10),
            listing(6, "아이폰 13", info="가" * 11), listing(7, "아이폰 13", location=None),
            listing(8, "갤럭시 s21", location=None), listing(9, "아이폰 13", state=False),
            listing(10, None), listing(11, "아이폰 13", info=None)]
    df = spark.createDataFrame(rows, LISTING)
    reasons = {r.product_code: r.reason for r in cleaning_rejects(df, rules).collect()}
    assert reasons == {1: "price_band", 4: "price_band", 5: "short_info", 8: "incomplete", 9: "not_sold",
                       10: "blocklist", 11: "short_info"}
    kept = {r.product_code for r in clean_listings(df, rules).collect()}
    assert kept == {2, 3, 6, 7}
    assert kept | set(reasons) == set(range(1, 12))


@pytest.mark.parametrize("info,expected", [
    ("아이폰을 팝니다! 배터리 95% A급", "팝니다 배터리 급"),
    ("힘들게 산 漢", "들게 산 漢"),
    ("아이폰 애플", ""),
    ("  가나   다  ", "가나 다"),
])
def test_description_cleaning(spark, rules, info, expected):
    df = spark.createDataFrame([listing(1, "아이폰 13", info=info + " 좋아요 좋아요 좋아요")], LISTING)
    got = clean_listings(df, rules).collect()[0].product_info
    assert got == (expected + " 좋아요 좋아요 좋아요").strip()


def test_value_parsers(spark):
    df = spark.createDataFrame([(" 450,000원 ", "a    b"), ("35만원", None), ("나눔", "x\ny")], "p string, w string")
    got = df.select(X.parse_price(F.col("p")).alias("p"), X.feed_whitespace(F.col("w")).alias("w")).collect()
    assert [r.p for r in got] == [450000, 35, None]
    assert [r.w for r in got] == ["a  b", None, "x y"]
    row = spark.range(1).select(X.concat_text(F.lit("아이폰 미니"), F.lit("상태 좋음")).alias("t"),
                                X.epoch_to_seoul(F.lit(1658275200)).alias("ts")).collect()[0]
    assert row.t == "아이폰 미니상태 좋음"
    assert row.ts == dt.datetime(2022, 7, 20, 9, 0, 0)


def test_new_ids_and_dedup(spark):
    cands = spark.createDataFrame([(1,), (2,), (2,), (3,)], "product_code bigint")
    ledger = spark.createDataFrame([(2,), (2,)], "product_code bigint")
    assert sorted(r[0] for r in C.new_ids(cands, ledger, ["product_code"]).collect()) == [1, 3]
    rows = [listing(1, "b", date=DAY), listing(1, "a", date=DAY), listing(1, "a", date=None),
            listing(2, None, date=DAY), listing(2, "z", date=DAY), listing(1, "c", domain="당근마켓")]
    out = {(r.product_domain, r.product_code): r.product_title
           for r in C.dedup_listings(spark.createDataFrame(rows, LISTING).repartition(3)).collect()}
    assert out == {("번개장터", 1): "a", ("번개장터", 2): "z", ("당근마켓", 1): "c"}


def test_sold_transitions_cutoff(spark):
    as_of = "2026-06-30 00:00:00"
    base = dt.datetime(2026, 6, 30)
    feed = spark.createDataFrame(
        [(1, base - dt.timedelta(days=13), "판매중"), (2, base - dt.timedelta(days=14), "판매중"),
         (3, base - dt.timedelta(days=1), "판매완료")],
        "product_code bigint, product_date timestamp_ntz, product_state string")
    sold = spark.createDataFrame([(1,), (2,), (3,)], "product_code bigint")
    assert [r[0] for r in C.sold_transitions(feed, sold, as_of).collect()] == [1]
    updated = {r.product_code: r.product_state for r in C.update_feed_sold_state(feed, sold, as_of).collect()}
    assert updated == {1: "판매완료", 2: "판매중", 3: "판매완료"}
    again = {r.product_code: r.product_state
             for r in C.update_feed_sold_state(C.update_feed_sold_state(feed, sold, as_of), sold, as_of).collect()}
    assert again == updated


def test_conform_feed_rerun_changes_nothing(spark, sf001):
    master = read_table(spark, sf001, "listing_master")
    raw = read_table(spark, sf001, "feed_products")
    as_of = "2026-07-01 00:00:00"
    first = C.conform_feed_source(master, raw, as_of)
    others = master.where(F.col("product_domain") != "중고나라")
    second = C.conform_feed_source(others.unionByName(first), raw, as_of)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    before = {(r.product_code, r.product_date): r.product_state for r in master.where("product_domain = '중고나라'").collect()}
    for r in first.collect():
        if before.get((r.product_code, r.product_date)) is True:
            assert r.product_state is True


def test_split_hash_matches_md5(spark):
    df = spark.createDataFrame([("번개장터", 101), ("당근마켓", 987654321)], "product_domain string, product_code bigint")
    got = {r.product_code: (r.h, r.split) for r in
           K.train_test_split(df.withColumn("h", K.split_hash(42))).collect()}
    for dom, code in [("번개장터", 101), ("당근마켓", 987654321)]:
        h = int.from_bytes(hashlib.md5(f"42:{dom}:{code}".encode()).digest()[:4], "big")
        assert got[code] == (h, "test" if h < 0.3 * 2 ** 32 else "train")


def test_tokens_stopwords_vocabulary_padding(spark):
    texts = spark.createDataFrame([("Galaxy S21 갤럭시, 배터리95%",), ("",)], "text string")
    lexicon = spark.createDataFrame([("갤럭시", "갤럭시폰", "Noun"), ("갤럭시", "가", "Noun")],
                                    "surface string, lemma string, tag string")
    ex = K.exploded_lemmas(texts, lexicon)
    toks = {r.text: r.tokens for r in K.attach_by_text(texts, K.regroup(ex, "token", "tokens"), "tokens",
                                                        "string").collect()}
    assert toks == {"Galaxy S21 갤럭시, 배터리95%": ["galaxy", "s", "21", "가", "배터리", "95"], "": []}

    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 1), ("r", 30), ("s", 31)], "token string, count bigint")
    tagged = spark.createDataFrame([("c", "Josa", 1), ("c", "Noun", 2)], "token string, tag string, count bigint")
    stop = {r.token: r.source for r in K.stopwords(tagged, counts, ["Josa"]).collect()}
    assert stop == {"c": "tag", "r": "rare", "a": "rare", "b": "rare"}

    vocab = K.vocabulary(counts.where("token in ('a','b','c')"), cap=4)
    assert {r.token: r.id for r in vocab.collect()} == {"a": 2, "b": 3}
    seq = spark.createDataFrame([("t", 0, "a"), ("t", 1, "b"), ("t", 2, "c"), ("t", 3, "z")],
                                "text_id string, pos int, token string")
    ids = K.regroup(K.encode(seq, vocab), "id", "ids").collect()[0].ids
    assert ids == [2, 3, 1, 1]

    kept = seq.where("token != 'b'")
    assert K.regroup(kept, "token", "t").collect()[0].t == ["a", "c", "z"]

    arrays = spark.createDataFrame([([7, 8],), ([1, 2, 3, 4, 5],), ([],)], "ids array<int>")
    assert [r.p for r in arrays.select(K.pad_left(F.col("ids"), 4).alias("p")).collect()] == \
        [[0, 0, 7, 8], [1, 2, 3, 4], [0, 0, 0, 0]]


def test_rows_are_encoded_by_surface(spark, scratch):
    lexicon = spark.createDataFrame([("bb", "a", "Noun"), ("c", "x", "Noun")], "surface string, lemma string, tag string")
    words = spark.createDataFrame([("a", 2, 3), ("b", 0, None), ("c", 5, 5)], "token string, old int, new int")
    K.surface_codes(words, lexicon, ["old", "new"]).write.parquet(f"{scratch}/codes")
    rows = spark.createDataFrame([(1, "a b bb z"), (2, "a b bb z"), (3, "c b"), (4, ""), (5, None)], "row_id long, text string")
    got = {r.row_id: (r.old, r.new) for r in K.encode_rows(rows, spark.read.parquet(f"{scratch}/codes"), ["old", "new"], 3).collect()}
    # "b" is left out of the old ids only; "c" stands for "x", which has no id.
    assert got == {1: ([2, 2, 1], [3, 1, 3]), 2: ([2, 2, 1], [3, 1, 3]), 3: ([1], [1, 1]), 4: ([], []), 5: ([], [])}


def test_dropped_characters_leave_one_space_for_each_run(spark):
    row = spark.createDataFrame([("가12나  다",)], "t string").select(
        X.keep_characters(F.col("t"), X.INFO_KEEP).alias("each"),
        X.keep_characters(F.col("t"), X.INFO_KEEP, each=False).alias("runs")).first()
    assert tuple(row) == ("가  나  다", "가 나 다")
