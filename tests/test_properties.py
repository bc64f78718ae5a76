"""Property tests: each generated example is a batch of rows checked in one Spark job against plain Python."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_analytics.functions import text as X
from listing_analytics.operators import conform as C
from listing_analytics.operators import corpus as K
from listing_analytics.sources.tables import SCHEMAS, insert_new

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Small alphabets so that patterns, repeats and word boundaries occur often.
WORD_TEXT = st.text(alphabet=" 삼성갤럭시가a", max_size=30)
ANY_TEXT = st.text(alphabet=" 아이폰Ab9+!漢힘ㄱ㄰힣\t", max_size=30)


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=1, max_value=99), max_size=9), min_size=1, max_size=20),
       st.integers(min_value=0, max_value=6))
def test_padding_keeps_first_ids_and_fixed_length(spark, arrays, length):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, ids array<int>")
    got = {r.i: r.p for r in df.select("i", K.pad_left(F.col("ids"), length).alias("p")).collect()}
    for i, a in enumerate(arrays):
        head = a[:length]
        assert got[i] == [0] * (length - len(head)) + head


@SETTINGS
@given(st.lists(WORD_TEXT, min_size=1, max_size=20))
def test_word_removal_equals_split_filter_join(spark, texts):
    patterns = ["삼성", "갤"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", X.remove_words_containing(F.col("t"), patterns).alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == " ".join(w for w in t.split(" ") if w and not any(p in w for p in patterns))


@SETTINGS
@given(st.lists(ANY_TEXT, min_size=1, max_size=20))
def test_character_filter_equals_python_regex(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", X.keep_characters(F.col("t"), X.TITLE_KEEP).alias("title"),
                    X.keep_characters(F.col("t"), X.INFO_KEEP).alias("info")).collect()
    for r in out:
        t = texts[r.i]
        assert r.title == re.sub("[^0-9a-zA-Zㄱ-힗]", " ", t)
        assert r.info == re.sub("[^ㄱ-힗]", " ", t)


FEED_ROW = st.tuples(st.integers(min_value=1, max_value=6), st.sampled_from(["판매완료", "판매중"]),
                     st.integers(min_value=0, max_value=30))


@SETTINGS
@given(st.lists(FEED_ROW, min_size=1, max_size=25), st.sets(st.integers(min_value=1, max_value=6)))
def test_sold_state_never_reverts(spark, rows, sold_ids):
    as_of = dt.datetime(2026, 6, 1)
    feed = spark.createDataFrame(
        [(code, "t", 100000, "i", as_of - dt.timedelta(days=age), 1, False, state, "서울")
         for code, state, age in rows], SCHEMAS["feed_products"])
    ids = spark.createDataFrame([(c,) for c in sorted(sold_ids)], "product_code bigint")
    out = C.update_feed_sold_state(feed, ids, "2026-06-01 00:00:00").collect()
    assert len(out) == len(rows)
    got = sorted((r.product_code, r.product_date, r.product_state) for r in out)
    want = sorted((code, as_of - dt.timedelta(days=age),
                   "판매완료" if state == "판매완료" or (code in sold_ids and age < 14) else state)
                  for code, state, age in rows)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=1, max_value=8)), max_size=20),
       st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=1, max_value=8)), max_size=10))
def test_inserting_twice_adds_nothing(spark, new_rows, stored):
    schema = "product_domain string, product_code bigint"
    new = spark.createDataFrame(sorted(set(new_rows)), schema)
    existing = spark.createDataFrame(stored, schema)
    first = insert_new(new, existing, ["product_domain", "product_code"])
    after = existing.unionByName(first)
    assert insert_new(new, after, ["product_domain", "product_code"]).count() == 0
    assert sorted(tuple(r) for r in first.collect()) == sorted(set(new_rows) - set(stored))
