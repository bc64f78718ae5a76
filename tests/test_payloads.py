"""Extraction from fetched payloads: good pages and every kind of broken one.

All pages below are made up for the tests.
"""

import datetime as dt

import pytest

from listing_analytics.sources import payloads as P
from listing_analytics.sources.tables import SCHEMAS

FETCHED = dt.datetime(2022, 7, 20, 10, 30, 0)

HTML_DETAIL = """<html><head>
<meta name="product:availability" content="oos">
<meta name="description" content="깨끗하게 사용했습니다">
</head><body>
<a class="flea-market-article-link" href="/articles/301">아이폰 12</a>
<h1 id="article-title">아이폰 12</h1>
<p id="article-category">
          
           디지털기기 ∙ 3일 전</p>
<p id="article-price"> 450,000원 </p>
<div id="article-detail"><p>상태 좋아요<br>직거래 원합니다</p></div>
<p id="article-counts">관심 2 ∙ 채팅 5 ∙ 조회 130</p>
<div id="region-name">역삼동</div>
</body></html>"""

PAGES = [
    (1, "번개장터", "search", None,
     '{"list": [{"pid": "101", "status": "1"}, {"pid": "102", "status": "0"}, {"pid": "103"},'
     ' {"pid": "ad-1", "status": "1"}, {"pid": 104, "status": "1"}, {"pid": "105", "status": 1}]}'),
    (2, "번개장터", "search", None, '{"list": [{"pid": "10'),
    (3, "번개장터", "search", None, '{"list": []}'),
    (4, "번개장터", "detail", 101,
     '{"item_info": {"pid": "101", "name": "아이폰 13 Pro", "price": "900000", "image_count": 3, '
     '"description": "<p>상태 &amp; 기스 &lt;없음&gt;</p>", "location": "서울", "update_time": 1658275200}}'),
    (5, "번개장터", "detail", 102, "{}"),
    (6, "번개장터", "detail", 103, "{not json"),
    (7, "번개장터", "detail", 104, ""),
    (8, "번개장터", "detail", 105, '{"item_info": {"pid": "x1", "price": "35만원", "update_time": "soon"}}'),
    (10, "중고나라", "feed", None,
     '{"data": {"items": [{"seq": 201, "title": "갤럭시 S21", "price": 400000, "state": 3, "storeSeq": 9,'
     ' "sortDate": "2022-07-20 08:00:00", "jnPayBadgeFlag": true, "locationNames": []},'
     ' {"seq": 202, "title": "x", "price": 1, "state": 1, "storeSeq": 9, "sortDate": "2022-07-20 08:00:00",'
     ' "jnPayBadgeFlag": false, "locationNames": ["a", "b"]},'
     ' {"seq": 203, "title": "old", "price": 1, "state": 0, "storeSeq": 9, "sortDate": "2022-07-01 08:00:00",'
     ' "jnPayBadgeFlag": false, "locationNames": ["a"]},'
     ' {"seq": 201, "title": "갤럭시 S21", "price": 390000, "state": 0, "storeSeq": 9,'
     ' "sortDate": "2022-07-19 08:00:00", "jnPayBadgeFlag": false, "locationNames": ["잠실동"]}]}}'),
    (11, "중고나라", "feed", None, '{"data": {"items": [{"seq": 205, "state": 2}]}}'),
    (12, "중고나라", "sold_feed", None,
     '{"data": {"items": [{"seq": 301, "state": 0, "sortDate": "2022-07-01 00:00:00"},'
     ' {"seq": 302, "state": 3, "sortDate": "2022-06-01 00:00:00"}]}}'),
    (13, "중고나라", "description", 201, HTML_DETAIL.replace("깨끗하게 사용했습니다", "첫 줄\n둘째    줄 &amp; 끝")),
    (14, "중고나라", "description", 206, "<html><head><title>x</title></head><body>no meta</body></html>"),
    (20, "당근마켓", "search", None,
     '<html><body><a class="flea-market-article-link" href="/articles/301">a</a>'
     '<a href="/articles/302" class="x flea-market-article-link">b</a>'
     '<a class="banner-link" href="/articles/303">c</a>'
     '<a class="flea-market-article-link" href="/articles/abc">d</a></body></html>'),
    (21, "당근마켓", "search", None, "<html><body>nothing here</body></html>"),
    (22, "당근마켓", "detail", 301, HTML_DETAIL),
    (23, "당근마켓", "detail", 302, HTML_DETAIL.replace('<div id="region-name">역삼동</div>', "")),
    (24, "당근마켓", "detail", 303, HTML_DETAIL.replace('content="oos"', 'content="instock"')
     .replace('name="product:availability" content="instock"', 'content="instock" name="product:availability"')),
    (25, "당근마켓", "detail", 304, HTML_DETAIL.replace("450,000원", "나눔")),
    (26, "당근마켓", "detail", 305, HTML_DETAIL[:400]),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(pid, src, kind, code, None, FETCHED, body) for pid, src, kind, code, body in PAGES]
    return spark.createDataFrame(rows, SCHEMAS["fetched_pages"])


def test_json_search_ids(pages):
    assert sorted(r[0] for r in P.json_search_ids(pages).collect()) == [101, 104]


def test_json_listing_details(pages):
    rows = {r.payload_id: r for r in P.json_listing_details(pages).collect()}
    assert set(rows) == {4, 5, 8}
    r = rows[4]
    assert (r.store_code, r.title, r.price, r.image_count, r.location, r.keyword) == \
        (101, "아이폰 13 Pro", 900000, 3, "서울", None)
    assert r.content == "상태 & 기스 <없음>"
    assert r.update_time == dt.datetime(2022, 7, 20, 9, 0, 0)
    assert all(v is None for k, v in rows[5].asDict().items() if k != "payload_id")
    assert (rows[8].store_code, rows[8].price, rows[8].update_time) == (None, None, None)


def test_category_feed(pages):
    rows = P.json_category_feed(pages, "2022-07-21 00:00:00").orderBy("item_pos").collect()
    assert [(r.item_pos, r.product_code, r.product_state, r.product_location) for r in rows] == \
        [(0, 201, "판매완료", "지역없음"), (3, 201, "판매중", "잠실동")]
    assert rows[0].safety_pay is True and rows[0].product_date == dt.datetime(2022, 7, 20, 8, 0, 0)


def test_sold_feed_ids(pages):
    assert [r[0] for r in P.json_sold_feed_ids(pages, "2022-07-21 00:00:00").collect()] == [301]


def test_meta_description(pages):
    rows = P.html_meta_description(pages).collect()
    assert [(r.payload_id, r.product_code, r.product_info) for r in rows] == [(13, 201, "첫 줄 둘째  줄 & 끝")]


def test_html_links(pages):
    assert sorted(r[0] for r in P.html_link_ids(pages).collect()) == [301, 302]


def test_html_details(pages):
    rows = {r.payload_id: r for r in P.html_listing_details(pages).collect()}
    assert set(rows) == {22, 24}
    r = rows[22]
    assert (r.store_code, r.title, r.price, r.category, r.elapsed_time, r.crawl_time) == \
        (301, "아이폰 12", 450000, "디지털기기", "3일 전", "2022-07-20-10:30")
    assert (r.content, r.like_count, r.chat_count, r.view_count, r.location, r.product_state) == \
        ("상태 좋아요직거래 원합니다", 2, 5, 130, "역삼동", True)
    assert rows[24].product_state is False


def test_quarantine(pages):
    got = {r.payload_id: r.reason for r in P.payload_quarantine(pages).collect()}
    assert got == {2: "invalid_json", 3: "no_items", 6: "invalid_json", 7: "empty", 11: "no_items",
                   14: "missing_field", 21: "no_items", 23: "missing_field", 25: "missing_field",
                   26: "missing_field"}


def test_json_bodies_must_be_one_whole_value(spark):
    """Bodies made up for the test: trailing text, a list, a text, a repeated key, white space."""
    from listing_analytics.sources.payloads import json_listing_details, json_search_ids
    bodies = ['{"item_info": {"pid": "1"}} x', '[]', '"x"', '  ', '{"item_info": {"pid": "2"}, "a": 1, "a": 2}',
              '{"item_info": {"pid": "3"}}, {"b": 1}']
    schema = "payload_id bigint, source string, kind string, body string"
    pages = spark.createDataFrame([(i, "번개장터", "detail", b) for i, b in enumerate(bodies)], schema)
    assert [r.store_code for r in json_listing_details(pages).collect()] == [2]
    search = '{"list": [{"pid": 4.0, "status": "1"}, {"pid": 5, "status": "1"}, {"pid": "6", "status": "1"}]}'
    pages = spark.createDataFrame([(1, "번개장터", "search", search)], schema)
    assert sorted(r.product_code for r in json_search_ids(pages).collect()) == [5, 6]


def test_crawl_time_does_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F
    from listing_analytics.functions.text import format_crawl_time
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time = F.lit("2026-03-08 02:30:00").cast("timestamp_ntz")
        assert spark.range(1).select(format_crawl_time(time)).first()[0] == "2026-03-08-02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_valid_html_in_every_form(spark):
    """Pages made up for the test: quoting, letter case, comments, scripts, nesting and character references."""
    schema = "payload_id bigint, source string, kind string, product_code bigint, fetched_at timestamp_ntz, body string"

    def page(kind, body, source="당근마켓"):
        return spark.createDataFrame([(1, source, kind, 7, FETCHED, body)], schema)

    links = """<A CLASS='x flea-market-article-link' HREF='/a/1'><a title="a > b" href=/a/2 class=flea-market-article-link>
        <!-- <a class="flea-market-article-link" href="/a/3"> --><a class="flea-market-article-link-x" href="/a/4">
        <script>'<a class="flea-market-article-link" href="/a/5">'</script>
        <a title='<a class="flea-market-article-link" href="/a/6">' href="/a/7">
        <a data-href="/a/8" href = "/a/9" class="flea-market-article-link"/> 1 < 2 <"""
    assert sorted(r[0] for r in P.html_link_ids(page("search", links)).collect()) == [1, 2, 9]

    detail = (HTML_DETAIL.replace('<div id="region-name">역삼동</div>', "<DIV id=region-name><div>역삼</div>동</DIV>")
              .replace('<div id="article-detail"><p>상태', '<div id="article-detail"><div>x</div><p title="</p>">&#8361;&#x41;&hellip;')
              .replace('<h1 id="article-title">', '<!-- <h1 id="article-title">no</h1> --><h1 class="a>b" id=\'article-title\'>'))
    row = P.html_listing_details(page("detail", detail)).first()
    assert (row.title, row.location, row.content) == ("아이폰 12", "역삼동", "₩A… 좋아요직거래 원합니다")

    for tag, expected in [('<meta name="description" content="it\'s good">', "it's good"),
                          ("<META content='a > b' NAME=description>", "a > b"),
                          ('<!-- <meta name="description" content="old"> --><meta name="description" content="&amp;lt;new"/>',
                           "&lt;new"),
                          ('<meta name="description" content="">', "")]:
        body = f"<html><head><title>t</title>{tag}</head><body></body></html>"
        assert [r.product_info for r in P.html_meta_description(page("description", body, "중고나라")).collect()] == [expected]

    for long in ("<b>x</b>" * 50_000, "x" * 1_000_000, "<" * 200_000, "&" * 200_000):
        body = detail.replace("직거래", long)
        assert P.html_listing_details(page("detail", body)).count() == 1


def test_odd_numbers_stop_no_job_and_count_as_nothing(spark):
    item = '{"item_info": {"pid": %s, "price": %s, "update_time": %s}}'
    bodies = [item % ("4.0", '"12"', "1700000000000000"), item % ("5", "350000.0", "1e300"), item % ('"6"', "7", "1658275200"),
              item % ("8", "9", "1") + "] junk", item % ("8", "9", "1") + "} junk", item % ("99999999999999999999", "1", "-1e13")]
    pages = spark.createDataFrame([(k, "번개장터", "detail", k, None, FETCHED, b) for k, b in enumerate(bodies)], SCHEMAS["fetched_pages"])
    got = {r.payload_id: (r.store_code, r.price, r.update_time) for r in P.json_listing_details(pages).collect()}
    assert got == {0: (None, 12, None), 1: (5, None, None), 2: (6, 7, dt.datetime(2022, 7, 20, 9)), 5: (None, 1, None)}


def test_states_are_whole_numbers(spark):
    items = ", ".join('{"seq": %d, "state": %s, "sortDate": "2022-07-20 10:00:00", "locationNames": []}' % (k, s)
                      for k, s in enumerate(["3", "0", "3.7", "0.4", '"3"', "1"]))
    pages = spark.createDataFrame([(1, "중고나라", "feed", None, 1, FETCHED, '{"data": {"items": [%s]}}' % items)],
                                  SCHEMAS["fetched_pages"])
    got = P.json_category_feed(pages, "2022-07-21 00:00:00").collect()
    assert {r.product_code: r.product_state for r in got} == {0: P.SOLD_LABEL, 1: P.ON_SALE_LABEL}
