"""Extraction of fetched payloads (JSON APIs and HTML pages) into raw listing rows.

Payloads are strings in a landed table.  JSON bodies are parsed once with
``try_parse_json`` into a VARIANT and read with typed path lookups; HTML
pages are read with Java regular expressions over the raw text.  Both run in
the JVM inside whole-stage code generation, so a malformed body just yields
nulls: no job ever fails on a bad page, and no row is handed to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..functions import html
from ..functions.text import (clean_markup, digits_to_long, epoch_to_seoul, feed_whitespace,
                              first_or_default, format_crawl_time, parse_int, parse_ntz, parse_price, strip_tags,
                              strip_ws)

SOLD_LABEL = "판매완료"
ON_SALE_LABEL = "판매중"
NO_REGION = "지역없음"

FEED_DAYS = 2
"""How far back a category feed's items are read."""
SOLD_FEED_DAYS = 30
"""How far back a sold feed's items are read."""

JSON_KINDS = {(DOMAIN_JSON, "search"), (DOMAIN_JSON, "detail"), (DOMAIN_FEED, "feed"), (DOMAIN_FEED, "sold_feed")}


def pages_of(pages: DataFrame, source: str, kind: str) -> DataFrame:
    return pages.where((F.col("source") == F.lit(source)) & (F.col("kind") == F.lit(kind)))


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` for which ``cond`` holds, evaluated on ``df``'s computed columns.

    A plain ``where`` would be pushed below the projection that computes the
    columns, and each parse or regular expression it mentions would run twice
    per payload.  Exploding a one-element array (none when ``cond`` fails)
    keeps the projection below it, so every payload is parsed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(cond, F.array(row))).alias("_r")).select("_r.*")


# ---------------------------------------------------------------- JSON helpers

def _v(expr: str) -> Column:
    return F.expr(expr)


def _json_type(v: str, path: str) -> Column:
    return _v(f"schema_of_variant(try_variant_get({v}, '{path}', 'variant'))")


def _is_string(v: str, path: str) -> Column:
    return _json_type(v, path) == F.lit("STRING")


def _is_number(v: str, path: str) -> Column:
    t = _json_type(v, path)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _is_whole(v: str, path: str) -> Column:
    return _json_type(v, path).isin(*WHOLE_NUMBERS)


def _digits(v: str, path: str) -> Column:
    """A whole number, or text of digits only, as BIGINT; else null."""
    return F.when(_is_string(v, path) | _is_whole(v, path), digits_to_long(_get(v, path, "string")))


def _get(v: str, path: str, typ: str) -> Column:
    return _v(f"try_variant_get({v}, '{path}', '{typ}')")


WHOLE_NUMBERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their body as a variant ``_v``, null unless the whole body is one JSON value.

    The parser stops after the first value, so the body is read as the only element of a list, and again as the
    only field of an object: what closes one of them early leaves the other open.  A key may repeat; its last value
    counts.  Spark has a setting for this, which the session keeps.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = pages.withColumn("_list", F.expr("try_parse_json(concat('[', body, ']'))"))
    alone = F.expr("try_variant_get(_list, '$[1]', 'variant')").isNull() & \
        F.expr("try_parse_json(concat('{\"a\":', body, '}'))").isNotNull()
    return body.withColumn("_v", F.when(alone, F.expr("try_variant_get(_list, '$[0]', 'variant')"))).drop("_list")


def dated(pages: DataFrame, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that ``extract`` finds in ``pages``, each with the ``fetched_at`` of its page."""
    # An extraction hands on the id of a page as it is, so the date travels with it.
    rows = extract(pages.withColumn("payload_id", F.struct("payload_id", "fetched_at")))
    return rows.withColumn("fetched_at", F.col("payload_id.fetched_at")).withColumn("payload_id", F.col("payload_id.payload_id"))


# ---------------------------------------------------------------- JSON source

def json_search_ids(pages: DataFrame) -> DataFrame:
    """Ids offered for sale on JSON search pages: ``pid`` of each ``list`` item whose status is the string "1".

    Bad pages and items are skipped; the result has one row per distinct id.
    """
    return json_search_rows(pages).select("product_code").distinct()


def json_search_rows(pages: DataFrame) -> DataFrame:
    """``(payload_id, product_code)`` for each mention of an id that is offered for sale on JSON search pages."""
    items = (_parsed(pages_of(pages, DOMAIN_JSON, "search"))
             .select("payload_id", F.explode(_get("_v", "$.list", "array<variant>")).alias("_i")))
    return json_search_items(items)


def json_search_items(items: DataFrame) -> DataFrame:
    """Usable ``(payload_id, product_code)`` pairs of exploded search items ``_i``."""
    ok_status = _is_string("_i", "$.status") & (_get("_i", "$.status", "string") == F.lit("1"))
    return (items.where(ok_status)
            .select("payload_id", _digits("_i", "$.pid").alias("product_code"))
            .where(F.col("product_code").isNotNull()))


JSON_DETAIL_COLUMNS = ["store_code", "location", "title", "price", "content", "image_count", "keyword", "update_time"]


def json_listing_details(pages: DataFrame) -> DataFrame:
    """One raw row per valid JSON detail payload, eight fields read from ``item_info``.

    Invalid JSON, and JSON that is no object, gives no row; an object without ``item_info`` gives nulls.
    ``content`` loses its tags and has entities decoded, after JSON parsing,
    and ``update_time`` (epoch seconds) becomes Seoul wall clock.
    """
    return json_details_of(pages_of(pages, DOMAIN_JSON, "detail"))


def json_details_of(pages: DataFrame) -> DataFrame:
    p = rows_where(_parsed(pages), F.expr("schema_of_variant(_v)").startswith("OBJECT"))
    ii = "$.item_info"
    epoch = F.when(_is_number("_v", f"{ii}.update_time"),
                   F.floor(_get("_v", f"{ii}.update_time", "double")).cast("bigint"))
    return p.select(
        "payload_id",
        _digits("_v", f"{ii}.pid").alias("store_code"),
        _get("_v", f"{ii}.location", "string").alias("location"),
        _get("_v", f"{ii}.name", "string").alias("title"),
        _digits("_v", f"{ii}.price").alias("price"),
        clean_markup(_get("_v", f"{ii}.description", "string")).alias("content"),
        _get("_v", f"{ii}.image_count", "int").alias("image_count"),
        _get("_v", f"{ii}.keyword", "string").alias("keyword"),
        epoch_to_seoul(epoch).alias("update_time"))


# ---------------------------------------------------------------- feed source

FEED_COLUMNS = ["payload_id", "item_pos", "product_code", "product_title", "product_price", "product_date",
                "product_store_code", "safety_pay", "product_state", "product_location"]


def feed_items(pages: DataFrame, kind: str = "feed") -> DataFrame:
    """Every item of ``data.items`` with its page and 0-based position."""
    return (_parsed(pages_of(pages, DOMAIN_FEED, kind))
            .select("payload_id", F.posexplode(_get("_v", "$.data.items", "array<variant>")).alias("item_pos", "_i")))


def feed_rows(items: DataFrame) -> DataFrame:
    """Feed items with a known state (3 sold, 0 on sale) as raw product rows; dates not filtered."""
    state = F.when(_is_whole("_i", "$.state"), _get("_i", "$.state", "int"))
    label = F.when(state == 3, F.lit(SOLD_LABEL)).when(state == 0, F.lit(ON_SALE_LABEL))
    locations = _get("_i", "$.locationNames", "array<string>")
    return (items.withColumn("product_state", label).where(F.col("product_state").isNotNull())
            .select("payload_id", "item_pos",
                    _get("_i", "$.seq", "bigint").alias("product_code"),
                    _get("_i", "$.title", "string").alias("product_title"),
                    _get("_i", "$.price", "bigint").alias("product_price"),
                    parse_ntz(_get("_i", "$.sortDate", "string"), "yyyy-MM-dd HH:mm:ss").alias("product_date"),
                    _get("_i", "$.storeSeq", "bigint").alias("product_store_code"),
                    _get("_i", "$.jnPayBadgeFlag", "boolean").alias("safety_pay"),
                    "product_state",
                    first_or_default(locations, NO_REGION).alias("product_location")))


def since(as_of: str, days: int) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))


def json_category_feed(pages: DataFrame, as_of: str, days: int = FEED_DAYS) -> DataFrame:
    """Category-feed items dated at or after ``as_of - days``, with state 3 or 0; every item is checked."""
    rows = feed_rows(feed_items(pages, "feed"))
    return rows.where(F.col("product_date") >= since(as_of, days)).select(*FEED_COLUMNS)


def json_sold_feed_ids(pages: DataFrame, as_of: str, days: int = SOLD_FEED_DAYS) -> DataFrame:
    """Distinct ``seq`` of sold-feed items dated at or after ``as_of - days`` (item state not rechecked)."""
    return sold_feed_rows(pages).where(F.col("product_date") >= since(as_of, days)).select("product_code").distinct()


def sold_feed_rows(pages: DataFrame) -> DataFrame:
    """``(payload_id, product_code, product_date)`` of each sold-feed item that has an id (item state not rechecked)."""
    date = parse_ntz(_get("_i", "$.sortDate", "string"), "yyyy-MM-dd HH:mm:ss")
    return feed_items(pages, "sold_feed") \
        .select("payload_id", _get("_i", "$.seq", "bigint").alias("product_code"), date.alias("product_date")) \
        .where(F.col("product_code").isNotNull())


def dated_sold_ids(pages: DataFrame, days: int = 30) -> DataFrame:
    """``product_code, sold_at`` of each sold-feed item, dated by its page: what :func:`json_sold_feed_ids` finds in a
    page when it is fetched."""
    items = _parsed(pages_of(pages, DOMAIN_FEED, "sold_feed")) \
        .select("fetched_at", F.explode(_get("_v", "$.data.items", "array<variant>")).alias("_i"))
    date = parse_ntz(_get("_i", "$.sortDate", "string"), "yyyy-MM-dd HH:mm:ss")
    return items.where(date >= F.col("fetched_at") - F.make_dt_interval(F.lit(days))) \
        .select(_get("_i", "$.seq", "bigint").alias("product_code"), F.col("fetched_at").alias("sold_at")) \
        .where(F.col("product_code").isNotNull())


def feed_page_items(pages: DataFrame) -> DataFrame:
    """Every feed and sold-feed page with ``valid``, whether its body is JSON, and its ``items``.

    An item is its ``product_code`` and ``product_store_code``, whatever its state or date.
    """
    items = F.transform(_get("_v", "$.data.items", "array<variant>"), lambda i: F.struct(
        F.try_variant_get(i, "$.seq", "bigint").alias("product_code"),
        F.try_variant_get(i, "$.storeSeq", "bigint").alias("product_store_code")))
    return _parsed(pages.where((F.col("source") == F.lit(DOMAIN_FEED)) & F.col("kind").isin("feed", "sold_feed"))) \
        .select("payload_id", F.col("_v").isNotNull().alias("valid"), items.alias("items"))


# ---------------------------------------------------------------- HTML source

def html_link_rows(pages: DataFrame, css_class: str = "flea-market-article-link") -> DataFrame:
    """``(payload_id, product_code)`` for anchors of ``css_class`` whose href ends in an all-digit segment.
    """
    tags = pages.select("payload_id", F.explode(html.start_tags(F.col("body"), "a")).alias("_tag"))
    classes = F.split(html.attribute(F.col("_tag"), "class"), "\\s+")
    codes = tags.where(F.array_contains(classes, css_class)).select(
        "payload_id",
        digits_to_long(F.substring_index(html.attribute(F.col("_tag"), "href"), "/", -1)).alias("product_code"))
    return codes.where(F.col("product_code").isNotNull())


def html_link_ids(pages: DataFrame, css_class: str = "flea-market-article-link") -> DataFrame:
    """Distinct listing ids linked from HTML search pages."""
    return html_link_rows(pages_of(pages, DOMAIN_HTML, "search"), css_class).select("product_code").distinct()


HTML_DETAIL_COLUMNS = ["store_code", "title", "price", "category", "crawl_time", "elapsed_time", "content",
                       "like_count", "chat_count", "view_count", "location", "product_state"]

CATEGORY_RUN = "\n          \n           "


def html_details_of(pages: DataFrame) -> DataFrame:
    """Twelve-field raw rows of HTML detail pages; a page missing any field gives no row.

    Each element is extracted once, in one projection; fields are derived
    from those strings in a second projection, and :func:`rows_where` keeps
    complete rows without running the expressions again.
    """
    body = F.col("body")
    raw = pages.select(
        "payload_id", "product_code", "fetched_at",
        html.text_of(html.element_by_id(body, "article-title")).alias("_title"),
        html.text_of(html.element_by_id(body, "article-price")).alias("_price"),
        F.split(F.replace(strip_ws(html.text_of(html.element_by_id(body, "article-category"))), F.lit(CATEGORY_RUN), F.lit("")),
                " ∙ ").alias("_category"),
        html.text_of(html.first_inside(html.element_by_id(body, "article-detail"), "p")).alias("_detail"),
        F.split(html.text_of(html.element_by_id(body, "article-counts")), "∙").alias("_counts"),
        html.text_of(html.element_by_id(body, "region-name")).alias("_region"),
        html.meta_content(body, "product:availability").alias("_availability"))

    def count_at(i: int) -> Column:
        return parse_int(F.get(F.split(strip_ws(F.get(F.col("_counts"), i)), " "), 1))

    out = raw.select(
        "payload_id",
        F.col("product_code").alias("store_code"),
        F.col("_title").alias("title"),
        parse_price(F.col("_price")).alias("price"),
        F.get(F.col("_category"), 0).alias("category"),
        format_crawl_time(F.col("fetched_at")).alias("crawl_time"),
        F.get(F.col("_category"), 1).alias("elapsed_time"),
        F.replace(F.col("_detail"), F.lit("\n"), F.lit("")).alias("content"),
        count_at(0).alias("like_count"), count_at(1).alias("chat_count"), count_at(2).alias("view_count"),
        F.col("_region").alias("location"),
        (F.col("_availability") == F.lit("oos")).alias("product_state"))
    complete = None
    for c in ["store_code"] + HTML_DETAIL_COLUMNS[1:]:
        term = F.col(c).isNotNull()
        complete = term if complete is None else complete & term
    return rows_where(out, complete)


def html_listing_details(pages: DataFrame) -> DataFrame:
    """Raw rows of every fully parsed HTML-source detail page, keyed by payload."""
    return html_details_of(pages_of(pages, DOMAIN_HTML, "detail")).select("payload_id", *HTML_DETAIL_COLUMNS)


def html_meta_description(pages: DataFrame) -> DataFrame:
    """Feed listing descriptions from the ``description`` meta tag in the head of description pages."""
    desc = pages_of(pages, DOMAIN_FEED, "description")
    info = feed_whitespace(html.meta_content(html.head_of(F.col("body")), "description"))
    return rows_where(desc.select("payload_id", "product_code", info.alias("product_info")),
                      F.col("product_info").isNotNull())


# ---------------------------------------------------------------- quarantine

def payload_quarantine(pages: DataFrame, json_details: DataFrame | None = None,
                       html_details: DataFrame | None = None) -> DataFrame:
    """Payloads whose extraction yields nothing, with a reason, so they can be fetched again.

    The extracted payload ids of every kind are anti-joined from the pages;
    the reason is 'empty', 'invalid_json' (JSON kinds), 'no_items' (search and
    feed pages) or 'missing_field' (detail and description pages).  Feed items
    are judged without the date window.  Detail rows already extracted (with
    their ``payload_id``) can be passed in, so the pages are not parsed again.
    """
    json_details = json_listing_details(pages) if json_details is None else json_details
    html_details = html_listing_details(pages) if html_details is None else html_details
    produced = (
        json_search_items(_parsed(pages_of(pages, DOMAIN_JSON, "search"))
                          .select("payload_id", F.explode(_get("_v", "$.list", "array<variant>")).alias("_i")))
        .select("payload_id")
        .unionByName(json_details.select("payload_id"))
        .unionByName(html_link_rows(pages_of(pages, DOMAIN_HTML, "search")).select("payload_id"))
        .unionByName(html_details.select("payload_id"))
        .unionByName(feed_rows(feed_items(pages, "feed")).select("payload_id"))
        .unionByName(feed_items(pages, "sold_feed")
                     .where(_get("_i", "$.seq", "bigint").isNotNull()).select("payload_id"))
        .unionByName(html_meta_description(pages).select("payload_id"))
        .distinct())
    json_kind = None
    for s, k in sorted(JSON_KINDS):
        term = (F.col("source") == s) & (F.col("kind") == k)
        json_kind = term if json_kind is None else json_kind | term
    reason = (F.when(F.length("body") == 0, F.lit("empty"))
              .when(json_kind & F.col("_v").isNull(), F.lit("invalid_json"))
              .when(F.col("kind").isin("search", "feed", "sold_feed"), F.lit("no_items"))
              .otherwise(F.lit("missing_field")))
    known = None
    for s, k in sorted(JSON_KINDS | {(DOMAIN_HTML, "search"), (DOMAIN_HTML, "detail"), (DOMAIN_FEED, "description")}):
        term = (F.col("source") == s) & (F.col("kind") == k)
        known = term if known is None else known | term
    return (_parsed(pages.where(known)).join(produced, "payload_id", "left_anti")
            .select("payload_id", "source", "kind", reason.alias("reason")))


__all__ = ["json_search_ids", "json_listing_details", "json_category_feed", "json_sold_feed_ids",
           "html_link_ids", "html_listing_details", "html_meta_description", "payload_quarantine", "strip_tags"]
