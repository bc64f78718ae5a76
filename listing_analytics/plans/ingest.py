"""Daily ingest, conform and reconcile jobs over fetched payloads and raw tables.

Live crawling is out of scope: the jobs start from a table of payloads that
were already fetched (``fetched_pages``) and from the raw and canonical
tables, and write their effects as appended batches or new snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..operators import conform as C
from ..operators.dedup import first_per_key
from ..sources import payloads as P
from ..sources.tables import LISTING_COLUMNS, AppendTable, SnapshotTable, insert_new, read_folders, schema_of, table_path
from .context import Inputs, as_of_or_default, attempt_dir, out_or_new

KEY = ["product_domain", "product_code"]


# ---------------------------------------------------------------- extraction

def run_json_search_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids offered for sale on the JSON source's search pages."""
    return P.json_search_ids(Inputs(spark, tables_dir).table("fetched_pages"))


def run_json_listing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per valid JSON detail payload."""
    return P.json_listing_details(Inputs(spark, tables_dir).table("fetched_pages"))


def run_html_link_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids linked from the HTML source's search pages."""
    return P.html_link_ids(Inputs(spark, tables_dir).table("fetched_pages"))


def run_html_listing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of fully parsed HTML detail pages."""
    return P.html_listing_details(Inputs(spark, tables_dir).table("fetched_pages"))


def run_json_category_feed(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Feed-source items of the last two days as raw product rows."""
    return P.json_category_feed(Inputs(spark, tables_dir).table("fetched_pages"), as_of_or_default(as_of))


def run_html_meta_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed listing descriptions read from description pages."""
    return P.html_meta_description(Inputs(spark, tables_dir).table("fetched_pages"))


def run_json_sold_feed_ids(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Ids the sold feed reports as sold in the last 30 days."""
    return P.json_sold_feed_ids(Inputs(spark, tables_dir).table("fetched_pages"), as_of_or_default(as_of))


def run_payload_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payloads that yield no row, written as a quarantine table beside the extracted detail rows.

    The detail rows are written first and the quarantine reads their payload
    ids back, so every detail page is parsed once.
    """
    out = attempt_dir(out_or_new(spark, out_dir, "payload_quarantine"))
    pages = Inputs(spark, tables_dir).table("fetched_pages")
    P.json_listing_details(pages).write.mode("errorifexists").parquet(f"{out}/json_listing_details")
    P.html_listing_details(pages).write.mode("errorifexists").parquet(f"{out}/html_listing_details")
    quarantine = P.payload_quarantine(pages, spark.read.parquet(f"{out}/json_listing_details"),
                                      spark.read.parquet(f"{out}/html_listing_details"))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- candidates and ledger

def candidate_ids(pages: DataFrame) -> DataFrame:
    """Search-page ids of both page sources, tagged with their marketplace."""
    return (P.json_search_ids(pages).select(F.lit(DOMAIN_JSON).alias("product_domain"), "product_code")
            .unionByName(P.html_link_ids(pages).select(F.lit(DOMAIN_HTML).alias("product_domain"), "product_code")))


def run_new_listing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-page ids of both page sources that the seen-id ledger has not recorded for that marketplace."""
    inputs = Inputs(spark, tables_dir)
    return C.new_ids(candidate_ids(inputs.table("fetched_pages")), inputs.table("seen_codes"), KEY)


def latest_detail_pages(pages: DataFrame, source: str, ids: DataFrame) -> DataFrame:
    """For each id, its detail page with the latest ``fetched_at`` (ties: larger ``payload_id``).

    The choice is made on page metadata only, and the chosen ids are joined
    back to the pages.
    """
    meta = P.pages_of(pages, source, "detail").select("product_code", "fetched_at", "payload_id") \
        .join(ids.select("product_code").distinct(), "product_code", "left_semi")
    latest = meta.groupBy("product_code").agg(F.max(F.struct("fetched_at", "payload_id")).alias("m")) \
        .select(F.col("m.payload_id").alias("payload_id"))
    return P.pages_of(pages, source, "detail").join(latest, "payload_id", "left_semi")


def new_json_rows(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Detail rows of JSON-source ids that ``seen`` lacks, with the id as ``ledger_code``."""
    return json_rows_of(latest_detail_pages(pages, DOMAIN_JSON, C.new_ids(P.json_search_ids(pages), seen, ["product_code"]))) \
        .drop("payload_id")


def json_rows_of(chosen: DataFrame) -> DataFrame:
    """Rows of JSON detail pages, with their page's own id as ``ledger_code``."""
    return P.json_details_of(chosen).join(chosen.select("payload_id", F.col("product_code").alias("ledger_code")),
                                          "payload_id").select("payload_id", *P.JSON_DETAIL_COLUMNS, "ledger_code")


def new_html_rows(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Sold, fully parsed rows of HTML-source ids that ``seen`` lacks, with the id as ``ledger_code``."""
    new = C.new_ids(P.html_link_ids(pages), seen, ["product_code"])
    return html_rows_of(latest_detail_pages(pages, DOMAIN_HTML, new)).drop("payload_id")


def html_rows_of(chosen: DataFrame) -> DataFrame:
    """Sold, fully parsed rows of HTML detail pages, with the id as ``ledger_code``."""
    return P.html_details_of(chosen).where(F.col("product_state")) \
        .select("payload_id", *P.HTML_DETAIL_COLUMNS, F.col("store_code").alias("ledger_code"))


def _ingest_details(spark: SparkSession, tables_dir: str, out: str, domain: str, name: str,
                    new_rows: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Append new rows of one source, then record their ids.

    Every batch of rows keeps the ids it stands for.  A run takes these as seen, and records those that the ledger
    lacks, so a stop between the two writes neither repeats nor loses any.
    """
    raw = AppendTable(spark, f"{out}/{name}", schema_of(name), base=table_path(tables_dir, name))
    ledger = AppendTable(spark, f"{out}/seen_codes", schema_of("seen_codes"), base=table_path(tables_dir, "seen_codes"))

    def written() -> DataFrame:
        return read_folders(spark, raw.batches(), T.StructType([T.StructField("ledger_code", T.LongType())])) \
            .select(F.lit(domain).alias("product_domain"), F.col("ledger_code").alias("product_code"))

    seen = ledger.read().unionByName(written()).where(F.col("product_domain") == F.lit(domain))
    batch = raw.append(new_rows(Inputs(spark, tables_dir).table("fetched_pages"), seen), keep=["ledger_code"])
    ledger.append(C.new_ids(written(), ledger.read(), KEY))
    return read_folders(spark, [batch], raw.schema)


def run_ingest_json_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New JSON-source ids: extract their latest detail payload, append the rows, then record the ids.

    Ids whose payload is missing or invalid are not recorded, so a later run
    retries them.  Re-running on the same output folder appends nothing.
    """
    out = out_or_new(spark, out_dir, "ingest_json_source")
    return _ingest_details(spark, tables_dir, out, DOMAIN_JSON, "json_listings_raw", new_json_rows)


def run_ingest_html_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New HTML-source ids: append the sold, fully parsed rows of their latest page, then record those ids."""
    out = out_or_new(spark, out_dir, "ingest_html_source")
    return _ingest_details(spark, tables_dir, out, DOMAIN_HTML, "html_listings_raw", new_html_rows)


# ---------------------------------------------------------------- feed source

def attach_descriptions(pages: DataFrame, as_of: str) -> DataFrame:
    """Descriptions left-joined to recent feed items on ``product_code`` (descriptions first)."""
    return join_descriptions(P.html_meta_description(pages), P.json_category_feed(pages, as_of))


def join_descriptions(descriptions: DataFrame, items: DataFrame) -> DataFrame:
    desc = descriptions.select(F.col("payload_id").alias("desc_payload_id"), "product_code", "product_info")
    feed = items.withColumnRenamed("payload_id", "feed_payload_id")
    return desc.join(feed, "product_code", "left").select(
        "desc_payload_id", "feed_payload_id", "item_pos", "product_code", "product_title", "product_price",
        "product_info", "product_date", "product_store_code", "safety_pay", "product_state", "product_location")


def run_attach_feed_descriptions(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Feed descriptions joined to the feed items they describe."""
    return attach_descriptions(Inputs(spark, tables_dir).table("fetched_pages"), as_of_or_default(as_of))


FEED_PRODUCT_COLUMNS = ["product_code", "product_title", "product_price", "product_info", "product_date",
                        "product_store_code", "safety_pay", "product_state", "product_location"]


def new_feed_rows(pages: DataFrame, stored: DataFrame, as_of: str) -> DataFrame:
    """One described feed item for each code that ``stored`` lacks: the latest, then the smallest payload ids."""
    return new_described_rows(attach_descriptions(pages, as_of), stored)


def new_described_rows(described: DataFrame, stored: DataFrame) -> DataFrame:
    joined = insert_new(described.where(F.col("product_code").isNotNull()), stored, ["product_code"])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    order = [-F.timestamp_diff("MICROSECOND", epoch, F.col("product_date")), "feed_payload_id", "desc_payload_id",
             "item_pos"]
    return first_per_key(joined, ["product_code"], order).select(*FEED_PRODUCT_COLUMNS)


def run_ingest_feed_source(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Insert joined feed rows whose code is not yet in ``feed_products``; one row per new code.

    Per code the row with the latest date wins, then the smallest feed and
    description payload ids.  Stored codes keep their rows.
    """
    out = out_or_new(spark, out_dir, "ingest_feed_source")
    inputs = Inputs(spark, tables_dir)
    table = AppendTable(spark, f"{out}/feed_products", schema_of("feed_products"),
                        base=table_path(tables_dir, "feed_products"))
    new = new_feed_rows(inputs.table("fetched_pages"), table.read(), as_of_or_default(as_of))
    return spark.read.parquet(table.append(new))


def run_sold_transitions(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Codes still on sale in the raw feed table that the sold feed lists."""
    inputs = Inputs(spark, tables_dir)
    as_of = as_of_or_default(as_of)
    return C.sold_transitions(inputs.table("feed_products"),
                              P.json_sold_feed_ids(inputs.table("fetched_pages"), as_of), as_of)


def run_update_feed_sold_state(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Feed products with recent on-sale rows turned sold when the sold feed lists them, as a new snapshot."""
    out = out_or_new(spark, out_dir, "update_feed_sold_state")
    inputs = Inputs(spark, tables_dir)
    as_of = as_of_or_default(as_of)
    table = SnapshotTable(spark, f"{out}/feed_products")
    # A later run goes on from what the last one left, so sold never turns back.
    stored = table.read() if table.current_path() else inputs.table("feed_products")
    updated = C.update_feed_sold_state(stored, P.json_sold_feed_ids(inputs.table("fetched_pages"), as_of), as_of)
    return spark.read.parquet(table.write(updated))


# ---------------------------------------------------------------- next crawl

def open_listings(inputs: Inputs, as_of: str) -> DataFrame:
    """Listings that no table has yet: unseen ids of both page sources, and recent feed items without a product row."""
    pages = inputs.table("fetched_pages")
    items = P.json_category_feed(pages, as_of).select("product_code").where("product_code is not null").distinct()
    return C.new_ids(candidate_ids(pages), inputs.table("seen_codes"), KEY).select(*KEY).unionByName(
        insert_new(items, inputs.table("feed_products"), ["product_code"])
        .select(F.lit(DOMAIN_FEED).alias("product_domain"), "product_code"))


def run_plan_next_fetch(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Listing pages to fetch next: ``new`` ones, those whose latest page ``failed`` to give a row, and ``unsold`` ones.

    Only HTML-source listings are fetched again while unsold, as they are stored once sold.  The latest page of each
    listing is chosen by its time and id; only chosen pages are then read.
    """
    inputs = Inputs(spark, tables_dir)
    pages = inputs.table("fetched_pages")
    details = pages.where(F.col("kind") == F.when(F.col("source") == F.lit(DOMAIN_FEED), "description").otherwise("detail")) \
        .select(F.col("source").alias("product_domain"), "product_code", F.struct("fetched_at", "payload_id").alias("page"))
    latest = details.groupBy(*KEY).agg(F.max("page").alias("page"))
    staged = attempt_dir(out_or_new(spark, out_dir, "plan_next_fetch"))
    open_listings(inputs, as_of_or_default(as_of)).join(latest, KEY, "left").select(*KEY, "page.*").write.parquet(staged)
    listings = spark.read.parquet(staged)
    chosen = pages.join(listings.select("payload_id"), "payload_id", "left_semi")
    ready = P.json_listing_details(chosen).select("payload_id", F.lit(True).alias("ready")) \
        .unionByName(P.html_listing_details(chosen).select("payload_id", F.col("product_state").alias("ready"))) \
        .unionByName(P.html_meta_description(chosen).select("payload_id", F.lit(True).alias("ready")))
    reason = F.when(F.col("payload_id").isNull(), "new").when(F.col("ready").isNull(), "failed").when(~F.col("ready"), "unsold")
    return listings.join(ready, "payload_id", "left").select(*KEY, reason.alias("reason"), F.col("fetched_at").alias("last_fetched_at")) \
        .where("reason is not null")


# ---------------------------------------------------------------- conform

def _added_listings(spark: SparkSession, tables_dir: str, out: str, with_base: bool = True) -> AppendTable:
    base = table_path(tables_dir, "listing_master") if with_base else None
    return AppendTable(spark, f"{out}/listing_master", schema_of("listing_master"), base=base)


def run_conform_json_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON-source rows as canonical listings; codes not in the canonical table are inserted."""
    out = out_or_new(spark, out_dir, "conform_json_source")
    inputs = Inputs(spark, tables_dir)
    rows = C.conform_json_source(inputs.table("json_listings_raw"))
    staged = attempt_dir(f"{out}/conformed")
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    table = _added_listings(spark, tables_dir, out)
    table.append(insert_new(rows, table.read(), KEY))
    return rows


def run_conform_html_source(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Today's HTML-source rows as canonical listings; a run appends only keys that earlier runs did not."""
    out = out_or_new(spark, out_dir, "conform_html_source")
    rows = C.conform_html_source(Inputs(spark, tables_dir).table("html_listings_raw"), as_of_or_default(as_of))
    staged = attempt_dir(f"{out}/conformed")
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    table = _added_listings(spark, tables_dir, out, with_base=False)
    table.append(insert_new(rows, table.read(), KEY))
    return rows


def run_conform_feed_source(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Canonical feed listings after inserting recent new codes and carrying sold states, as a new snapshot."""
    out = out_or_new(spark, out_dir, "conform_feed_source")
    inputs = Inputs(spark, tables_dir)
    table = SnapshotTable(spark, f"{out}/listing_master")
    master = table.read() if table.current_path() else inputs.table("listing_master")
    feed = C.conform_feed_source(master, inputs.table("feed_products"), as_of_or_default(as_of))
    others = master.where(F.col("product_domain") != F.lit(DOMAIN_FEED))
    return spark.read.parquet(table.write(others.unionByName(feed))).where(F.col("product_domain") == F.lit(DOMAIN_FEED))


def run_sync_sold_state(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Canonical feed listings that the raw feed table now shows as sold."""
    inputs = Inputs(spark, tables_dir)
    return C.sync_sold_state(inputs.table("listing_master"), inputs.table("feed_products"), as_of_or_default(as_of))


def run_upsert_canonical_listings(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Canonical table merged with the three conformed sources (stored keys win), as a new snapshot."""
    out = out_or_new(spark, out_dir, "upsert_canonical_listings")
    inputs = Inputs(spark, tables_dir)
    as_of = as_of_or_default(as_of)
    table = SnapshotTable(spark, f"{out}/listing_master")
    master = table.read() if table.current_path() else inputs.table("listing_master")
    merged = C.upsert_listings(master,
                               C.conform_json_source(inputs.table("json_listings_raw")),
                               C.conform_html_source(inputs.table("html_listings_raw"), as_of),
                               C.recent_feed_listings(inputs.table("feed_products"), as_of))
    return spark.read.parquet(table.write(merged)).select(*LISTING_COLUMNS)


# ---------------------------------------------------------------- canonical reports

def run_dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per listing and marketplace, independent of scan order."""
    return C.dedup_listings(Inputs(spark, tables_dir).table("listing_master"))


def run_cross_domain_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids used by more than one marketplace."""
    return C.cross_domain_collisions(Inputs(spark, tables_dir).table("listing_master"))


def run_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings and distinct sold listings per marketplace and day."""
    lm = Inputs(spark, tables_dir).table("listing_master").where(F.col("product_date").isNotNull())
    per_code = (lm.groupBy("product_domain", F.to_date("product_date").alias("day"), "product_code")
                .agg(F.max(F.col("product_state").cast("int")).alias("sold")))
    return (per_code.groupBy("product_domain", "day")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.sum(F.coalesce(F.col("sold"), F.lit(0))).cast("bigint").alias("n_sold")))


def run_approx_distinct_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per marketplace and day, for large histories.

    A sketch is off by more than 5 % for some small groups, so keys are counted in two steps instead,
    each of which aggregates before its shuffle.
    """
    return run_listings_per_day(spark, tables_dir) \
        .select("product_domain", "day", F.col("n_listings").cast("double").alias("approx_listings"))


# ---------------------------------------------------------------- source quality reports

def run_feed_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed products read more than once with different prices: how far the price moved and whether it sold.

    Re-reads carry no read time, so the report is order-free: per product
    code, the number of reads, of distinct prices, the highest and lowest
    price, the drop from highest to lowest as a share of the highest, and
    whether any read shows it sold.  One partial aggregation per code; a code
    read very often is reduced map-side.
    """
    feed = Inputs(spark, tables_dir).table("feed_products").where(F.col("product_price").isNotNull())
    per_code = feed.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_distinct("product_price").alias("n_prices"),
        F.max("product_price").alias("max_price"),
        F.min("product_price").alias("min_price"),
        F.max(F.coalesce(F.col("product_state") == F.lit(P.SOLD_LABEL), F.lit(False))).alias("sold"))
    drop = F.when(F.col("max_price") > 0,
                  (F.col("max_price") - F.col("min_price")).cast("double") / F.col("max_price").cast("double"))
    return (per_code.where(F.col("n_prices") > 1)
            .select("product_code", "n_reads", "n_prices", "max_price", "min_price", drop.alias("drop_share"), "sold"))


def run_seller_listing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct listings and sold listings per feed seller, with the seller's share of all rows.

    Sellers are aggregated partially before the shuffle (one dealer may hold a
    large share of the rows); the table total is one scalar.
    """
    feed = Inputs(spark, tables_dir).table("feed_products")
    per_code = feed.groupBy("product_store_code", "product_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce(F.col("product_state") == F.lit(P.SOLD_LABEL), F.lit(False))).alias("sold"))
    per_seller = per_code.groupBy("product_store_code").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_listings"),
        F.sum(F.col("sold").cast("long")).alias("n_sold"))
    total = feed.count()
    share = F.col("n_rows").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_seller.select("product_store_code", "n_rows", "n_listings", "n_sold", share.alias("row_share"))


UNIT_LOSS_BELOW = 1000
"""HTML-source prices under this many won are read as having lost the ten-thousand (만) unit."""


def run_html_price_unit_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML-source rows whose price looks like a count of ten-thousands (``35만원`` stored as 35).

    The extraction keeps such prices as they are; this quarantine report lists
    them with the price they would have with the unit applied.
    """
    raw = Inputs(spark, tables_dir).table("html_listings_raw")
    price = F.col("price")
    return (raw.where((price > 0) & (price < F.lit(UNIT_LOSS_BELOW)))
            .select("store_code", "title", "price", (price * F.lit(10_000)).alias("implied_price"),
                    "crawl_time", "product_state"))
