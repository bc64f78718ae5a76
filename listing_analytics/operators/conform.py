"""Conforming the three sources to canonical listings and reconciling sale states.

Canonical listings are keyed by ``(product_domain, product_code)``; the same
id may exist on two marketplaces.  Repeated ids of one source collapse to the
earliest row (ties by the remaining columns), so results never depend on scan
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..functions.text import parse_ntz
from ..sources.payloads import ON_SALE_LABEL, SOLD_LABEL, since
from ..sources.tables import LISTING_COLUMNS, insert_new
from .dedup import first_per_key

KEY = ["product_domain", "product_code"]
ROW_ORDER = ["product_date", "product_title", "product_price", "product_info", "product_location"]


def one_per_code(rows: DataFrame) -> DataFrame:
    """One canonical row per listing id: earliest date, then smallest title, price, info, location."""
    return first_per_key(rows, ["product_code"], ROW_ORDER).select(*LISTING_COLUMNS)


def conform_json_source(raw: DataFrame) -> DataFrame:
    """JSON-source raw rows as canonical listings (always sold), one per id; null ids dropped."""
    rows = raw.where(F.col("store_code").isNotNull()).select(
        F.col("store_code").alias("product_code"), F.lit(DOMAIN_JSON).alias("product_domain"),
        F.col("title").alias("product_title"), F.col("price").alias("product_price"),
        F.col("content").alias("product_info"), F.col("update_time").alias("product_date"),
        F.lit(True).alias("product_state"), F.col("location").alias("product_location"))
    return one_per_code(rows)


def midnight_of(as_of: str) -> Column:
    return F.to_date(F.lit(as_of).cast("timestamp_ntz")).cast("timestamp_ntz")


def conform_html_source(raw: DataFrame, as_of: str) -> DataFrame:
    """HTML-source rows crawled since midnight of ``as_of``'s day, as canonical listings, one per id."""
    rows = raw.select(
        F.col("store_code").alias("product_code"), F.lit(DOMAIN_HTML).alias("product_domain"),
        F.col("title").alias("product_title"), F.col("price").alias("product_price"),
        F.col("content").alias("product_info"),
        parse_ntz(F.col("crawl_time"), "yyyy-MM-dd-HH:mm").alias("product_date"),
        "product_state", F.col("location").alias("product_location"))
    return one_per_code(rows.where(F.col("product_date") >= midnight_of(as_of)))


def after(as_of: str, days: int) -> Column:
    """Rows dated strictly after ``as_of - days`` (table reads exclude the cutoff itself)."""
    return F.col("product_date") > since(as_of, days)


def decode_feed_state(col: Column) -> Column:
    return F.when(col == F.lit(SOLD_LABEL), F.lit(True)).when(col == F.lit(ON_SALE_LABEL), F.lit(False))


def recent_feed_listings(raw: DataFrame, as_of: str, days: int = 4) -> DataFrame:
    """Feed products dated after ``as_of - days`` as canonical listings, one per code; unknown states dropped."""
    rows = raw.where(after(as_of, days)).select(
        "product_code", F.lit(DOMAIN_FEED).alias("product_domain"), "product_title", "product_price",
        "product_info", "product_date", decode_feed_state(F.col("product_state")).alias("product_state"),
        "product_location").where(F.col("product_state").isNotNull() & F.col("product_code").isNotNull())
    return one_per_code(rows)


def sold_codes_since(raw_feed: DataFrame, as_of: str, days: int) -> DataFrame:
    """Distinct codes with a sold feed row dated after ``as_of - days``."""
    return (raw_feed.where((F.col("product_state") == F.lit(SOLD_LABEL)) & after(as_of, days))
            .select("product_code").distinct())


def sync_sold_state(master: DataFrame, raw_feed: DataFrame, as_of: str, days: int = 21) -> DataFrame:
    """Codes of unsold canonical feed listings (recent) whose raw feed rows (recent) now say sold."""
    open_rows = master.where((F.col("product_domain") == F.lit(DOMAIN_FEED))
                             & (F.col("product_state") == F.lit(False)) & after(as_of, days))
    return open_rows.select("product_code").distinct() \
        .join(sold_codes_since(raw_feed, as_of, days), "product_code", "left_semi")


def mark_sold(rows: DataFrame, sold_codes: DataFrame, as_of: str, days: int) -> DataFrame:
    """Set ``product_state`` true on recent unsold rows whose code is in ``sold_codes``; never the reverse.
    """
    codes = sold_codes.select("product_code").distinct().withColumn("_sold", F.lit(True))
    flagged = rows.join(codes, "product_code", "left")
    change = (F.col("product_state") == F.lit(False)) & after(as_of, days) & F.coalesce(F.col("_sold"), F.lit(False))
    return flagged.withColumn("product_state", F.when(change, F.lit(True)).otherwise(F.col("product_state"))) \
        .select(*rows.columns)


def conform_feed_source(master: DataFrame, raw_feed: DataFrame, as_of: str,
                        insert_days: int = 4, sync_days: int = 21) -> DataFrame:
    """Feed listings of the canonical table after inserting new recent codes and carrying sold states.

    New codes get one row each; stored rows win.  Afterwards every unsold row
    dated after ``as_of - sync_days`` whose code has a recent sold raw row
    becomes sold.  Re-running on the result changes nothing.
    """
    stored = master.where(F.col("product_domain") == F.lit(DOMAIN_FEED)).select(*LISTING_COLUMNS)
    new = insert_new(recent_feed_listings(raw_feed, as_of, insert_days), stored, ["product_code"]) \
        .select(*LISTING_COLUMNS)
    return mark_sold(stored.unionByName(new), sold_codes_since(raw_feed, as_of, sync_days), as_of, sync_days)


def upsert_listings(master: DataFrame, *new_sources: DataFrame) -> DataFrame:
    """Canonical table plus new rows whose ``(domain, code)`` is not stored yet; stored rows unchanged."""
    new = None
    for src in new_sources:
        src = src.select(*LISTING_COLUMNS)
        new = src if new is None else new.unionByName(src)
    stored = master.select(*LISTING_COLUMNS)
    if new is None:
        return stored
    added = insert_new(new, stored, KEY).select(*LISTING_COLUMNS)
    return stored.unionByName(added)


def dedup_listings(master: DataFrame) -> DataFrame:
    """One row per ``(domain, code)``: earliest date, then smallest title, price, info, location, state."""
    return first_per_key(master, KEY, ROW_ORDER + ["product_state"]).select(*LISTING_COLUMNS)


def cross_domain_collisions(master: DataFrame) -> DataFrame:
    """Listing ids used by at least two marketplaces, with the number of domains and rows."""
    per_pair = master.groupBy("product_code", "product_domain").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("product_code")
            .agg(F.count(F.lit(1)).cast("int").alias("n_domains"), F.sum("n").alias("n_rows"))
            .where(F.col("n_domains") >= 2))


def new_ids(candidates: DataFrame, ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate keys absent from the ledger (ledger repeats do not matter).
    """
    return insert_new(candidates.select(*keys).distinct(), ledger, keys)


def update_feed_sold_state(raw_feed: DataFrame, sold_ids: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Every feed product row; recent on-sale rows listed in the sold feed become sold.
    """
    ids = sold_ids.select("product_code").distinct().withColumn("_sold", F.lit(True))
    flagged = raw_feed.join(ids, "product_code", "left")
    change = (F.col("product_state") == F.lit(ON_SALE_LABEL)) & after(as_of, days) \
        & F.coalesce(F.col("_sold"), F.lit(False))
    return flagged.withColumn("product_state", F.when(change, F.lit(SOLD_LABEL)).otherwise(F.col("product_state"))) \
        .select(*raw_feed.columns)


def sold_transitions(raw_feed: DataFrame, sold_ids: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Distinct codes still on sale (recent) in the raw feed table but listed in the sold feed."""
    on_sale = raw_feed.where((F.col("product_state") == F.lit(ON_SALE_LABEL)) & after(as_of, days))
    return on_sale.select("product_code").distinct().join(sold_ids.select("product_code"), "product_code", "left_semi")
