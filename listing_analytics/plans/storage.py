"""Upkeep of stored tables: raw tables divided by day, and the erasure of one seller."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..functions.json_text import without_items
from ..functions.text import parse_ntz
from ..operators.classify import classify_models
from ..operators.cleaning import clean_listings
from ..operators.quantiles import price_bounds, trim_outliers
from ..sources import payloads as P
from ..sources.tables import SnapshotTable, schema_of, table_path, write_marker
from .context import Inputs, attempt_dir, out_or_new

# ---------------------------------------------------------------- raw tables by day

RAW_TABLES = {"json_listings_raw": (DOMAIN_JSON, "store_code"), "html_listings_raw": (DOMAIN_HTML, "store_code"),
              "feed_products": (DOMAIN_FEED, "product_code")}
"""Marketplace and listing id of each raw table."""


def listing_time(name: str) -> F.Column:
    """When a row of a raw table was listed or, for pages without a date, read."""
    return {"json_listings_raw": F.col("update_time"), "feed_products": F.col("product_date"),
            "html_listings_raw": parse_ntz(F.col("crawl_time"), "yyyy-MM-dd-HH:mm")}[name]


def write_by_day(table: SnapshotTable, rows: DataFrame, time: F.Column) -> str:
    """Replace ``table`` by ``rows``, with one folder for each day of ``time`` and one for rows without a day.

    Rows of a day are brought together first, so that it gets few files; Spark splits a day that is much larger than others.
    """
    return table.write(rows.withColumn("day", F.to_date(time)).hint("rebalance", F.col("day")), partition_by=["day"])


def read_days(spark: SparkSession, folder: str, name: str, since: str | None = None) -> DataFrame:
    """Rows of a raw table that :func:`write_by_day` wrote, with their ``day``.

    With ``since`` (``yyyy-MM-dd``), only the folders of that day and later ones are read.
    """
    rows = spark.read.schema(T.StructType([*schema_of(name).fields, T.StructField("day", T.DateType())])).parquet(folder)
    return rows.where(F.col("day") >= F.lit(since).cast("date")) if since else rows


def run_partition_raw_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the three raw tables divided by day; return the rows and distinct listings of each marketplace and day.

    Each table is a snapshot, so a run that fails leaves the earlier one in use.
    """
    out = out_or_new(spark, out_dir, "partition_raw_by_day")
    inputs = Inputs(spark, tables_dir)
    counts = []
    for name, (domain, code) in RAW_TABLES.items():
        folder = write_by_day(SnapshotTable(spark, f"{out}/{name}"), inputs.table(name), listing_time(name))
        per_listing = read_days(spark, folder, name).groupBy("day", code).agg(F.count("*").alias("n"))
        counts.append(per_listing.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(code).alias("n_listings"))
                      .select(F.lit(domain).alias("product_domain"), "day", "n_rows", "n_listings"))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- erasure

@F.pandas_udf(T.StringType())
def _without_feed_items(bodies: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([without_items(body, ["data", "items"], set(at)) for body, at in zip(bodies, places)], dtype=object)


def run_erase_seller(spark: SparkSession, tables_dir: str, seller: int = 48213377, out_dir: str | None = None) -> DataFrame:
    """Write all tables without the listings of one feed seller; return what was removed from each.

    Feed pages lose the seller's items only, unless their body can't be read: as the seller may be in it, such a page goes.
    Cleaned and labelled listings and the trimmed model prices are worked out anew from the listings that are left.

    All tables of a run lie in one folder and come into use together, once the last one is written.  A later run with
    the same ``out_dir`` goes on from them.
    """
    out = out_or_new(spark, out_dir, "erase_seller")
    erased = SnapshotTable(spark, f"{out}/tables")
    source = erased.current_path() or tables_dir
    target, stage = erased.next_path(), attempt_dir(f"{out}/found")
    stored = Inputs(spark, source)
    rules = Inputs(spark, tables_dir).rules
    products, pages = stored.table("feed_products"), stored.table("fetched_pages")

    P.feed_page_items(pages).write.parquet(f"{stage}/pages")
    found = spark.read.parquet(f"{stage}/pages")
    items = found.select("payload_id", F.posexplode("items").alias("place", "item")).select("payload_id", "place", "item.*")
    theirs = F.col("product_store_code").eqNullSafe(F.lit(seller))
    products.where(theirs).select("product_code").unionByName(items.where(theirs).select("product_code")) \
        .where("product_code is not null").distinct().write.parquet(f"{stage}/codes")
    codes = spark.read.parquet(f"{stage}/codes")
    items.join(codes.withColumn("known", F.lit(True)), "product_code", "left").where(theirs | F.col("known")) \
        .groupBy("payload_id").agg(F.collect_list("place").alias("places")).write.parquet(f"{stage}/cuts")
    cuts = spark.read.parquet(f"{stage}/cuts")

    ours = F.col("product_domain").eqNullSafe(F.lit(DOMAIN_FEED))
    master = stored.table("listing_master")
    described = F.col("source").eqNullSafe(F.lit(DOMAIN_FEED)) & F.col("kind").eqNullSafe(F.lit("description"))
    touched = found.where("not valid").select("payload_id").unionByName(cuts.select("payload_id"))
    whole = pages.join(touched, "payload_id", "left_anti")
    kept = {
        "feed_products": products.where(~theirs).join(codes, "product_code", "left_anti"),
        "feed_reads": stored.table("feed_reads").join(codes, "product_code", "left_anti"),
        "listing_master": master.where(~ours).unionByName(master.where(ours).join(codes, "product_code", "left_anti")),
        "fetched_pages": whole.where(~described)
        .unionByName(whole.where(described).join(codes, "product_code", "left_anti"))
        .unionByName(pages.join(cuts, "payload_id").withColumn("body", _without_feed_items("body", "places")).drop("places")),
    }
    for name, rows in kept.items():
        rows.select(*schema_of(name).names).write.parquet(table_path(target, name))
    new = Inputs(spark, target)
    clean_listings(new.table("listing_master"), rules).write.parquet(table_path(target, "cleaned"))
    classify_models(spark.read.parquet(table_path(target, "cleaned")), rules).write.parquet(table_path(target, "labelled"))
    labelled = spark.read.parquet(table_path(target, "labelled"))
    trim_outliers(labelled, price_bounds(labelled)).write.parquet(table_path(target, "trimmed"))

    report = []
    for name in kept:
        left = new.table(name).count()
        report.append((name, stored.table(name).count() - left, cuts.count() if name == "fetched_pages" else 0, left))
    write_marker(spark, f"{target}/_SUCCESS")
    return spark.createDataFrame(report, "table_name string, n_removed long, n_changed long, n_left long")
