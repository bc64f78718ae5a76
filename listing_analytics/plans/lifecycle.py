"""What happens to listings over time: days until they sell, names that change with the rules, rows that got lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..functions.rules import TITLE_REPLACE, RuleBook, load_rules, replace_in_order
from ..functions.text import TITLE_KEEP, keep_characters, parse_ntz
from ..operators.classify import LABELLED_COLUMNS, classify_models, has_model, model_of
from ..operators.cleaning import CleaningParams, clean_listings
from ..sources.payloads import SOLD_LABEL
from ..sources.tables import SnapshotTable
from .context import Inputs, attempt_dir, out_or_new

MODEL = "phone_model_name"
HOUR = 3_600_000_000
DAY = 24 * HOUR
"""In microseconds."""


# ---------------------------------------------------------------- time on sale

def sale_times(reads: DataFrame) -> DataFrame:
    """``product_code, waited``: microseconds from the first reading of a product to the first that shows it sold.

    Null if no reading does.  Products that were sold when first read are left out.  One aggregate, which
    reduces a product that is read very often before the shuffle.
    """
    sold_at = F.min(F.when(F.col("product_state") == F.lit(SOLD_LABEL), F.col("fetched_at")))
    return reads.groupBy("product_code").agg(F.min("fetched_at").alias("start"), sold_at.alias("sale")) \
        .select("product_code", F.timestamp_diff("MICROSECOND", F.col("start"), F.col("sale")).alias("waited")) \
        .where(F.col("waited").isNull() | (F.col("waited") > 0))


def median_by_hours(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of microseconds per ``key``, as ``key, median``.

    Rows are first counted by hour.  Only the hours that hold the middle ranks are then sorted, so no task sorts
    all rows of a key.
    """
    rows = rows.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / HOUR).alias("hour"))
    by_hour = Window.partitionBy(key).orderBy("hour")
    hours = rows.groupBy(key, "hour").agg(F.count("*").alias("n")) \
        .withColumn("end", F.sum("n").over(by_hour)).withColumn("all", F.sum("n").over(Window.partitionBy(key))) \
        .select(key, "hour", (F.col("end") - F.col("n")).alias("begin"), "end",
                F.expr("(all - 1) div 2").alias("low"), F.expr("all div 2").alias("high")) \
        .where("begin <= high and low < end")
    rank = F.col("begin") + F.row_number().over(Window.partitionBy(key, "hour").orderBy(value)) - 1
    return rows.join(hours, [key, "hour"]).withColumn("rank", rank).where(F.col("rank").isin(F.col("low"), F.col("high"))) \
        .groupBy(key).agg(F.avg(value).alias("median"))


def run_days_to_sale_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of each phone model read while on sale, how many sold, and the median days until then."""
    inputs = Inputs(spark, tables_dir)
    master = inputs.table("listing_master").where(F.col("product_domain") == F.lit(DOMAIN_FEED))
    names = classify_models(clean_listings(master, inputs.rules, CleaningParams(require_sold=False)), inputs.rules) \
        .select("product_code", MODEL).where(F.col(MODEL).isNotNull()).distinct()
    rows = sale_times(inputs.table("feed_reads")).join(names, "product_code")
    counts = rows.groupBy(MODEL).agg(F.count("*").alias("n_listings"), F.count("waited").alias("n_sold"))
    return counts.join(median_by_hours(rows, MODEL, "waited"), MODEL, "left") \
        .select(MODEL, "n_listings", "n_sold", (F.col("median") / DAY).alias("median_days"))


# ---------------------------------------------------------------- corrected rules

def corrected_rules(rules: DataFrame, pattern: str, label: str) -> RuleBook:
    """The rules with a new label for every title replacement of exactly this pattern."""
    hit = (F.col("rule_set") == F.lit(TITLE_REPLACE)) & (F.col("pattern") == F.lit(pattern))
    return load_rules(rules.withColumn("label", F.when(hit, F.lit(label)).otherwise(F.col("label"))))


def relabelled(listings: DataFrame, old: RuleBook, new: RuleBook) -> DataFrame:
    """Cleaned listings with their model names by two rule books, in one pass.

    The books may differ in title replacements and model patterns.  ``old_name`` and ``new_name`` are null where nothing
    matches; ``matched`` tells whether a pattern of the new book does.  Titles are cleaned by the new book.
    """
    rows = clean_listings(listings.withColumn("raw_title", F.col("product_title")), new) \
        .where("product_code is not null and product_title is not null and product_price is not null and product_date is not null")
    before = replace_in_order(keep_characters(F.lower("raw_title"), TITLE_KEEP), old.pairs(TITLE_REPLACE))
    brand = F.col("product_model")
    return rows.select("product_domain", "product_code", "product_title", "product_price", "product_date",
                       model_of(before, brand, old).alias("old_name"), model_of(F.col("product_title"), brand, new).alias("new_name"),
                       has_model(F.replace("product_title", F.lit(" "), F.lit("")), brand, new).alias("matched"))


def run_relabel_after_rule_change(spark: SparkSession, tables_dir: str, pattern: str = "ultra", label: str = "울트라",
                                  out_dir: str | None = None) -> DataFrame:
    """Listings whose phone model changes when the title replacement of ``pattern`` becomes ``label``.

    The labelled table is written anew with the corrected names.
    """
    out = out_or_new(spark, out_dir, "relabel_after_rule_change")
    inputs = Inputs(spark, tables_dir)
    both = attempt_dir(f"{out}/both_names")
    relabelled(inputs.table("listing_master"), inputs.rules, corrected_rules(inputs.table("model_rules"), pattern, label)) \
        .write.parquet(both)
    rows = spark.read.parquet(both)
    SnapshotTable(spark, f"{out}/labelled").write(
        rows.where("matched").withColumnRenamed("new_name", MODEL).select(*LABELLED_COLUMNS))
    return rows.where(~F.col("old_name").eqNullSafe(F.col("new_name"))) \
        .select("product_domain", "product_code", "product_title", "product_price", "old_name", "new_name")


# ---------------------------------------------------------------- lost rows

def run_reconcile_raw_and_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids that only the raw tables or only the canonical table has, with their rows and latest date.

    Both sides are put together and counted by key in one aggregate, which reduces repeats before the shuffle.
    """
    inputs = Inputs(spark, tables_dir)

    def side(rows: DataFrame, domain: str | None, code: str, date: F.Column, raw: int) -> DataFrame:
        return rows.select(F.lit(domain).alias("product_domain") if domain else F.col("product_domain"),
                           F.col(code).alias("product_code"), date.alias("date"), F.lit(raw).alias("raw"))

    rows = side(inputs.table("json_listings_raw"), DOMAIN_JSON, "store_code", F.col("update_time"), 1) \
        .unionByName(side(inputs.table("html_listings_raw"), DOMAIN_HTML, "store_code",
                          parse_ntz(F.col("crawl_time"), "yyyy-MM-dd-HH:mm"), 1)) \
        .unionByName(side(inputs.table("feed_products"), DOMAIN_FEED, "product_code", F.col("product_date"), 1)) \
        .unionByName(side(inputs.table("listing_master").where(F.col("product_domain").isin(DOMAIN_JSON, DOMAIN_HTML, DOMAIN_FEED)),
                          None, "product_code", F.col("product_date"), 0))
    return rows.where("product_code is not null").groupBy("product_domain", "product_code") \
        .agg(F.min("raw").alias("least"), F.max("raw").alias("most"), F.count("*").alias("n_rows"), F.max("date").alias("last_date")) \
        .where("least = most") \
        .select("product_domain", "product_code", F.when(F.col("most") == 1, "raw_only").otherwise("canonical_only").alias("side"),
                "n_rows", "last_date")
