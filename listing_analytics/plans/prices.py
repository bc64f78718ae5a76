"""Cleaning, model labelling, price bounds and the reports built on them.

The flagship job (:func:`run_trim_model_prices`) answers *what does each phone
model sell for once outliers are removed*: canonical listings are cleaned and
labelled in one narrow stage, the labelled rows are written once, and from
them one aggregate computes per-model bounds that are broadcast back to trim
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DOMAIN_HTML
from ..functions.text import parse_ntz
from ..operators.classify import LABELLED_COLUMNS, classify_brand, classify_models, label_models
from ..operators.cleaning import CLEANED_COLUMNS, CleaningParams, clean_listings, cleaning_rejects
from ..operators.dedup import first_per_key
from ..operators.quantiles import (exact_quantiles, median_summary, price_bounds,
                                   quantiles_from_counts, split_by_bounds, trim_outliers, value_counts)
from ..sources.tables import LISTING_COLUMNS, AppendTable, SnapshotTable, insert_new
from .context import Inputs, attempt_dir, out_or_new

KEY = ["product_domain", "product_code"]


def cleaned_rows(inputs: Inputs, params: CleaningParams = CleaningParams()) -> DataFrame:
    return clean_listings(inputs.table("listing_master"), inputs.rules, params)


def labelled_rows(inputs: Inputs) -> DataFrame:
    return classify_models(cleaned_rows(inputs), inputs.rules)


def _insert_by_key(spark: SparkSession, rows: DataFrame, table_dir: str, order: list[str]) -> None:
    """Insert one row per new key into a keyed table; keys already stored keep their row."""
    table = AppendTable(spark, table_dir, rows.schema)
    # Stored keys are dropped first, so that only new rows are compared with each other.
    table.append(first_per_key(insert_new(rows, table.read(), KEY), KEY, order))


def _staged(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` once and read them back, so the insert and the caller share one computation."""
    path = attempt_dir(path)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def run_clean_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned listings (repeats kept); new keys are inserted into the cleaned table."""
    out = out_or_new(spark, out_dir, "clean_listings")
    cleaned = _staged(spark, cleaned_rows(Inputs(spark, tables_dir)), f"{out}/run_rows")
    _insert_by_key(spark, cleaned, f"{out}/cleaned", ["product_date"])
    return cleaned.select(*CLEANED_COLUMNS)


def run_classify_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand of every raw canonical title, by keyword rules, before any text cleaning."""
    inputs = Inputs(spark, tables_dir)
    return classify_brand(inputs.table("listing_master"), inputs.rules)


def run_classify_listing_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned listings with a phone model name; new keys are inserted into the labelled table."""
    out = out_or_new(spark, out_dir, "classify_listing_models")
    labelled = _staged(spark, labelled_rows(Inputs(spark, tables_dir)), f"{out}/run_rows")
    _insert_by_key(spark, labelled, f"{out}/labelled", ["product_date"])
    return labelled.select(*LABELLED_COLUMNS)


def _labelled_checkpoint(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Write the labelled rows once; bounds and trimming both read this copy."""
    return _staged(spark, labelled_rows(inputs), f"{out}/labelled_rows")


def run_model_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 5th and 95th price percentiles per phone model."""
    return price_bounds(labelled_rows(Inputs(spark, tables_dir)))


def run_approx_model_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5th and 95th percentiles per phone model for large histories.

    Rows are first reduced to counts of distinct prices, whose number the price band bounds.  From
    these the exact percentiles cost no more than a sketch, so they are returned.
    """
    return price_bounds(labelled_rows(Inputs(spark, tables_dir)))


def trimmed_rows(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    labelled = _labelled_checkpoint(spark, inputs, out)
    return trim_outliers(labelled, price_bounds(labelled))


def run_trim_model_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: labelled listings priced within their model's 5th to 95th percentile.

    The trimmed table is replaced as a whole by a new snapshot; the result is
    read back from it.
    """
    out = out_or_new(spark, out_dir, "trim_model_prices")
    trimmed = trimmed_rows(spark, Inputs(spark, tables_dir), out)
    table = SnapshotTable(spark, f"{out}/trimmed")
    return spark.read.parquet(table.write(trimmed)).select(*LABELLED_COLUMNS)


def _trimmed_for_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed rows for the reports, which do not replace the trimmed table.

    The labelled rows (six narrow columns) are written once to a new run
    folder under the work folder: the bounds and the trimming both read that
    copy, so the listings are cleaned and labelled in one pass, not two.
    """
    labelled = _labelled_checkpoint(spark, Inputs(spark, tables_dir), out_or_new(spark, None, "price_reports"))
    return trim_outliers(labelled, price_bounds(labelled))


def run_model_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, minimum, median and maximum trimmed price per phone model."""
    s = median_summary(_trimmed_for_report(spark, tables_dir), ["phone_model_name"])
    return s.select("phone_model_name", "n_rows", "min_price", "median_price", "max_price")


def run_trimmed_price_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled rows dropped as price outliers, with their model's bounds and the side they fall on."""
    out = out_or_new(spark, out_dir, "trimmed_price_outliers")
    labelled = _labelled_checkpoint(spark, Inputs(spark, tables_dir), out)
    flagged = split_by_bounds(labelled, price_bounds(labelled)).where(F.col("side").isNotNull())
    return flagged.select(*LABELLED_COLUMNS, "lower", "upper", "side")


def run_cleaning_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every canonical row the cleaning drops, with the first rule it fails, written to a quarantine table."""
    out = out_or_new(spark, out_dir, "cleaning_rejects")
    inputs = Inputs(spark, tables_dir)
    rejects = cleaning_rejects(inputs.table("listing_master"), inputs.rules)
    path = attempt_dir(f"{out}/quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*LISTING_COLUMNS, "reason")


def run_rule_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per brand and how many of them the model rules label."""
    inputs = Inputs(spark, tables_dir)
    flagged = label_models(cleaned_rows(inputs), inputs.rules)
    return (flagged.groupBy("product_model")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("labelled").cast("long")).alias("n_labelled"))
            .withColumn("n_unlabelled", F.col("n_rows") - F.col("n_labelled")))


def run_sell_through_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings per model that sold, cleaning sold and unsold rows alike."""
    inputs = Inputs(spark, tables_dir)
    cleaned = clean_listings(inputs.table("listing_master"), inputs.rules, CleaningParams(require_sold=False))
    labelled = classify_models(cleaned, inputs.rules, keep_columns=True)
    return (labelled.groupBy("phone_model_name")
            .agg(F.count(F.lit(1)).alias("n_listed"),
                 F.sum(F.col("product_state").cast("long")).alias("n_sold"))
            .withColumn("n_sold", F.coalesce("n_sold", F.lit(0)))
            .withColumn("sold_share", F.col("n_sold") / F.col("n_listed")))


def run_weekly_model_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median trimmed price per model and calendar week (weeks start on Monday)."""
    trimmed = _trimmed_for_report(spark, tables_dir)
    day = F.to_date("product_date")
    week = F.date_sub(day, F.weekday(day))
    dated = trimmed.where(F.col("product_date").isNotNull()).withColumn("week_start", week)
    q = exact_quantiles(dated, ["phone_model_name", "week_start"], [0.5])
    return q.select("phone_model_name", "week_start", "n_rows", F.col("q0").alias("median_price"))


def run_domain_model_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median trimmed price of each model per marketplace, relative to the model's overall median.

    Both medians come from one table of price counts per (model, marketplace):
    the overall one re-aggregates those counts per model instead of reading
    the rows a second time.
    """
    trimmed = _trimmed_for_report(spark, tables_dir)
    counts = value_counts(trimmed, ["phone_model_name", "product_domain"])
    per_domain = quantiles_from_counts(counts, ["phone_model_name", "product_domain"], [0.5]) \
        .select("phone_model_name", "product_domain", "n_rows", F.col("q0").alias("median_price"))
    model_counts = counts.groupBy("phone_model_name", "_v").agg(F.sum("_n").alias("_n"))
    overall = quantiles_from_counts(model_counts, ["phone_model_name"], [0.5]) \
        .select(F.col("phone_model_name").alias("_model"), F.col("q0").alias("model_median"))
    return (per_domain.join(overall, F.col("phone_model_name").eqNullSafe(F.col("_model")))
            .withColumn("gap", F.col("median_price") / F.col("model_median") - F.lit(1.0))
            .select("phone_model_name", "product_domain", "n_rows", "median_price", "gap"))


def html_as_listings(raw: DataFrame) -> DataFrame:
    """HTML-source raw rows in canonical columns, keeping the engagement counters."""
    return raw.select(
        F.col("store_code").alias("product_code"), F.lit(DOMAIN_HTML).alias("product_domain"),
        F.col("title").alias("product_title"), F.col("price").alias("product_price"),
        F.col("content").alias("product_info"),
        parse_ntz(F.col("crawl_time"), "yyyy-MM-dd-HH:mm").alias("product_date"),
        "product_state", F.col("location").alias("product_location"),
        "like_count", "chat_count", "view_count")


def run_html_engagement_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean likes, chats and views of cleaned, labelled HTML-source listings per phone model."""
    inputs = Inputs(spark, tables_dir)
    rows = html_as_listings(inputs.table("html_listings_raw"))
    labelled = classify_models(clean_listings(rows, inputs.rules), inputs.rules, keep_columns=True)
    return (labelled.groupBy("phone_model_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("like_count").alias("avg_likes"),
                 F.avg("chat_count").alias("avg_chats"),
                 F.avg("view_count").alias("avg_views")))

