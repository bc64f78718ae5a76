"""Listing cleaning: sold phone listings in a price band, brand-labelled, with normalised text.

The steps run in a fixed order and each one is a named keep-condition, so the
same list drives both the cleaned output and the report of rejected rows
(the first step a row fails).  Everything is one narrow stage: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import BLOCKLIST, INFO_REMOVE, TITLE_REPLACE, RuleBook, contains_any, replace_in_order
from ..functions.text import INFO_KEEP, TITLE_KEEP, keep_characters, remove_words_containing
from ..sources.tables import LISTING_COLUMNS
from .classify import brand_of

CLEANED_COLUMNS = LISTING_COLUMNS + ["product_model", "check_processing"]


@dataclass(frozen=True)
class CleaningParams:
    """Thresholds of the cleaning steps (prices in won, both bounds exclusive)."""

    min_price: int = 50_000
    max_price: int = 3_500_000
    min_info_chars: int = 10
    require_sold: bool = True


def _steps(rules: RuleBook, params: CleaningParams) -> list[tuple[str, Column]]:
    """(reason, keep-condition) pairs in cleaning order; conditions see the lower-cased title."""
    title = F.lower(F.col("product_title"))
    price = F.col("product_price")
    steps = []
    if params.require_sold:
        steps.append(("not_sold", F.col("product_state") == F.lit(True)))
    steps.append(("price_band", (price > F.lit(params.min_price)) & (price < F.lit(params.max_price))))
    steps.append(("blocklist", title.isNotNull() & ~contains_any(title, rules.patterns(BLOCKLIST))))
    steps.append(("short_info", F.length("product_info") > F.lit(params.min_info_chars)))
    brand = brand_of(title, rules)
    steps.append(("no_brand", brand.isNotNull()))
    strict = [b.label for b in rules.brands if b.drop_incomplete]
    incomplete = None
    for c in LISTING_COLUMNS:
        term = F.col(c).isNull()
        incomplete = term if incomplete is None else incomplete | term
    steps.append(("incomplete", ~(brand.isin(strict) & incomplete) if strict else F.lit(True)))
    return steps


def rejection_reason(rules: RuleBook, params: CleaningParams = CleaningParams()) -> Column:
    """First cleaning step the row fails, or null for rows the cleaning keeps."""
    expr = None
    for reason, keep in _steps(rules, params):
        failed = ~F.coalesce(keep, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def clean_listings(listings: DataFrame, rules: RuleBook, params: CleaningParams = CleaningParams()) -> DataFrame:
    """Filter, brand-label and normalise canonical listings.

    Extra input columns pass through untouched, so callers can carry counters
    or ids alongside the canonical ones.
    """
    df = listings
    for _, keep in _steps(rules, params):
        df = df.where(keep)
    title = F.lower(F.col("product_title"))
    df = df.withColumn("product_model", brand_of(title, rules))
    clean_title = replace_in_order(keep_characters(title, TITLE_KEEP), rules.pairs(TITLE_REPLACE))
    clean_info = remove_words_containing(keep_characters(F.col("product_info"), INFO_KEEP, each=False),
                                         rules.patterns(INFO_REMOVE))
    df = (df.withColumn("product_title", clean_title)
          .withColumn("product_info", clean_info)
          .withColumn("check_processing", F.lit(False)))
    extra = [c for c in listings.columns if c not in CLEANED_COLUMNS]
    return df.select(*CLEANED_COLUMNS, *extra)


def cleaning_rejects(listings: DataFrame, rules: RuleBook, params: CleaningParams = CleaningParams()) -> DataFrame:
    """Every row the cleaning drops, with its original columns and the first step it fails."""
    return (listings.withColumn("reason", rejection_reason(rules, params))
            .where(F.col("reason").isNotNull()))
