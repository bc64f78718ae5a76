"""Brand and phone-model labelling by ordered substring rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import RuleBook, contains_any, first_label


def brand_of(title: Column, rules: RuleBook) -> Column:
    """First brand (in rule-book order) with a keyword occurring in ``title``; null if none."""
    expr = None
    for brand in rules.brands:
        cond = contains_any(title, rules.patterns(brand.keyword_set))
        expr = F.when(cond, F.lit(brand.label)) if expr is None else expr.when(cond, F.lit(brand.label))
    return F.lit(None).cast("string") if expr is None else expr


def classify_brand(listings: DataFrame, rules: RuleBook) -> DataFrame:
    """Brand of each raw title, matched on the lower-cased title before any cleaning.

    Keywords are bare substrings and earlier brands win, so ``rose`` counts as
    Apple through ``se``.  Rows without a title are left out.
    """
    return (listings.where(F.col("product_title").isNotNull())
            .select("product_domain", "product_code", "product_title",
                    brand_of(F.lower("product_title"), rules).alias("brand")))


def model_of(title: Column, brand: Column, rules: RuleBook) -> Column:
    """Model label of the first pattern of the brand's model set found in the space-free title."""
    return model_of_squeezed(F.replace(title, F.lit(" "), F.lit("")), brand, rules)


def model_of_squeezed(squeezed: Column, brand: Column, rules: RuleBook) -> Column:
    expr = None
    for b in rules.brands:
        cond = brand == F.lit(b.label)
        value = first_label(squeezed, rules.pairs(b.model_set))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.lit(None).cast("string") if expr is None else expr


def has_model(squeezed: Column, brand: Column, rules: RuleBook) -> Column:
    """True when any pattern of the brand's model set occurs in the space-free title.

    Equivalent to the label being non-null, but one regex per brand: this is
    the form the optimizer pushes into the scan-side filter, so the long
    ordered rule chain is evaluated once, in the projection only.
    """
    expr = None
    for b in rules.brands:
        term = (brand == F.lit(b.label)) & contains_any(squeezed, rules.patterns(b.model_set))
        expr = term if expr is None else expr | term
    return F.lit(False) if expr is None else F.coalesce(expr, F.lit(False))


def _squeeze(title: Column) -> Column:
    return F.replace(title, F.lit(" "), F.lit(""))


def label_models(cleaned: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``phone_model_name`` (null when no rule matches, or the first that does has no label) and ``labelled`` (the row would be kept)."""
    sq = cleaned.withColumn("_squeezed", _squeeze(F.col("product_title")))
    ok = has_model(F.col("_squeezed"), F.col("product_model"), rules) & _required_present()
    return (sq.withColumn("labelled", ok)
            .withColumn("phone_model_name", model_of_squeezed(F.col("_squeezed"), F.col("product_model"), rules))
            .drop("_squeezed"))


LABELLED_COLUMNS = ["product_code", "product_domain", "product_title", "product_price",
                    "product_date", "phone_model_name"]

_REQUIRED = ["product_code", "product_title", "product_price", "product_date"]


def _required_present() -> Column:
    cond = None
    for c in _REQUIRED:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def classify_models(cleaned: DataFrame, rules: RuleBook, keep_columns: bool = False) -> DataFrame:
    """Cleaned rows with a phone model; rows that match no rule, or miss key fields, are dropped.

    The first matching rule decides.  If it has no label, the row stays with a null name.
    """
    kept = (cleaned.where(_required_present())
            .withColumn("_squeezed", _squeeze(F.col("product_title")))
            .where(has_model(F.col("_squeezed"), F.col("product_model"), rules)))
    label = model_of_squeezed(F.col("_squeezed"), F.col("product_model"), rules)
    out = kept.withColumn("phone_model_name", label).drop("_squeezed")
    return out if keep_columns else out.select(*LABELLED_COLUMNS)
