"""Ordered text rules stored in a table and compiled into column expressions.

A rule table has the columns ``rule_set, priority, pattern, label``.  Rule sets
are configuration (tens to a few thousand rows), so they are read once on the
driver and compiled into ``CASE WHEN`` / ``contains``
expressions that stay inside whole-stage code generation.  No listing data is
ever collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKLIST = "blocklist"
APPLE_KEYWORD = "apple_keyword"
SAMSUNG_KEYWORD = "samsung_keyword"
TITLE_REPLACE = "title_replace"
INFO_REMOVE = "info_remove"
IPHONE_MODEL = "iphone_model"
GALAXY_MODEL = "galaxy_model"
STOP_TAG = "stop_tag"

BRAND_APPLE = "아이폰"
BRAND_SAMSUNG = "갤럭시"


@dataclass(frozen=True)
class Brand:
    """A brand label with the keyword set that detects it and the model set that names it."""

    label: str
    keyword_set: str
    model_set: str
    drop_incomplete: bool = False


# Brands in detection order: the first brand whose keywords match wins.
DEFAULT_BRANDS = (
    Brand(BRAND_APPLE, APPLE_KEYWORD, IPHONE_MODEL, drop_incomplete=False),
    Brand(BRAND_SAMSUNG, SAMSUNG_KEYWORD, GALAXY_MODEL, drop_incomplete=True),
)


@dataclass(frozen=True)
class RuleBook:
    """Rules grouped by set, each set ordered by priority."""

    sets: dict[str, tuple[tuple[str, str | None], ...]] = field(default_factory=dict)
    brands: tuple[Brand, ...] = DEFAULT_BRANDS

    def patterns(self, rule_set: str) -> list[str]:
        return [p for p, _ in self.sets.get(rule_set, ())]

    def pairs(self, rule_set: str) -> list[tuple[str, str | None]]:
        return list(self.sets.get(rule_set, ()))

    @staticmethod
    def from_rows(rows, brands: tuple[Brand, ...] = DEFAULT_BRANDS) -> "RuleBook":
        """Build from ``(rule_set, priority, pattern, label)`` tuples; first copy of a priority wins.

        A replacement without a label has nothing to put in and is skipped.  A model
        pattern without a label still decides: its listings have a model, but no name.
        """
        grouped: dict[str, dict[int, tuple[str, str | None]]] = {}
        for rule_set, priority, pattern, label in rows:
            if rule_set is None or priority is None or pattern is None:
                continue
            if label is None and rule_set == TITLE_REPLACE:
                continue
            grouped.setdefault(rule_set, {}).setdefault(int(priority), (pattern, label))
        sets = {name: tuple(v for _, v in sorted(by_pri.items())) for name, by_pri in grouped.items()}
        return RuleBook(sets=sets, brands=brands)


def load_rules(rules: DataFrame, brands: tuple[Brand, ...] = DEFAULT_BRANDS) -> RuleBook:
    """Read a rule table into a :class:`RuleBook`."""
    rows = (rules.where(F.col("rule_set").isNotNull() & F.col("priority").isNotNull()
                        & F.col("pattern").isNotNull())
            .dropDuplicates(["rule_set", "priority"])
            .select("rule_set", "priority", "pattern", "label")
            .collect())
    return RuleBook.from_rows([tuple(r) for r in rows], brands)


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def literal_alternation(patterns: list[str]) -> str:
    """A Java regex matching any of ``patterns`` as literal text."""
    return "|".join(_java_quote(p) for p in patterns)


def contains_any(col: Column, patterns: list[str]) -> Column:
    """True when ``col`` contains any pattern as a plain substring (null when ``col`` is null).

    One pre-compiled regex of quoted literals per rule set keeps the
    expression small enough for whole-stage code generation.
    """
    if not patterns:
        return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    if len(patterns) == 1:
        return col.contains(patterns[0])
    return col.rlike(literal_alternation(patterns))


def first_label(col: Column, pairs: list[tuple[str, str | None]]) -> Column:
    """Label of the first pattern, in order, that occurs in ``col``; null if none does."""
    expr = None
    for pattern, label in pairs:
        cond = col.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(None).cast("string") if expr is None else expr.cast("string")


def replace_in_order(col: Column, pairs: list[tuple[str, str | None]]) -> Column:
    """Apply plain substring replacements one after another, in rule order."""
    for pattern, label in pairs:
        col = F.replace(col, F.lit(pattern), F.lit(label or ""))
    return col
