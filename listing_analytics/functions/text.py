"""Text and value parsing expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import literal_alternation

# Character classes kept by the cleaning step.  U+3131 to U+D797 is the span
# the listing cleaner has always used: it admits CJK ideographs and leaves out
# the last Hangul syllables (from U+D798), which the rules depend on.
TITLE_KEEP = "0-9a-zA-Z\\x{3131}-\\x{D797}"
INFO_KEEP = "\\x{3131}-\\x{D797}"

# Python-style whitespace: Unicode White_Space plus the ASCII separators.
_WS = "[\\s\\x{1C}-\\x{1F}]"


def keep_characters(col: Column, allowed: str, each: bool = True) -> Column:
    """Replace every character outside ``allowed`` (a regex class body), or every run of them, with one space."""
    return F.regexp_replace(col, f"[^{allowed}]" if each else f"[^{allowed}]+", " ")


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing whitespace of any kind, newlines and no-break spaces included."""
    return F.regexp_replace(col, f"(?U)^{_WS}+|{_WS}+$", "")


def remove_words_containing(col: Column, patterns: list[str]) -> Column:
    """Drop space-separated words that contain any pattern; rejoin the rest with single spaces.

    Equivalent to splitting on spaces, dropping empty words and matching
    words, and joining with one space, but done with regular expressions so it
    stays in generated code.  A match may only start at a word start (the
    look-behind), which keeps the scan linear in the text length.
    """
    if patterns:
        word = f"(?<![^ ])[^ ]*?(?:{literal_alternation(patterns)})[^ ]*"
        col = F.regexp_replace(col, word, "")
    return F.regexp_replace(F.regexp_replace(col, " {2,}", " "), "^ | $", "")


def strip_tags(col: Column) -> Column:
    """Delete every ``<...>`` tag without leaving a separator."""
    return F.regexp_replace(col, "<[^>]*>", "")


def decode_entities(col: Column) -> Column:
    """Decode the five entities that listing texts in JSON use (``&amp;`` last, so it is decoded once)."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def clean_markup(col: Column) -> Column:
    """Tags removed, then entities decoded."""
    return decode_entities(strip_tags(col))


def digits_to_long(col: Column) -> Column:
    """A string made only of ASCII digits as BIGINT; anything else (or overflow) is null."""
    return F.when(col.rlike("^[0-9]+$"), col.try_cast("bigint"))


def parse_price(col: Column) -> Column:
    """Price text such as `` 450,000원 `` to BIGINT.

    Whitespace is trimmed and ``,``, ``원`` and ``만`` are deleted, so ``35만원``
    reads as 35 (the ten-thousand unit is not applied).  Anything that is not
    then an optionally signed integer is null.
    """
    s = strip_ws(F.translate(strip_ws(col), ",원만", ""))
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint"))


def parse_int(col: Column) -> Column:
    """Integer text (surrounding whitespace allowed) to INT, else null."""
    s = strip_ws(col)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("int"))


def epoch_to_seoul(seconds: Column) -> Column:
    """Epoch seconds to Seoul wall clock (UTC+9) as TIMESTAMP_NTZ; null outside the years 1 to 9999."""
    first, last = F.lit(-62135596800), F.lit(253402300799 - 9 * 3600)
    within = F.least(F.greatest(seconds, first), last)
    return F.when(seconds == within, F.timestamp_add("SECOND", within, F.lit("1970-01-01 09:00:00").cast("timestamp_ntz")))


def parse_ntz(col: Column, fmt: str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd-HH:mm`` text as TIMESTAMP_NTZ; else null."""
    if fmt == "yyyy-MM-dd HH:mm:ss":
        ok = col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        return F.when(ok, col.try_cast("timestamp_ntz"))
    if fmt == "yyyy-MM-dd-HH:mm":
        ok = col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}$")
        iso = F.concat(F.substring(col, 1, 10), F.lit(" "), F.substring(col, 12, 5), F.lit(":00"))
        return F.when(ok, iso.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported format {fmt}")


def format_crawl_time(ts: Column) -> Column:
    """Minute-precision text with a hyphen between date and hour: ``yyyy-MM-dd-HH:mm``."""
    # The timestamp's own text; formatting functions would pass it through the session's time zone.
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 5))


def first_or_default(arr: Column, default: str) -> Column:
    """First element of an array, or ``default`` when the array is empty."""
    return F.when(F.size(arr) == 0, F.lit(default)).otherwise(F.get(arr, 0))


def feed_whitespace(col: Column) -> Column:
    """Newlines become spaces, then each pair of spaces becomes one, in a single left-to-right pass."""
    return F.replace(F.replace(col, F.lit("\n"), F.lit(" ")), F.lit("  "), F.lit(" "))


def concat_text(title: Column, info: Column) -> Column:
    """Title followed directly by description, with no separator."""
    return F.concat(title, info)
