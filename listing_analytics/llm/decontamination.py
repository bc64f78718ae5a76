"""Benchmark items inside training documents, found by templates so that re-parameterised copies count too."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Texts, byte_set, hash_windows, hash_words, lower, mix, slices, texts_of, without_marks, words_of

TEMPLATE_WORDS = 8
LEAST_LITERALS = 5
"""Words of a template window that are not placeholders; windows with fewer match by their literal words only."""
LEAST_WORDS = 13
"""Words of an item that a document must have; of a shorter item, all."""
SHORT_WORDS = 5
"""An item with fewer words must be a whole sentence or line of the document."""
FILTER_BITS = 1 << 23
"""Size of the filter that every task gets: 1 MB, whatever the size of the benchmark."""

UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "%", "$", "€", "inch", "inches",
         "feet", "foot", "yards", "miles", "mile", "pounds", "ounces", "meters", "metres", "kilometers", "kilometres",
         "grams", "kilograms", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "dollars", "euros", "cents", "percent", "degrees", "mph", "km/h")
"""Words that are a unit when they follow a number."""

NUMBER, NAME, UNIT = mix(np.arange(1, 4, dtype=np.uint64))
"""Hashes that stand for a word of each type in a template."""
KINDS = 4
"""The last two bits of a word's value tell its type: 0 for a literal word, 1 for a number, 2 for a name or unit."""

STOPS, DIGITS, NUMERIC = byte_set(".!?:"), byte_set("0123456789"), byte_set("0123456789.,/-+")


def _hashes_of(words: tuple[str, ...]) -> np.ndarray:
    texts = texts_of(pa.array(words))
    return np.sort(hash_words(texts, words_of(texts)))


UNIT_HASHES = _hashes_of(UNITS)


class Typed(NamedTuple):
    """For each word, the number of its text, its hash, its hash in a template, its value with its type, and whether a
    sentence, line or text ends with it."""

    text: np.ndarray
    literal: np.ndarray
    typed: np.ndarray
    values: np.ndarray
    last: np.ndarray


def typed_words(texts: Texts) -> Typed:
    """Numbers, names and units of the texts told from literal words."""
    words = words_of(texts)
    if not len(words.start):
        return Typed(words.text, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64),
                     np.zeros(0, bool))
    plain = without_marks(texts, words)
    data, start, end = texts.data, plain.start, plain.end
    hashes = hash_words(lower(texts), plain)
    other = np.append(0, np.cumsum(~NUMERIC[data]))
    number = DIGITS[data[start]] & (other[end] == other[start])
    same_text = np.append(False, words.text[1:] == words.text[:-1])
    unit = np.isin(hashes, UNIT_HASHES) & same_text & np.append(False, number[:-1])
    capital = ((data[start] >= 65) & (data[start] <= 90)) | \
        ((data[start] == 0xC3) & (data[np.minimum(start + 1, len(data) - 1)] <= 0x9E))
    name = capital & same_text & np.append(False, ~STOPS[data[words.end[:-1] - 1]])
    # A stop among the marks after the word, or a new line before the next one.
    stops, lines = np.append(0, np.cumsum(STOPS[data])), np.append(0, np.cumsum(data == 10))
    next_start = np.append(words.start[1:], words.end[-1])
    last = np.append(~same_text[1:], True) | (stops[words.end] > stops[end]) | (lines[next_start] > lines[words.end])
    kind = np.select([number, unit | name], [1, 2], 0).astype(np.uint64)
    values = (hashes - hashes % np.uint64(KINDS) + kind).view(np.int64)
    return Typed(words.text, hashes, np.select([number, unit, name], [NUMBER, UNIT, NAME], hashes), values, last)


def windows(words: Typed, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and literal hash of each window: one by its template, and one by its literal words if they differ."""
    found, first = hash_windows(words.typed, words.text, size)
    literal, _ = hash_windows(words.literal, words.text, size)
    slots = np.append(0, np.cumsum(words.values % KINDS > 0))
    slots = slots[first + size] - slots[first]
    telling = size - slots >= LEAST_LITERALS
    exact = (slots > 0) | ~telling
    return tuple(np.concatenate(x) for x in (
        (found[telling], literal[exact]), (first[telling], first[exact]), (literal[telling], literal[exact])))


def _template_rows(bits: np.ndarray | None, sizes: Sequence[int]):
    """Rows of template windows of these sizes; with ``bits``, only of those that the filter knows.

    Without ``bits``, the texts are items: one under 13 words is a single window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = typed_words(texts_of(batch.column("text")))
            lengths = np.bincount(words.text, minlength=batch.num_rows)
            for size in sizes:
                found, first, literal = windows(words, size)
                if bits is None:
                    length = lengths[words.text[first]]
                    kept = (length == size) | ((length >= LEAST_WORDS) & (size == TEMPLATE_WORDS))
                else:
                    place = (found % np.uint64(FILTER_BITS)).astype(np.int64)
                    kept = (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
                    if size < SHORT_WORDS:
                        begins = (first == 0) | words.last[first - 1]
                        kept &= begins & words.last[first + size - 1]
                found, first, literal = found[kept], first[kept], literal[kept]
                if size != TEMPLATE_WORDS and len(found):
                    # Such a window is a whole item, so one of each wording is enough for a text.
                    same = np.column_stack([found.view(np.int64), literal.view(np.int64), words.text[first]])
                    first_of_each = np.unique(same, axis=0, return_index=True)[1]
                    found, first = found[first_of_each], first[first_of_each]
                if not len(found):
                    continue
                text = words.text[first]
                values = words.values[first[:, None] + np.arange(size)].ravel()
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * size, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("id").take(pa.array(text)),
                     pa.array(first - np.searchsorted(words.text, text)), pa.array(np.minimum(lengths[text], LEAST_WORDS)), lists],
                    ["template", "id", "place", "least", "words"])
    return run


def _filter_of(items: DataFrame) -> tuple[np.ndarray, list[int]]:
    """One bit for each template of the benchmark, as at most 131,072 long numbers, and the sizes of its windows."""
    place = F.pmod(F.col("template"), F.lit(FILTER_BITS))
    # 2^64 is a multiple of the filter's size, so signed and unsigned remainders agree.
    rows = items.groupBy(F.shiftright(place, 6).alias("at")) \
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(template, {FILTER_BITS}) & 63 AS INT)))").alias("bits"),
             F.expr("bit_or(shiftleft(1, size(words)))").alias("sizes")).collect()
    bits, sizes = np.zeros(FILTER_BITS // 64, np.int64), 0
    for row in rows:
        bits[row["at"]] = row["bits"]
        sizes |= row["sizes"]
    return bits.view(np.uint64), [size for size in range(1, LEAST_WORDS) if sizes >> size & 1]


def matched_words(pairs: dict[int, tuple[int, int]]) -> tuple[int, bool]:
    """How many words of an item a document has at one shift, and whether all of these are equal.

    ``pairs`` holds the values of the item's and the document's word at each matching place.  Names and units must
    be replaced alike within a stretch of adjacent places; numbers are free.  What counts is either all stretches
    without a contradiction together, or the longest part of a stretch without one, whichever has more words.
    """
    best, whole, whole_exact = (0, True), 0, True
    places = sorted(pairs)
    seen: dict[int, tuple[int, int]] = {}
    begin = start = changed = 0
    for i, place in enumerate(places):
        if i == 0 or places[i - 1] != place - 1:
            begin, start, changed, seen = i, i, i - 1, {}
        asked, given = pairs[place]
        kind, asked, given = asked % KINDS, asked // KINDS, given // KINDS
        if kind == 2:
            other, last = seen.get(asked, (given, i))
            if other != given:
                start = max(start, last + 1)
            seen[asked] = given, i
        if asked != given:
            changed = i
        best = max(best, (i + 1 - start, changed < start))
        if start == begin and (i + 1 == len(places) or places[i + 1] != place + 1):
            whole, whole_exact = whole + i + 1 - begin, whole_exact and changed < begin
    return max(best, (whole, whole_exact))


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matching words of each document, item and shift, where they are enough."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            pairs = {hit["place"] + k: pair for hit in row["hits"] for k, pair in enumerate(zip(hit["asked"], hit["given"]))}
            n_words, exact = matched_words(pairs)
            if n_words >= row["least"]:
                out.append((row["doc_id"], row["item_id"], n_words, exact))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["doc_id", "item_id", "n_words", "exact"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Documents that hold a stretch of a benchmark item: ``doc_id, item_id, n_words, exact``.

    Numbers, names (capitalised words inside a sentence) and units after a number
    become typed placeholders.  Windows of eight such words are joined by hash, and so are their literal
    words, so that exact copies match whatever they consist of.
    A document matches an item if windows at one shift cover 13 words or
    more, where each name and unit of a stretch is always replaced by the same one; see ``matched_words``.
    An item under 13 words must be there as a whole, and one under 5 words as a whole sentence or line: a word like
    ``Yes`` would else be found in most documents.
    ``exact`` tells that all matching words are equal.  There is one row for each document and item, at the
    shift with most words.  Null or empty texts and null ids match nothing.

    Document windows first pass a filter of fixed size, so only likely hits are shuffled.
    """
    schema = "template long, id long, place long, least long, words array<long>"
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null") \
        .mapInArrow(_template_rows(None, range(1, LEAST_WORDS)), schema)
    found = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null") \
        .mapInArrow(_template_rows(*_filter_of(items)), schema)
    hits = found.alias("d").join(items.distinct().alias("b"), F.col("d.template") == F.col("b.template")) \
        .select(F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), F.col("b.least").alias("least"),
                (F.col("d.place") - F.col("b.place")).alias("shift"),
                F.struct(F.col("b.place").alias("place"), F.col("b.words").alias("asked"), F.col("d.words").alias("given")).alias("hit"))
    return hits.groupBy("doc_id", "item_id", "shift").agg(F.min("least").alias("least"), F.collect_set("hit").alias("hits")) \
        .mapInArrow(_matches, "doc_id long, item_id long, n_words long, exact boolean") \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "exact")).alias("best")) \
        .select("doc_id", "item_id", "best.n_words", "best.exact")


def run_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that hold items of the ``benchmark`` table."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
