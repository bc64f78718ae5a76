"""Main text of web pages: what a host's suffix arrays don't show to be repeated on its pages, within the article where one is marked."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

RUN = 6
"""Words and element names in a row that must recur on other pages of a host to count as repeated."""
SHARE = 10
"""Percentage of a host's different pages on which a run must stand, and at least two of them."""
NOTICE_SHARE = 50
"""The same for runs in marked articles, which may quote each other."""
NOTICE_PAGES = 10
"""Different pages that a host must have to show which parts of its articles are notices."""
SHARD_BYTES = 1 << 18
"""HTML of the pages of one suffix array, on average."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br".split())
"""Elements that don't end a block."""
MAIN = frozenset("article main".split())
ASIDE = frozenset("nav footer aside form script style noscript template iframe object svg canvas select button textarea "
                  "head dialog menu audio video math".split())
"""Elements whose text never belongs to the article."""
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar "
                        "social sponsor sponsored subscribe toolbar widget".split())
"""Words in a class, id or role that mark such text."""
ASIDE_ROLES = frozenset("banner complementary contentinfo form menu menubar navigation search dialog alert".split())
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "option": frozenset(["option"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
             "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"])}
"""Elements that end when one of these begins."""


def _set_aside(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    for name, value in attributes:
        if name == "hidden" or name == "role" and (value or "").lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id") and value and tag not in ("html", "body", "main") \
                and not ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", value.lower())):
            return True
    return False


class _Blocks(HTMLParser):
    """Splits a page into blocks of text.

    ``words`` has the words and element names of the whole page.  ``inside`` has the first place there, and the one after the
    last, of each block of marked articles, and ``rest`` those of all other blocks, without what stands in elements that are set aside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.words: list[str] = []
        self.inside: list[tuple[int, int]] = []
        self.rest: list[tuple[int, int]] = []
        self.marked = False
        self._open: list[tuple[str, bool, bool]] = []
        self._names: Counter[str] = Counter()
        self._text: list[str] = []
        self._main = self._aside = 0

    @property
    def article(self) -> list[str]:
        return self.texts(self.inside)

    def texts(self, blocks: list[tuple[int, int]]) -> list[str]:
        return [" ".join(self.words[begin:end]) for begin, end in blocks]

    def end_block(self) -> None:
        words = "".join(self._text).split()
        self._text = []
        if not words:
            return
        begin = len(self.words)
        self.words += words
        if not self._aside:
            (self.inside if self._main else self.rest).append((begin, len(self.words)))

    def _close(self) -> None:
        tag, main, aside = self._open.pop()
        self._names[tag] -= 1
        self._main -= main
        self._aside -= aside

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self.end_block()
            while self._open and tag in CLOSED_BY.get(self._open[-1][0], ()):
                self._close()
            self.words.append(f"<{tag}>")
        if tag in VOID:
            return
        aside = _set_aside(tag, attributes, self._main > 0)
        if aside and tag in INLINE:
            self.end_block()
        main = tag in MAIN and not self._aside and not aside
        self.marked |= main
        self._open.append((tag, main, aside))
        self._names[tag] += 1
        self._main += main
        self._aside += aside

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self._names[tag]:
            return
        while True:
            name, _, aside = self._open[-1]
            if aside:
                self.end_block()
            self._close()
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def blocks_of(html: str) -> _Blocks:
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page


def numbered(words: list[str]) -> np.ndarray:
    return np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))


def run_codes(line: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each run that begins at one of the places in a line of numbered words, the same in every task."""
    codes = np.zeros(len(begins), np.uint64)
    for k in range(RUN):
        word = line[begins + k].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        codes = codes * np.uint64(0xBF58476D1CE4E5B9) + (word ^ word >> np.uint64(29))
    return codes.view(np.int64)


def _page_runs(words: np.ndarray) -> np.ndarray:
    return run_codes(words, np.arange(max(len(words) - RUN + 1, 0)))


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbered words of each page, once for all copies in a partition."""
    seen = set()
    for batch in batches:
        hosts, streams = [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            words = numbered(blocks_of(html.as_py() or "").words).tobytes()
            key = blake2b(words, digest_size=16, key=blake2b((host or "").encode()).digest()).digest()
            if key not in seen:
                seen.add(key)
                hosts.append(host)
                streams.append(words)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(streams, pa.binary())], ["host", "words"])


def suffix_order(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first ``length`` tokens at least, and which of them begin with other tokens than the one before.

    Ranks of short beginnings are paired to rank beginnings twice as long.
    """
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    known = 1
    while known < length:
        step = min(known, length - known)
        later = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[:len(rank)]
        rank = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1].astype(np.int64) + 1
        known += step
    order = np.argsort(rank, kind="stable")
    return order, np.append(True, rank[order][1:] != rank[order][:-1])[:len(order)]


def _different(pages: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint32) for words in sorted(set(pages.column("words").to_pylist()))]


def frequent_runs(streams: list[np.ndarray], least: int = 1) -> np.ndarray:
    """Runs on at least ``SHARE`` per cent of the pages, and on ``least`` of them, by the suffix array of all pages in one line."""
    lengths = np.array([len(words) + 1 for words in streams])
    # Each page is followed by a number that occurs nowhere else.
    line = np.concatenate([part for k, words in enumerate(streams) for part in (words.astype(np.int64), [-1 - k])])
    page = np.repeat(np.arange(len(streams)), lengths)
    order, new = suffix_order(line, RUN)
    # A run must end before its page does.
    whole = order + RUN < np.cumsum(lengths)[page[order]]
    pairs = np.unique((np.cumsum(new)[whole] - 1) * len(streams) + page[order][whole])
    groups, n = np.unique(pairs // len(streams), return_counts=True)
    return run_codes(line, order[np.flatnonzero(new)[groups[(n >= least) & (n * 100 >= len(streams) * SHARE)]]])


def _candidates(pages: pa.Table) -> pa.Table:
    runs = frequent_runs(_different(pages), 2 if pages.column("shards")[0].as_py() == 1 else 1)
    return pa.table({"host": pa.array(pages.column("host")[:1].to_pylist() * len(runs), pa.string()), "run": pa.array(runs, pa.int64())})


def _counted(pages: pa.Table, candidates: pa.Table) -> pa.Table:
    """On how many of a shard's different pages each candidate stands; the row without a run has the number of pages."""
    if not pages.num_rows:
        return pa.table({"host": pa.array([], pa.string()), "run": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    streams, wanted = _different(pages), np.unique(candidates.column("run").to_numpy())
    found = [np.intersect1d(_page_runs(words), wanted) for words in streams]
    runs, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"host": pa.array(pages.column("host")[:1].to_pylist() * (len(runs) + 1), pa.string()),
                     "run": pa.array([None, *runs.tolist()], pa.int64()), "n": pa.array([len(streams), *n.tolist()], pa.int64())})


def own_blocks(words: np.ndarray, blocks: list[tuple[int, int]], repeated: np.ndarray) -> list[tuple[int, int]]:
    """The blocks that repeated runs don't cover whole."""
    begins = np.flatnonzero(np.isin(_page_runs(words), repeated))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + RUN, -1)
    covered = np.cumsum(change) > 0
    return [(begin, end) for begin, end in blocks if not covered[begin:end].all()]


def _text(html: str, repeated: np.ndarray, notices: np.ndarray) -> str:
    page = blocks_of(html)
    blocks, runs = (page.inside, notices) if page.marked else (page.rest, repeated)
    if len(runs) and blocks:
        own = own_blocks(numbered(page.words), blocks, runs)
        # Notices are the smaller part of an article.  What covers most of it shows that the host has it in several versions.
        if own and (not page.marked or 2 * sum(b - a for a, b in own) >= sum(b - a for a, b in blocks)):
            blocks = own
    return "\n".join(page.texts(blocks))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            runs = [[np.asarray(r.values) if r.is_valid else none for r in part.column(c)] for c in ("repeated", "notices")]
            text = [_text(html.as_py() or "", *both) for html, *both in zip(part.column("html"), *runs)]
            yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(text, pa.string())], ["page", "text"])


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "^[^:/?#]*://([^/?#]*)", 1)), F.lit(""))


def repeated_runs(pages: DataFrame) -> DataFrame:
    """For each host of pages with ``host`` and ``html``, the runs ``repeated`` on its pages, and those that are ``notices`` in articles.

    A host's pages are dealt into shards of bounded size.  What stands on a tenth of its pages does so in one shard at least, so
    the suffix array of each shard finds all candidates.  These are then counted in all shards, so results don't depend on the shards.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "html_text")
    pages.groupBy("host").agg((1 + F.floor(F.sum(F.octet_length("html")) / SHARD_BYTES)).alias("shards")).where("shards > 1") \
        .write.parquet(f"{folder}/large_hosts")
    large = spark.read.schema("host string, shards long").parquet(f"{folder}/large_hosts")
    dealt = pages.select("host", "html").mapInArrow(_streams, "host string, words binary").join(large, "host", "left") \
        .select("host", F.coalesce("shards", F.lit(1)).alias("shards"), "words") \
        .withColumn("shard", F.pmod(F.xxhash64("words"), F.col("shards")))
    candidates = dealt.groupBy("host", "shard").applyInArrow(_candidates, "host string, run long").distinct() \
        .join(large, "host", "left") \
        .select("host", "run", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("shards", F.lit(1)) - 1)).alias("shard"))
    counts = dealt.groupBy("host", "shard").cogroup(candidates.groupBy("host", "shard")) \
        .applyInArrow(_counted, "host string, run long, n long").groupBy("host", "run").agg(F.sum("n").alias("n"))
    # A run must stand on a tenth of the pages, so a host has ten times as many of them as words on a page, at most.
    counts.groupBy("host").agg(F.max(F.when(F.col("run").isNull(), F.col("n"))).alias("n_pages"),
                               F.collect_list(F.when(F.col("run").isNotNull() & (F.col("n") >= 2), F.struct("run", "n"))).alias("runs")) \
        .select("host", *(F.transform(F.filter("runs", lambda r: r["n"] * 100 >= F.col("n_pages") * share), lambda r: r["run"]).alias(name)
                          for name, share in (("repeated", SHARE), ("most", NOTICE_SHARE))), "n_pages") \
        .select("host", "repeated", F.when(F.col("n_pages") >= NOTICE_PAGES, F.col("most")).alias("notices")) \
        .where(F.size("repeated") > 0).write.parquet(f"{folder}/repeated")
    return spark.read.schema("host string, repeated array<long>, notices array<long>").parquet(f"{folder}/repeated")


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pages with the column ``text`` in place of their html: the article, one line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments go.  The suffix arrays of a
    host's pages show which runs of words and elements recur there, and blocks go that consist of such runs.  On a page that
    marks no article, those are runs on a tenth of the host's different pages, and on two at least; if that is all a page has, it stays.
    Where an article is marked, the text is what is in it.  Articles may quote each other, so only
    runs on half of ten or more different pages count as notices there, and only while they are the smaller part.  The
    names, roles and classes of elements then set aside what recurs nowhere.
    Character references are decoded, and white space becomes one space.  A null or empty page has an empty text.  Every
    row is kept, repeated ones too, with all its other columns.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(F.struct(*others).alias("page"), host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    return rows.join(repeated_runs(rows), "host", "left").select("page", "html", "repeated", "notices") \
        .mapInArrow(_texts, rows.select("page").schema.add("text", "string")).select("page.*", "text")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
