"""The daily chain from fetched payloads to trimmed model prices, each day building on the tables the day before left.

A day is a row of steps.  Each writes one new folder and then a marker, and a
step that was stopped starts again in another folder, so nothing is lost or
repeated.  After its last step, a day is recorded with the folders that it
wrote.  That record is all the next day needs.

Only what can still change is written anew.  A listing that is sold, or too old to be
marked sold, is *settled*: it is written once and never again.  The few others
are *open* and move on from day to day.  Labels belong to sold listings, so a
day labels only those that it settled.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DOMAIN_FEED, DOMAIN_HTML, DOMAIN_JSON
from ..operators import conform as C
from ..operators.classify import LABELLED_COLUMNS, classify_models
from ..operators.cleaning import clean_listings
from ..operators.quantiles import price_bounds, trim_outliers
from ..session import new_run_dir
from ..sources import payloads as P
from ..sources.tables import (LISTING_COLUMNS, insert_new, list_subdirs, path_exists, read_folders, read_text, schema_of,
                              write_marker, write_text)
from .context import Inputs, as_of_or_default, out_or_new
from .ingest import html_rows_of, join_descriptions, json_rows_of, new_described_rows

END_OF_DAY = "23:59:59.999999"
SOLD_FEED_DAYS = 14
"""How long after its date a feed product can be marked sold by the sold feed."""
SYNC_DAYS = 21
"""How long after its date a canonical listing takes over that its feed product was sold."""


def _open_product(as_of: str) -> Column:
    return F.coalesce((F.col("product_state") == F.lit(P.ON_SALE_LABEL)) & C.after(as_of, SOLD_FEED_DAYS), F.lit(False))


def _open_listing(as_of: str) -> Column:
    return F.coalesce((F.col("product_domain") == F.lit(DOMAIN_FEED)) & ~F.col("product_state") & C.after(as_of, SYNC_DAYS),
                      F.lit(False))


def _with(name: str, **types: T.DataType) -> T.StructType:
    return T.StructType([*schema_of(name).fields, *(T.StructField(k, v) for k, v in types.items())])


class DailyPayloads:
    """What the payloads fetched until ``until`` hold for the runs from ``first``'s day on, parsed once for all of them.

    Ids that are stored when a payload would be parsed stay stored, so their pages are left out.  A run takes what was fetched
    until its ``as_of``.
    """

    def __init__(self, tables: DailyTables, first: str, until: str):
        self.tables, self.first = tables, first
        self.pages = self._until(tables.inputs.table("fetched_pages"), until)
        self.folder = new_run_dir(tables.spark, "daily_payloads")
        self._pieces: dict[str, DataFrame] = {}

    @staticmethod
    def _until(rows: DataFrame, as_of: str) -> DataFrame:
        return rows.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))

    def _kept_as(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._pieces:
            build().write.parquet(f"{self.folder}/{name}")
            self._pieces[name] = self.tables.spark.read.parquet(f"{self.folder}/{name}")
        return self._pieces[name]

    def new_rows(self, source: str, as_of: str) -> DataFrame:
        """Rows of the latest detail page of each id of ``source`` (``json`` or ``html``) that no earlier day stored."""
        domain, search, details = {"json": (DOMAIN_JSON, P.json_search_rows, json_rows_of),
                                   "html": (DOMAIN_HTML, lambda p: P.html_link_rows(P.pages_of(p, DOMAIN_HTML, "search")),
                                            html_rows_of)}[source]
        seen = self.tables.seen(domain, source)
        ids = self._kept_as(f"{source}_ids", lambda: insert_new(
            P.dated(self.pages, search).groupBy("product_code").agg(F.min("fetched_at").alias("fetched_at")), seen, ["product_code"]))

        def latest(pages: DataFrame, *keys: Column) -> DataFrame:
            return pages.groupBy("product_code", *keys).agg(F.max(F.struct("fetched_at", "payload_id")).alias("m")) \
                .select("product_code", "m.*")
        # The latest page of each day, or until the first one's end, is all that a run can ask for.
        day = F.greatest(F.to_date("fetched_at"), F.lit(self.first[:10]).cast("date")).alias("day")
        chosen = self._kept_as(f"{source}_pages", lambda: latest(
            P.pages_of(self.pages, domain, "detail").join(ids.select("product_code"), "product_code", "left_semi"), day))
        rows = self._kept_as(f"{source}_rows", lambda: details(
            P.pages_of(self.pages, domain, "detail").join(chosen.select("payload_id"), "payload_id", "left_semi")))
        new = insert_new(self._until(ids, as_of).select("product_code"), seen, ["product_code"])
        return rows.join(latest(self._until(chosen, as_of).join(new, "product_code", "left_semi")).select("payload_id"),
                         "payload_id", "left_semi").drop("payload_id")

    def new_feed_rows(self, as_of: str) -> DataFrame:
        stored = self.tables.feed_products()
        descriptions = self._kept_as("descriptions", lambda: P.dated(insert_new(
            P.pages_of(self.pages, DOMAIN_FEED, "description").where("product_code is not null"), stored, ["product_code"])
            .select(*self.pages.columns), P.html_meta_description))
        items = self._kept_as("feed_items", lambda: P.dated(self.pages, lambda p: P.json_category_feed(p, self.first)))
        items = self._until(items, as_of).where(F.col("product_date") >= P.since(as_of, P.FEED_DAYS)).drop("fetched_at")
        return new_described_rows(join_descriptions(self._until(descriptions, as_of), items), stored)

    def sold_feed_ids(self, as_of: str) -> DataFrame:
        rows = self._kept_as("sold_items", lambda: P.dated(self.pages, P.sold_feed_rows))
        return self._until(rows, as_of).where(F.col("product_date") >= P.since(as_of, P.SOLD_FEED_DAYS)).select("product_code")


class DailyTables:
    """All tables as the recorded days left them, and the steps of the next day."""

    def __init__(self, spark: SparkSession, tables_dir: str, out: str):
        self.spark, self.out, self.inputs = spark, out, Inputs(spark, tables_dir)
        records = [d for d in list_subdirs(spark, f"{out}/days") if path_exists(spark, f"{out}/days/{d}/finished.json")]
        self.record = json.loads(read_text(spark, f"{out}/days/{max(records)}/finished.json")) if records \
            else {"first_as_of": None, "days": []}

    @property
    def days(self) -> list[dict]:
        """For each finished day, its ``day`` and the folder of each step, oldest first."""
        return self.record["days"]

    @property
    def first_as_of(self) -> str | None:
        return self.record["first_as_of"]

    def _folders(self, step: str) -> list[str]:
        return [day[step] for day in self.days]

    # ------------------------------------------------------------ tables

    def raw(self, name: str, step: str) -> DataFrame:
        return self.inputs.table(name).unionByName(read_folders(self.spark, self._folders(step), schema_of(name)))

    def seen(self, domain: str, step: str) -> DataFrame:
        """Ids of one source that the given ledger has, or that stand with the rows of finished days."""
        added = read_folders(self.spark, self._folders(step), T.StructType([T.StructField("ledger_code", T.LongType())]))
        return self.inputs.table("seen_codes").where(F.col("product_domain") == F.lit(domain)).select("product_code") \
            .unionByName(added.select(F.col("ledger_code").alias("product_code")))

    def _state(self, base: DataFrame, is_open: Callable[[str], Column], step: str, schema: T.StructType) -> DataFrame:
        """Given rows that were settled from the start, all that were settled since, and those that the last day left open."""
        if not self.days:
            return base
        folders = self._folders(step)
        stored = read_folders(self.spark, folders, schema).where("settled") \
            .unionByName(read_folders(self.spark, folders[-1:], schema).where("not settled"))
        return base.where(~is_open(self.first_as_of)).unionByName(stored.drop("settled"))

    def feed_products(self) -> DataFrame:
        return self._state(self.inputs.table("feed_products"), _open_product, "feed",
                           _with("feed_products", settled=T.BooleanType()))

    def listing_master(self) -> DataFrame:
        """Canonical listings with ``added_on``, the day whose run added the row, null for given rows."""
        given = self.inputs.table("listing_master").withColumn("added_on", F.lit(None).cast("date"))
        return self._state(given, _open_listing, "listings",
                           _with("listing_master", added_on=T.DateType(), settled=T.BooleanType()))

    def trimmed(self, day: str | None = None) -> DataFrame:
        """Trimmed model prices after the last day, or after the given one."""
        folders = [d["prices"] for d in self.days if day in (None, d["day"])]
        return self.spark.read.parquet(folders[-1])

    # ------------------------------------------------------------ one day

    def _step(self, day: str, name: str, build: Callable[[], DataFrame]) -> str:
        """Write ``build()`` unless the step already finished; return its folder."""
        root = f"{self.out}/days/{day}/{name}"
        for attempt in list_subdirs(self.spark, root):
            if path_exists(self.spark, f"{root}/{attempt}/_DONE"):
                return f"{root}/{attempt}"
        folder = f"{root}/{uuid.uuid4().hex}"
        build().write.parquet(folder)
        write_marker(self.spark, f"{folder}/_DONE")
        return folder

    def run_days(self, first: dt.date, last: dt.date) -> None:
        """Run each day that isn't finished, in order; payloads are parsed once for all of them."""
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        ends = [f"{day} {END_OF_DAY}" for day in days if str(day) not in {d["day"] for d in self.days}]
        payloads = DailyPayloads(self, ends[0], ends[-1]) if ends else None
        for as_of in ends:
            self.run_day(as_of, payloads)

    def run_day(self, as_of: str, payloads: DailyPayloads | None = None) -> None:
        """Ingest all sources, merge them into the canonical table, carry sold states, label and trim."""
        day = as_of[:10]
        if any(d["day"] == day for d in self.days):
            return
        if self.days and day < self.days[-1]["day"]:
            raise ValueError(f"{day} was never run, and {self.days[-1]['day']} is already finished")
        first = not self.days
        first_as_of = self.first_as_of or as_of
        payloads = payloads or DailyPayloads(self, as_of, as_of)
        json_rows = self._step(day, "json", lambda: payloads.new_rows("json", as_of))
        html_rows = self._step(day, "html", lambda: payloads.new_rows("html", as_of))

        def open_rows(base: DataFrame, is_open: Callable[[str], Column], step: str, schema: T.StructType) -> DataFrame:
            return base.where(is_open(first_as_of)) if first else \
                read_folders(self.spark, self._folders(step)[-1:], schema).where("not settled").drop("settled")

        feed_schema = _with("feed_products", settled=T.BooleanType())
        master_schema = _with("listing_master", added_on=T.DateType(), settled=T.BooleanType())

        def feed() -> DataFrame:
            new = payloads.new_feed_rows(as_of)
            rows = open_rows(self.inputs.table("feed_products"), _open_product, "feed", feed_schema).unionByName(new)
            return C.update_feed_sold_state(rows, payloads.sold_feed_ids(as_of), as_of, SOLD_FEED_DAYS) \
                .withColumn("settled", ~_open_product(as_of))

        feed_rows = self._step(day, "feed", feed)

        def listings() -> DataFrame:
            # Whatever older rows had to give went in on the first day, so later days look at their own only.
            def todays(name: str, folder: str) -> DataFrame:
                added = read_folders(self.spark, [folder], schema_of(name))
                return self.inputs.table(name).unionByName(added) if first else added
            products = read_folders(self.spark, [feed_rows], feed_schema).drop("settled")
            if first:
                products = self.inputs.table("feed_products").where(~_open_product(first_as_of)).unionByName(products)
            new = C.conform_json_source(todays("json_listings_raw", json_rows)) \
                .unionByName(C.conform_html_source(todays("html_listings_raw", html_rows), as_of)) \
                .unionByName(C.recent_feed_listings(products, as_of))
            added = insert_new(new, self.listing_master(), C.KEY).select(*LISTING_COLUMNS) \
                .withColumn("added_on", F.lit(day).cast("date"))
            given = self.inputs.table("listing_master").withColumn("added_on", F.lit(None).cast("date"))
            rows = open_rows(given, _open_listing, "listings", master_schema).unionByName(added)
            # Sold products: those given or settled before this day, and those of today.
            sold = C.sold_codes_since(self.feed_products(), as_of, SYNC_DAYS) \
                .unionByName(C.sold_codes_since(products, as_of, SYNC_DAYS))
            ours = F.col("product_domain") == F.lit(DOMAIN_FEED)
            return C.mark_sold(rows.where(ours), sold, as_of, SYNC_DAYS).unionByName(rows.where(~ours)) \
                .withColumn("settled", ~_open_listing(as_of))

        listing_rows = self._step(day, "listings", listings)

        def labels() -> DataFrame:
            rows = read_folders(self.spark, [listing_rows], master_schema).where("settled").select(*LISTING_COLUMNS)
            if first:
                rows = self.inputs.table("listing_master").where(~_open_listing(first_as_of)).unionByName(rows)
            return classify_models(clean_listings(rows, self.inputs.rules), self.inputs.rules)

        label_rows = self._step(day, "labels", labels)

        def prices() -> DataFrame:
            folders = [*self._folders("labels"), label_rows]
            labelled = read_folders(self.spark, folders, self.spark.read.parquet(label_rows).schema)
            return trim_outliers(labelled, price_bounds(labelled)).select(*LABELLED_COLUMNS)

        done = {"day": day, "json": json_rows, "html": html_rows, "feed": feed_rows, "listings": listing_rows,
                "labels": label_rows, "prices": self._step(day, "prices", prices)}
        record = {"first_as_of": first_as_of, "days": [*self.days, done]}
        write_text(self.spark, f"{self.out}/days/{day}/finished.json", json.dumps(record))
        self.record = record


def run_daily_listing_refresh(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Trimmed model prices after the run of ``as_of``'s day.

    With the same ``out_dir``, a later day builds on the tables that the days before left, and a finished day is not run again.
    """
    as_of = as_of_or_default(as_of)
    tables = DailyTables(spark, tables_dir, out_or_new(spark, out_dir, "daily_listing_refresh"))
    tables.run_day(as_of)
    return tables.trimmed(as_of[:10])


def run_catch_up_daily_runs(spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Run every missed day from ``first_day`` to ``last_day`` (``yyyy-MM-dd``) in order; return the canonical listings.

    By default these are the seven days that end with the latest fetched payload.  Each run sees the payloads fetched until the end of its day.  ``added_on``
    is the day whose run added a row, null for rows that were given.
    """
    out = out_or_new(spark, out_dir, "catch_up_daily_runs")
    tables = DailyTables(spark, tables_dir, out)
    latest = tables.inputs.table("fetched_pages").agg(F.max("fetched_at")).first()[0]
    last = dt.date.fromisoformat(last_day) if last_day else latest and latest.date()
    if last:
        day = dt.date.fromisoformat(first_day) if first_day else last - dt.timedelta(days=6)
        tables.run_days(day, last)
    return tables.listing_master().select(*LISTING_COLUMNS, "added_on")
