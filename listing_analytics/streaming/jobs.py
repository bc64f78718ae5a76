"""Structured Streaming jobs over landed tables.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint under the output folder and runs with ``availableNow`` (process
what has landed, then stop), the usual way to run a stream on a schedule.  A
rerun with the same output folder resumes from the checkpoint, so rows are
neither lost nor repeated.

Sinks are either the exactly-once Parquet file sink or ``foreachBatch``
writers that put each micro-batch in its own ``batch=<id>`` folder and skip
a batch whose folder already finished: a replayed batch rewrites nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DOMAIN_HTML, DOMAIN_JSON
from ..functions.rules import load_rules
from ..operators.classify import LABELLED_COLUMNS, classify_models
from ..operators.cleaning import CLEANED_COLUMNS, clean_listings
from ..operators.conform import new_ids
from ..operators.dedup import first_per_key
from ..sources import payloads as P
from ..sources.tables import LISTING_COLUMNS, list_subdirs, path_exists, read_table, schema_of, table_path, union_paths
from ..plans.context import out_or_new


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A named table read as a file stream with its declared schema.

    Tables are folders of Parquet files; a table stored as a single file is
    matched with a one-file glob.
    """
    path = table_path(tables_dir, name)
    fs_path = path if _is_dir(spark, path) else path[: -len(".parquet")] + "[.]parquet"
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(fs_path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it may outgrow memory; the session stays as it was."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _file_sink(df: DataFrame, out: str, name: str) -> str:
    path = f"{out}/{name}"
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", f"{out}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return path


def _finished_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id -> the first finished folder written for it."""
    done: dict[int, str] = {}
    for name in list_subdirs(spark, table_dir):
        if not name.startswith("batch="):
            continue
        batch = int(name[len("batch="):].split(".", 1)[0])
        if batch not in done and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            done[batch] = f"{table_dir}/{name}"
    return done


def write_batch_once(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write one micro-batch under ``<table_dir>`` unless that batch already finished.

    Each attempt writes a new ``batch=<id>.<attempt>`` folder, so an attempt
    that died half-way is simply ignored by readers and never deleted.
    """
    done = _finished_batches(df.sparkSession, table_dir)
    if batch_id in done:
        return done[batch_id]
    target = f"{table_dir}/batch={batch_id:010d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_batches(spark: SparkSession, table_dir: str, schema, before: int | None = None) -> DataFrame:
    """Union of the finished batches of a table, optionally only those before a batch id."""
    done = _finished_batches(spark, table_dir)
    paths = [p for b, p in sorted(done.items()) if before is None or b < before]
    return union_paths(spark, paths, schema)


def _for_each_batch(df: DataFrame, out: str, name: str, handler: Callable[[DataFrame, int], None]) -> None:
    query = (df.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{out}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    _run_to_end(query)


# ---------------------------------------------------------------- jobs

def run_stream_clean_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean canonical listings as they land and append them to the cleaned table.

    Rules are read once when the stream starts; each row is cleaned on its
    own (no state), so the stream output equals the batch cleaning.
    """
    out = out_or_new(spark, out_dir, "stream_clean_listings")
    rules = load_rules(read_table(spark, tables_dir, "model_rules"))
    cleaned = clean_listings(stream_table(spark, tables_dir, "listing_master"), rules)
    path = _file_sink(cleaned.select(*CLEANED_COLUMNS), out, "cleaned")
    return spark.read.parquet(path).select(*CLEANED_COLUMNS)


def run_process_pending_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label listings not processed before: clean, classify, append to the labelled table.

    Progress lives in the checkpoint and is committed only after the batch's
    files are written, so a stop loses or repeats nothing; rows matching no
    model are consumed and not retried.
    """
    out = out_or_new(spark, out_dir, "process_pending_listings")
    rules = load_rules(read_table(spark, tables_dir, "model_rules"))
    labelled = classify_models(clean_listings(stream_table(spark, tables_dir, "listing_master"), rules), rules)
    path = _file_sink(labelled, out, "labelled")
    return spark.read.parquet(path).select(*LABELLED_COLUMNS)


def run_dedup_listings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emit each (domain, code) once, the first row seen for it; keys never expire.

    The seen keys are streaming state.
    """
    out = out_or_new(spark, out_dir, "dedup_listings_stream")
    first = stream_table(spark, tables_dir, "listing_master").dropDuplicates(["product_domain", "product_code"])
    with state_on_disk(spark):
        path = _file_sink(first.select(*LISTING_COLUMNS), out, "deduplicated")
    return spark.read.parquet(path).select(*LISTING_COLUMNS)


JSON_ROW_SCHEMA = "payload_id BIGINT, store_code BIGINT, location STRING, title STRING, price BIGINT, " \
                  "content STRING, image_count INT, keyword STRING, update_time TIMESTAMP_NTZ"
QUARANTINE_SCHEMA = "payload_id BIGINT, source STRING, kind STRING, reason STRING"


def run_stream_json_listing_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract JSON detail payloads as they land; unusable payloads go to a quarantine table."""
    out = out_or_new(spark, out_dir, "stream_json_listing_details")
    pages = P.pages_of(stream_table(spark, tables_dir, "fetched_pages"), DOMAIN_JSON, "detail")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(P.json_details_of(batch), f"{out}/json_listings_raw", batch_id)
        write_batch_once(P.payload_quarantine(batch), f"{out}/quarantine", batch_id)

    _for_each_batch(pages, out, "json_details", handle)
    return read_batches(spark, f"{out}/json_listings_raw", _schema(JSON_ROW_SCHEMA))


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


STATE_SCHEMA = "product_code BIGINT, sold BOOLEAN, last_date TIMESTAMP_NTZ, n_rows BIGINT"


def run_stream_feed_state_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current state per feed product from a stream of raw re-reads; sold never reverts.

    A streaming aggregation keeps (sold, last date, rows) per code in the
    state store and emits only changed codes each batch; those are written as
    a batch of upserts.  The current table is the latest upsert per code.
    """
    out = out_or_new(spark, out_dir, "stream_feed_state_upsert")
    feed = stream_table(spark, tables_dir, "feed_products")
    state = feed.groupBy("product_code").agg(
        F.max(F.when(F.col("product_state") == F.lit(P.SOLD_LABEL), 1).otherwise(0)).alias("sold_flag"),
        F.max("product_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))
    changes = state.select("product_code", (F.col("sold_flag") == 1).alias("sold"), "last_date", "n_rows")
    query = (changes.writeStream.outputMode("update")
             .foreachBatch(lambda b, i: write_batch_once(b.withColumn("batch_id", F.lit(i)),
                                                         f"{out}/feed_state_upserts", i))
             .option("checkpointLocation", f"{out}/_checkpoints/feed_state")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return current_feed_state(spark, out)


def current_feed_state(spark: SparkSession, out: str) -> DataFrame:
    """The upsert table resolved to one row per code: the row of the latest batch."""
    schema = _schema(STATE_SCHEMA + ", batch_id BIGINT")
    upserts = read_batches(spark, f"{out}/feed_state_upserts", schema)
    latest = first_per_key(upserts, ["product_code"], [-F.col("batch_id")])
    return latest.select("product_code", "sold", "last_date", "n_rows")


SEEN_SCHEMA = "product_domain STRING, product_code BIGINT"


def run_ingest_unseen_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search pages streamed in yield each unseen id once per marketplace; emitted ids join the ledger.

    The ledger is the seen-id table plus the ids this stream recorded in
    earlier batches; a batch writes its new ids first and records them in the
    ledger after, and a replayed batch reads the ledger as it was before it.
    """
    out = out_or_new(spark, out_dir, "ingest_unseen_stream")
    base = table_path(tables_dir, "seen_codes")
    pages = stream_table(spark, tables_dir, "fetched_pages").where(F.col("kind") == F.lit("search"))
    keys = ["product_domain", "product_code"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = (P.json_search_ids(batch).select(F.lit(DOMAIN_JSON).alias("product_domain"), "product_code")
               .unionByName(P.html_link_ids(batch).select(F.lit(DOMAIN_HTML).alias("product_domain"),
                                                          "product_code")))
        ledger = union_paths(spark, [base], _schema(SEEN_SCHEMA)).unionByName(
            read_batches(spark, f"{out}/seen_codes", _schema(SEEN_SCHEMA), before=batch_id))
        written = write_batch_once(new_ids(ids, ledger, keys), f"{out}/new_ids", batch_id)
        write_batch_once(spark.read.parquet(written), f"{out}/seen_codes", batch_id)

    _for_each_batch(pages, out, "unseen", handle)
    return read_batches(spark, f"{out}/new_ids", _schema(SEEN_SCHEMA))


SALE_SCHEMA = "product_code BIGINT, sold_at TIMESTAMP_NTZ"


def run_stream_sold_transitions(spark: SparkSession, tables_dir: str, days: int = 14, out_dir: str | None = None) -> DataFrame:
    """When each feed product was first reported sold, as products and sold-feed pages stream in.

    A page marks a product that is stored as on sale, with a date less than ``days`` before the page.  Either may come first,
    however late, so both stay in the state of the join, without repeats.  Each batch adds its earliest sale of every
    product; the earliest of all batches counts.
    """
    out = out_or_new(spark, out_dir, "stream_sold_transitions")
    products = stream_table(spark, tables_dir, "feed_products").where(F.col("product_state") == F.lit(P.ON_SALE_LABEL)) \
        .where("product_code is not null and product_date is not null") \
        .select("product_code", "product_date").dropDuplicates()
    sales = P.dated_sold_ids(stream_table(spark, tables_dir, "fetched_pages")) \
        .withColumnRenamed("product_code", "sold_code").dropDuplicates()
    sold = products.join(sales, (F.col("product_code") == F.col("sold_code")) & (F.col("product_date") <= F.col("sold_at"))
                         & (F.col("product_date") > F.col("sold_at") - F.make_dt_interval(F.lit(days))))

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("product_code").agg(F.min("sold_at").alias("sold_at"))

    with state_on_disk(spark):
        _for_each_batch(sold, out, "sales", lambda batch, i: write_batch_once(earliest(batch), f"{out}/sales", i))
    return earliest(read_batches(spark, f"{out}/sales", _schema(SALE_SCHEMA)))


__all__ = ["run_stream_sold_transitions", "run_stream_clean_listings", "run_process_pending_listings", "run_dedup_listings_stream",
           "run_stream_json_listing_details", "run_stream_feed_state_upsert", "run_ingest_unseen_stream"]
