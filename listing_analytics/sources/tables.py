"""Reading listing tables and writing results as Parquet.

Parquet has no ``UPDATE`` or ``MERGE``, so tables the jobs change are kept as
snapshots: each write goes to a new numbered folder and readers take the
highest folder whose write finished (``_SUCCESS``).  A failed write therefore
leaves the previous snapshot current, and no job ever deletes or overwrites a
folder it did not just create.  Append-only tables (raw rows, the seen-id
ledger) take new files with ``mode("append")``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_COLUMNS = ["product_code", "product_domain", "product_title", "product_price",
                   "product_info", "product_date", "product_state", "product_location"]

SCHEMAS = {
    "listing_master": "product_code BIGINT, product_domain STRING, product_title STRING, "
                      "product_price BIGINT, product_info STRING, product_date TIMESTAMP_NTZ, "
                      "product_state BOOLEAN, product_location STRING",
    "feed_products": "product_code BIGINT, product_title STRING, product_price BIGINT, "
                     "product_info STRING, product_date TIMESTAMP_NTZ, product_store_code BIGINT, "
                     "safety_pay BOOLEAN, product_state STRING, product_location STRING",
    "json_listings_raw": "store_code BIGINT, location STRING, title STRING, price BIGINT, "
                         "content STRING, image_count INT, keyword STRING, update_time TIMESTAMP_NTZ",
    "html_listings_raw": "store_code BIGINT, title STRING, price BIGINT, category STRING, "
                         "crawl_time STRING, elapsed_time STRING, content STRING, like_count INT, "
                         "chat_count INT, view_count INT, location STRING, product_state BOOLEAN",
    "seen_codes": "product_domain STRING, product_code BIGINT",
    "fetched_pages": "payload_id BIGINT, source STRING, kind STRING, product_code BIGINT, "
                     "page_no INT, fetched_at TIMESTAMP_NTZ, body STRING",
    "feed_reads": "payload_id BIGINT, item_pos INT, product_code BIGINT, product_price BIGINT, product_state STRING, "
                  "fetched_at TIMESTAMP_NTZ",
    "model_rules": "rule_set STRING, priority INT, pattern STRING, label STRING",
    "morph_lexicon": "surface STRING, lemma STRING, tag STRING",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one named table of a folder (``<base_dir>/<name>.parquet``) with its declared columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    if name in SCHEMAS:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])
    return df


# ---------------------------------------------------------------- file system

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record finished steps)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file.  It gets its name once it is whole, so a stopped write leaves none."""
    fs, jpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, jpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


# ---------------------------------------------------------------- sinks

def read_folders(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows of any number of folders that jobs wrote with ``schema``, in one scan; no folders, no rows."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def union_paths(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Union of a base table, whose columns are cast to ``schema``, and the folders appended to it."""
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    base = spark.read.parquet(paths[0]).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return base.unionByName(read_folders(spark, paths[1:], schema)) if paths[1:] else base


class SnapshotTable:
    """A table replaced as a whole by writing numbered snapshots side by side."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit() and \
                    path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self._versions()
        return f"{self.path}/v={versions[-1]:08d}" if versions else None

    def read(self, schema: T.StructType | str | None = None) -> DataFrame | None:
        current = self.current_path()
        if current is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(current)

    def next_path(self) -> str:
        """Folder of the next snapshot, which readers take once it holds ``_SUCCESS``."""
        versions = [int(n[2:]) for n in list_subdirs(self.spark, self.path)
                    if n.startswith("v=") and n[2:].isdigit()]
        return f"{self.path}/v={(max(versions) + 1 if versions else 1):08d}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next snapshot; the old one stays until this write succeeds."""
        target = self.next_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def hide_earlier(self) -> None:
        """Give all snapshots but the newest a name that readers of the whole folder pass over."""
        for version in self._versions()[:-1]:
            fs, old = _fs(self.spark, f"{self.path}/v={version:08d}")
            _, hidden = _fs(self.spark, f"{self.path}/_v{version:08d}")
            fs.rename(old, hidden)


def insert_new(df: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``existing``: inserting one of each key means the first write of a key wins.

    Only the stored keys are read.
    """
    if existing is None:
        return df
    return df.join(existing.select(*keys), keys, "left_anti")


class AppendTable:
    """An append-only table: an optional read-only base plus batch folders written by the jobs.

    Each append goes to its own ``batch=<id>`` folder, so a run can read back
    exactly what it added while readers see the base and every finished batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = base

    def batches(self) -> list[str]:
        """Folders of all finished appends."""
        return [f"{self.path}/{n}" for n in list_subdirs(self.spark, self.path)
                if n.startswith("batch=") and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]

    def read(self) -> DataFrame:
        return union_paths(self.spark, ([self.base] if self.base else []) + self.batches(), self.schema)

    def append(self, df: DataFrame, keep: Sequence[str] = ()) -> str:
        """Write ``df`` as a batch; columns named in ``keep`` are stored too, though :meth:`read` leaves them out."""
        target = f"{self.path}/batch={uuid.uuid4().hex}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], *keep) \
            .write.mode("errorifexists").parquet(target)
        return target
