"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(tables_dir: str, sql: str, tables=("listing_master", "model_rules", "html_listings_raw",
                                             "json_listings_raw", "feed_products", "fetched_pages", "seen_codes",
                                             "morph_lexicon", "feed_reads")):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, expected_rows, columns=None):
    df = spark_df.select(*columns) if columns else spark_df
    got = normalise(df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
