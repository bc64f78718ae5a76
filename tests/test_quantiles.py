"""Exact quantiles from value counts equal pandas' linear quantiles, group by group."""

import math
import random

import pandas as pd

from listing_analytics.operators.quantiles import exact_quantiles, median_summary


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for g in range(40):
        size = rnd.choice([1, 2, 3, 5, 17, 200])
        domain = rnd.choice([10, 50, 10_000])
        for _ in range(size):
            price = None if rnd.random() < 0.05 else rnd.randrange(domain) * 1000
            rows.append((f"m{g}", price))
    rows.append(("only_nulls", None))
    rows.append(("only_nulls", None))
    return rows


def _pandas(rows, probs):
    frame = pd.DataFrame(rows, columns=["g", "v"])
    out = {}
    for g, part in frame.groupby("g"):
        vals = part["v"].dropna().astype(float)
        out[g] = (len(part), [None if vals.empty else float(vals.quantile(p)) for p in probs])
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-6)


def test_exact_quantiles_match_pandas(spark):
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    for seed in (1, 2):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "g string, v bigint").repartition(7)
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], probs, "v").collect()}
        want = _pandas(rows, probs)
        assert set(got) == set(want)
        for g, (n, qs) in want.items():
            assert got[g]["n_rows"] == n
            for i, q in enumerate(qs):
                assert _close(got[g][f"q{i}"], q), (g, probs[i], got[g][f"q{i}"], q)


def test_exact_quantiles_equal_spark_percentile(spark):
    from pyspark.sql import functions as F
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, v bigint")
    mine = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, ["g"], [0.05, 0.95], "v").collect()}
    builtin = df.groupBy("g").agg(F.percentile(F.col("v").cast("double"), F.array(F.lit(0.05), F.lit(0.95))).alias("q"))
    for r in builtin.collect():
        want = (None, None) if r["q"] is None else tuple(r["q"])
        assert _close(mine[r["g"]][0], want[0]) and _close(mine[r["g"]][1], want[1])


def test_median_summary_keeps_price_type_and_counts_repeats(spark):
    df = spark.createDataFrame([("a", 10), ("a", 10), ("a", 40), ("b", 7)], "phone_model_name string, product_price bigint")
    got = {r["phone_model_name"]: r for r in median_summary(df, ["phone_model_name"]).collect()}
    assert (got["a"]["n_rows"], got["a"]["min_price"], got["a"]["median_price"], got["a"]["max_price"]) == (3, 10, 10.0, 40)
    assert (got["b"]["n_rows"], got["b"]["median_price"]) == (1, 7.0)
    assert dict(median_summary(df, ["phone_model_name"]).dtypes)["min_price"] == "bigint"
