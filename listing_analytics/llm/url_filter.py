"""Page filter by url rules and, where none fits, by trust that spreads over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAMPING = 0.85
ROUNDS = 4
"""Rounds between two checkpoints."""
TOLERANCE = 1e-6
"""Scores are final once no host's score has changed by more than this since the last checkpoint."""
BLOCKED_SHARE = 0.5
"""A host is blocked if it is trusted this much less than distrusted, in units of a host all of whose pages are blocked."""

Rule = tuple[str, str, str]
"""Verdict, host and path prefix."""

RULES: tuple[Rule, ...] = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
                           ("block", "net", "/es/"), ("block", "net", "/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _judged(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pages with host, path, and the longest rule that fits, if any."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)) \
        .withColumn("path", F.regexp_extract(url, parts, 2))

    def choose(column: int) -> F.Column:
        # The longest rule is put outermost, so it is asked first.
        return reduce(lambda other, rule: F.when(
            ((F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])) & F.col("path").startswith(rule[2]),
            F.lit(rule[1] + rule[2] if column else rule[0])).otherwise(other),
            sorted(rules, key=lambda r: len(r[1] + r[2])), F.lit(None).cast("string"))

    return pages.withColumn("rule", choose(1)).withColumn("ruling", choose(0))


def _links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their weights: urls and mail addresses in a page, and each host's parent domain."""
    named = F.regexp_extract_all("html", F.lit(r"(?://|@)([A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)+)"), F.lit(1))
    named = pages.select(F.col("host").alias("a"), F.explode(named).alias("b")) \
        .select("a", F.translate("b", UPPER, LOWER).alias("b"))
    counted = named.where("a <> '' and a <> b").groupBy("a", "b").agg(F.count("*").cast("double").alias("weight"))
    parents = pages.select(F.col("host").alias("a")).distinct() \
        .withColumn("b", F.regexp_replace("a", r"^[^.]+\.", "")).where("b <> a and instr(b, '.') > 0")
    return counted.unionByName(parents.withColumn("weight", F.lit(1.0))) \
        .groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def host_trust(judged: DataFrame) -> DataFrame:
    """``host, trust, distrust`` by PageRank of walks along the links between hosts.

    Trust starts at hosts with allowed pages and spreads along the links; a host deals it out among all
    that it links to, so a link from a long list of links gives little.  Distrust is the share of a walk from a host
    that falls on blocked pages: a host gets the mean of those that it links to, however many others link there.
    Seeds are weighted by the share of a host's pages that the rules judge so.  Rounds go on until the
    scores stand still; each one shrinks the changes by 15 % at least, so they do on any graph.
    """
    links = _links(judged)
    out = links.groupBy("a").agg(F.sum("weight").alias("all"))
    shares = links.join(out, "a").select("a", "b", (F.col("weight") / F.col("all")).alias("share"))
    ways = shares.select(F.lit("distrust").alias("kind"), "a", "b", "share") \
        .unionByName(shares.select(F.lit("trust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "share")).checkpoint()
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruling", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("ruling", F.lit("")) == "block").cast("double")).alias("distrust")) \
        .unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0").checkpoint()
    start = seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores, change = start, 1.0
    while change > TOLERANCE:
        before = scores
        for _ in range(ROUNDS):
            moved = scores.withColumnRenamed("host", "b").join(ways, ["kind", "b"]) \
                .select("kind", F.col("a").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
            scores = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        change = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "host") \
            .agg(F.abs(F.sum("score")).alias("change")).agg(F.max("change")).first()[0] or 0.0
    return scores.groupBy("host").pivot("kind", ["trust", "distrust"]).sum("score").fillna(0.0)


def filtered_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, trust, distrust``.

    The longest rule that fits the url decides.  Otherwise the page's host is blocked if
    distrust outweighs trust by half of what a fully blocked host starts with, and allowed if not.  Pages
    without a host have no links and are allowed.  A null url has an empty host and path.
    """
    judged = _judged(pages.select("page_id", "url", "html"), rules)
    hosts = host_trust(judged)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust - trust >= BLOCKED_SHARE * (1 - DAMPING), "block").otherwise("allow")
    return judged.drop("html", "url").join(hosts, "host", "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("ruling", by_host).alias("verdict"),
                trust.alias("trust"), distrust.alias("distrust"))


def run_filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the ``pages`` table."""
    return filtered_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
