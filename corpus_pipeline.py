"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.decontamination import benchmark_matches
from listing_analytics.llm.near_duplicates import near_duplicates
from listing_analytics.llm.packing import packed_sequences, read_tokenizer
from listing_analytics.llm.repeated_passages import without_repeated_passages
from listing_analytics.llm.toxicity import label_categories, toxicity_scores
from listing_analytics.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject.

    Documents without an id get one above all others, as the later stages tell documents apart by id.
    """
    labels = label_categories(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    kept = toxicity_scores(docs, labels, ["junk", "toxic"], carry=docs.columns).where(~F.col("rejected")).select("carried.*")
    return kept.withColumn("doc_id", F.coalesce("doc_id", F.monotonically_increasing_id() + (max(last, 0) + 1)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones already have."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    out = without_repeated_passages(docs, carry=others or ["doc_id"])
    return out.select("doc_id", "text", *(F.col("carried")[c].alias(c) for c in others),
                      F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(matches.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return packed_sequences(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.  Each result is written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
