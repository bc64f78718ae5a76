"""Training-corpus operators: split, tokenise, tag, count, prune, encode and pad.

Token arrays are never edited row by row in Python.  Each text is named by
its SHA-256 (``text_id``), texts are de-duplicated by that name, exploded once
into a ``(text_id, pos, token)`` table, joined to the lexicon, stopwords and
vocabulary with ordinary joins, and regrouped by ``text_id`` with the positions
restoring order.  The exploded table carries the 64-character name, never the
text itself, so a long description does not repeat once per token.  Because
tokens depend only on the text, the regrouped arrays join back to every row
carrying that text, which keeps the result independent of partitioning and
recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Token pattern: maximal runs of Hangul (jamo, compatibility jamo, syllables),
# of Latin a-z, or of digits, read from lower-cased text.
HANGUL = "\\x{1100}-\\x{11FF}\\x{3131}-\\x{318E}\\x{AC00}-\\x{D7A3}"
TOKEN_PATTERN = f"[{HANGUL}]+|[a-z]+|[0-9]+"

SPLIT_KEY = ["product_domain", "product_code"]
TEXT_ID = "text_id"


def with_text_id(rows: DataFrame) -> DataFrame:
    """Add ``text_id``, the hex SHA-256 of ``text`` (null for a null text), unless it is there already."""
    if TEXT_ID in rows.columns:
        return rows
    return rows.withColumn(TEXT_ID, F.sha2(F.col("text"), 256))


def split_hash(seed: int, cols: list[str] = SPLIT_KEY) -> Column:
    """First 32 bits (big-endian) of MD5 over ``seed:domain:code`` as a non-negative BIGINT."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def train_test_split(rows: DataFrame, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """Add ``split``: 'test' when the key hash falls below ``test_share * 2^32``, else 'train'."""
    cut = test_share * 2 ** 32
    return rows.withColumn("split", F.when(split_hash(seed).cast("double") < F.lit(cut), F.lit("test"))
                           .otherwise(F.lit("train")))


def raw_tokens(text: Column) -> Column:
    """Token runs of the lower-cased text, in order (empty text gives an empty array)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """Smallest lemma per surface form."""
    return lexicon.groupBy("surface").agg(F.min("lemma").alias("lemma"))


def tag_table(lexicon: DataFrame) -> DataFrame:
    """Smallest part-of-speech tag per surface form."""
    return lexicon.groupBy("surface").agg(F.min("tag").alias("lex_tag"))


def script_tag(token: Column) -> Column:
    """Fallback tag by script: Hangul 'Noun', Latin 'Alpha', digits 'Number'."""
    return (F.when(token.rlike(f"^[{HANGUL}]+$"), F.lit("Noun"))
            .when(token.rlike("^[a-z]+$"), F.lit("Alpha"))
            .when(token.rlike("^[0-9]+$"), F.lit("Number")))


def exploded_lemmas(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(text_id, pos, token)`` for distinct texts, tokens mapped to lemmas where the lexicon knows them."""
    # Dealt out by name, so that the tokens of a text can be put together again where they are.
    distinct = with_text_id(texts).where(F.col(TEXT_ID).isNotNull()).select(TEXT_ID, "text").repartition(TEXT_ID).distinct()
    ex = distinct.select(TEXT_ID, F.posexplode(raw_tokens(F.col("text"))).alias("pos", "raw"))
    lem = lemma_table(lexicon).withColumnRenamed("surface", "raw")
    return (ex.join(lem, "raw", "left")
            .select(TEXT_ID, "pos", F.coalesce(F.col("lemma"), F.col("raw")).alias("token")))


def regroup(exploded: DataFrame, value: str, alias: str) -> DataFrame:
    """Per text, ``value`` of its exploded rows as an array in ``pos`` order.

    One group holds the tokens of one text, so its size is bounded by the
    longest text, whatever the number of rows.
    """
    return exploded.groupBy(TEXT_ID).agg(F.sort_array(F.collect_list(F.struct("pos", value))).getField(value).alias(alias))


def attach_by_text(rows: DataFrame, per_text: DataFrame, alias: str, element: str) -> DataFrame:
    """Join a per-text array back to the rows; texts with no tokens get an empty array."""
    empty = F.array().cast(f"array<{element}>")
    return with_text_id(rows).join(per_text, TEXT_ID, "left").withColumn(alias, F.coalesce(F.col(alias), empty))


def lemma_counts(rows: DataFrame, lexicon: DataFrame, split: str = "train") -> DataFrame:
    """Occurrences of each lemma token over rows of ``split`` (a text on two rows counts twice).

    Tokens are counted before they are mapped to lemmas (partial aggregation before the shuffle), so no text is shuffled.
    """
    counts = rows.where(F.col("split") == F.lit(split)).select(F.explode(raw_tokens(F.col("text"))).alias("surface")) \
        .groupBy("surface").agg(F.count(F.lit(1)).alias("count"))
    return counts_of_lemmas(counts, lexicon)


def counts_of_lemmas(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Counts by ``surface`` added up for each lemma token."""
    return (counts.join(lemma_table(lexicon), "surface", "left")
            .groupBy(F.coalesce("lemma", "surface").alias("token")).agg(F.sum("count").alias("count")))


def tag_counts(pairs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences of each unstemmed title and description token with its tag, over all rows.

    Tokens are counted first (partial aggregation before the shuffle), then
    tagged: the tag depends only on the token.
    """
    title = pairs.select(F.explode(raw_tokens(F.col("product_title"))).alias("token"))
    info = pairs.select(F.explode(raw_tokens(F.col("product_info"))).alias("token"))
    return tagged(title.unionByName(info).groupBy("token").agg(F.count(F.lit(1)).alias("count")), lexicon)


def tagged(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Counts by unstemmed ``token``, each with its tag."""
    tags = tag_table(lexicon).withColumnRenamed("surface", "token")
    return (counts.join(tags, "token", "left")
            .select("token", F.coalesce(F.col("lex_tag"), script_tag(F.col("token"))).alias("tag"), "count"))


def stopwords(tagged: DataFrame, counts: DataFrame, stop_tags: list[str], rare_max: int = 30) -> DataFrame:
    """Tokens ever seen with a stop tag (source 'tag') plus rare train tokens (source 'rare')."""
    by_tag = tagged.where(F.col("tag").isin(stop_tags)).select("token", F.lit("tag").alias("source"))
    rare = counts.where(F.col("count") <= F.lit(rare_max)).select("token", F.lit("rare").alias("source"))
    return by_tag.unionByName(rare).groupBy("token").agg(F.max("source").alias("source"))


def vocabulary(counts: DataFrame, cap: int = 10657) -> DataFrame:
    """The ``cap - 2`` most frequent tokens (ties by token) with ids from 2; 0 pads, 1 is unknown.

    The top-k runs as a bounded ``TakeOrderedAndProject``; numbering happens
    on that bounded result only.
    """
    top = counts.orderBy(F.desc("count"), F.asc("token")).limit(max(cap - 2, 0))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("token")))
    return top.select("token", (rank + F.lit(1)).cast("int").alias("id"), "count")


def pad_left(ids: Column, length: int) -> Column:
    """First ``length`` ids, left-padded with zeros to exactly ``length``."""
    head = F.slice(F.coalesce(ids, F.array().cast("array<int>")), 1, length)
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(length) - F.size(head)).cast("int"))
    return F.concat(pad, head)


def surface_codes(codes: DataFrame, lexicon: DataFrame, names: Sequence[str]) -> DataFrame:
    """Ids by unstemmed ``surface`` from ids by lemma ``token``, in the columns ``names``; 1 for lemmas without an id.

    Surfaces that are missing here are unknown.
    """
    lemmas = lemma_table(lexicon)
    known = lemmas.join(codes, F.col("lemma") == F.col("token"), "left") \
        .select("surface", *[F.coalesce(n, F.lit(1)).alias(n) for n in names])
    return codes.withColumnRenamed("token", "surface").join(lemmas, "surface", "left_anti") \
        .select("surface", *[F.coalesce(n, F.lit(1)).alias(n) for n in names]).unionByName(known)


def encode_rows(rows: DataFrame, codes: DataFrame, names: Sequence[str], length: int) -> DataFrame:
    """Replace ``text`` by the first ``length`` ids of its tokens, an array for each column ``names`` of ``codes``.

    ``codes`` is a stored copy of :func:`surface_codes`; tokens with id 0 are left out, those that it lacks get 1.
    Rows carry a stored ``row_id`` of their own, a number, so that tokens are put together again without comparing
    texts.  A token travels as one number, with its position above its id.
    """
    keys = [c for c in rows.columns if c != "text"]
    tokens = rows.repartition("row_id").select(*keys, F.posexplode_outer(raw_tokens(F.col("text"))).alias("pos", "surface"))

    def placed(name: str) -> Column:
        code = F.coalesce(F.col(name), F.lit(1))
        return F.when(F.col("surface").isNotNull() & (code > 0), F.shiftleft(F.col("pos").cast("bigint"), 32) + code)

    def ids(name: str) -> Column:
        return F.transform(F.slice(F.sort_array(name), 1, length), lambda x: x.bitwiseAND(F.lit(2 ** 32 - 1)).cast("int"))
    return tokens.join(codes, "surface", "left").select(*keys, *[placed(n).alias(n) for n in names]) \
        .groupBy(*keys).agg(*[F.collect_list(n).alias(n) for n in names]) \
        .select(*keys, *[ids(n).alias(n) for n in names])


def encode(tokens: DataFrame, vocab: DataFrame, stop: DataFrame | None = None) -> DataFrame:
    """Per-token ids: vocabulary id, or 1 for unknown tokens.  Tokens of ``stop``, which has none of the vocabulary, are left out."""
    codes = vocab.select("token", "id")
    if stop is not None:
        codes = codes.unionByName(stop.select("token", F.lit(0).alias("id")))
    return (tokens.join(codes, "token", "left")
            .select(TEXT_ID, "pos", "token", F.coalesce(F.col("id"), F.lit(1)).alias("id")).where("id > 0"))
