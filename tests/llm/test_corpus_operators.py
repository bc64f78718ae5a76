"""Training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from listing_analytics.llm import (decontamination, near_duplicates, neighbours, packing, quality, repeated_passages,
                                   sharding, token_trees, toxicity, url_filter)
from listing_analytics.llm.samples import labelled_sample

DOCUMENT = "doc_id long, text string, shard string, keys int"


def words(rnd, n):
    return [rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("klmnprst") for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts, copies with a few changed words, shared passages, empty and null texts, a long one; clashing columns."""
    rnd = random.Random(5)
    texts = [" ".join(words(rnd, rnd.choice([1, 4, 5, 30, 80, 200]))) for _ in range(60)]
    passage = words(rnd, 40)
    for base in range(0, 60, 3):
        for _ in range(3):
            copy = texts[base].split()
            for _ in range(len(copy) // 60 + 1):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append("\n ".join(copy))
        texts.append(" ".join(words(rnd, 20) + passage[rnd.randrange(20):] + words(rnd, 9)))
    texts += ["", None, "   ", "Same Text", "same text", texts[0], " ".join(words(rnd, 9000)), "é ü " * 30]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    return rows, spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCUMENT).repartition(5)


def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_near_duplicates_equal_brute_force(spark, corpus):
    rows, docs = corpus
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if a < b and same and 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty(spark)).isEmpty()


def test_sketches_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    one, other = (near_duplicates.sketch(np.zeros(1000, np.int64), s, 1, 512)[0] for s in (a, b))
    assert abs((one == other).mean() - 800 / 1200) < 0.08
    assert (near_duplicates.sketch(np.zeros(1, np.int64), a[:1], 1, 512) < np.iinfo(np.uint64).max).all()


@pytest.mark.parametrize("shard_bytes", [1 << 22, 2000])
def test_repeated_passages_equal_brute_force(spark, corpus, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rows, docs = corpus
    first, want = {}, {}
    for i, text in rows:
        w = (text or "").split()
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone) if gone else text)
    out = repeated_passages.without_repeated_passages(docs, carry=["keys"])
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == want
    assert out.where("carried.keys = 1").count() == len(rows)
    assert repeated_passages.without_repeated_passages(empty(spark)).isEmpty()


def test_special_tokens_are_encoded_as_the_tokenizer_does(spark):
    tokenizer = packing.read_tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_str(tokenizer)
    texts = ["a <|endoftext|> b", "A<|endoftext|>B <|startoftext|>", "<|ENDOFTEXT|> A|B", "<|endoftext|", "| X |", "É É<|endoftext|>É"]
    ids, offsets = packing.WordTokens(tokenizer).encode(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], text


def test_packing_is_an_exact_round_trip(spark, corpus):
    from tokenizers import Tokenizer
    rows, docs = corpus
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    tokenizer = packing.read_tokenizer("word_bpe_49k.json")
    for r in packing.packed_sequences(docs, tokenizer).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        joined = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.start))
        assert zlib.crc32(joined) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        total = sum(r.length for r in parts)
        assert [r.offset for r in parts] == [sum(r.length for r in parts[:k]) for k in range(len(parts))]
        assert total <= 4096 and total & (total - 1) == 0
    assert packing.packed_sequences(empty(spark), tokenizer).isEmpty()


def test_shards_are_even_and_gapless(spark, corpus):
    rows, docs = corpus
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in sharding.sharded(docs, 3).collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(rows)
    largest = max(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert sharding.sharded(empty(spark)).isEmpty()


def test_token_trees_follow_edits():
    count = token_trees._counter(token_trees.read_ranks("byte_bpe_50k.tiktoken"))
    rnd = random.Random(2)
    parts = ["a", "the", "'s", " ", "  ", "\n", "7", "é", ".", "!?", "don't", "\t", "word"]
    for n in [0, 1, 50, 2000] * 10:
        text = "".join(rnd.choice(parts) for _ in range(n))
        tree = token_trees.CountTree.of(text, count)
        for _ in range(5):
            start, length = rnd.randint(0, len(text) + 2), rnd.choice([0, 1, 3, 900])
            new = "".join(rnd.choice(parts) for _ in range(rnd.choice([0, 1, 30])))
            want = text[:start] + new + text[start + length:]
            text, _ = tree.edit(text, start, length, new, count)
            assert text == want and (tree.tokens[1], tree.characters[1]) == (count(want), len(want))


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.argsort(-scores)[:20].tolist()))
        assert len(found[q]) == 20
    assert hits >= 0.9 * 20 * 60
    few = neighbours.nearest_neighbours(df.where("vec_id < 5 or vec_id > 9000"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert neighbours.nearest_neighbours(df.where("vec_id = 9001"), F.lit(True)).isEmpty()


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(2)
    spread = rng.normal(size=(8000, 24))
    clustered = rng.normal(size=(200, 24))[rng.integers(200, size=8000)] + spread * 0.05
    clustered /= np.linalg.norm(clustered, axis=1, keepdims=True)

    def work(vectors):
        curves = neighbours.choose_curves(vectors, np.linalg.norm(vectors, axis=1).max(), 20)
        return 3 * len(curves.starts) / (curves.starts.shape[1] + 1)

    assert work(clustered) < 0.1 < work(spread) < 2
    assert work(spread[:30]) == 3  # one range, which a query looks through once


def test_neighbours_find_copies_that_are_a_third_of_the_rows(spark):
    vectors = np.random.default_rng(6).normal(size=(6000, 24))
    vectors[::3] = vectors[0] * 1.5
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    asking = [i for i, best in enumerate(scores.argmax(axis=1).tolist()) if i % 3 and best % 3 == 0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id").isin([*asking, 3])).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    copies = list(range(0, 66, 3))
    assert len(asking) > 50 and all(found[q] == copies[:20] for q in asking)
    assert found[3] == [i for i in copies if i != 3][:20]


def test_benchmark_items_with_other_values_match(spark):
    item = "Yesterday Anna bought 12 apples and gave 5 km of rope to the old man before Anna went home."
    docs = spark.createDataFrame([
        (1, "Well. " + item), (2, item.replace("Anna", "Bert").replace("12", "99").replace("km", "miles")),
        (3, item.replace("Anna", "Bert", 1)), (4, None), (5, ""), (None, item), (6, "Yesterday Anna bought 12 apples.")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    # Document 3 has another name once, and then 17 words in a row as they are in the item.
    assert got == {(1, 7, True), (2, 7, False), (3, 7, True)}


def matches(spark, text, item):
    docs, benchmark = (spark.createDataFrame([(1, x)], f"{i} long, text string") for i, x in [("doc_id", text), ("item_id", item)])
    return [(r.n_words, r.exact) for r in decontamination.benchmark_matches(docs, benchmark).collect()]


def test_slots_are_compared_within_stretches(spark):
    item = "If a man eats 2 apples every day and sleeps for 2 days, how many are left at the end?"
    assert matches(spark, item.replace("2 apples", "3 apples").replace("2 days", "5 days"), item) == [(20, False)]
    item = "Then Anna saw 12 red birds near the lake and Anna told him."
    assert matches(spark, item.replace("Anna", "Bert"), item) == [(13, False)]
    assert matches(spark, item.replace("Anna", "Bert", 1), item) == []


def test_dense_and_short_items_match_when_copied(spark):
    dense = "A car goes 60 km at 30 km/h for 2 h, 90 km at 45 km/h for 2 h."
    titles = "The Old Man And The Sea By The Great River Of New York"
    short = "Who painted the ceiling of the chapel?"
    for item, n_words in [(dense, 19), (titles, 13), (short, 7)]:
        assert matches(spark, f"they asked {item} and went on", item) == [(n_words, True)]
    assert matches(spark, "Who painted the floor of the chapel?", short) == []


def test_very_short_items_match_as_sentence_or_line(spark):
    for text in ("Is it so? Yes.", "Yes", "(Yes.) And then", "first line\nYes\nlast line", "Is it so: \"yes!\" he said"):
        assert matches(spark, text, "Yes") == [(1, True)], text
    for text in ("Yes it is", "It was Paris, yes and more", "They said yes and\nwent", ""):
        assert matches(spark, text, "Yes") == [], text
    assert matches(spark, "They asked. Why 7? And went on", "Why 7?") == [(2, True)]
    assert matches(spark, "In New York it rained", "New York") == []


def test_trust_is_shared_among_links(spark):
    """A long list of links gives each host next to no trust, so one that links to a blocked host only stays blocked."""
    links = "".join(f'<a href="http://site{i}.org/">' for i in range(300)) + '<a href="http://shady.org/">'
    pages = spark.createDataFrame([
        (1, "http://directory.com/", links), (2, "http://shady.org/", '<a href="http://bad.net/es/1">'),
        (3, "http://bad.net/es/1", ""), (4, "http://friend.com/", '<a href="http://known.org/">'),
        (5, "http://known.org/", '<a href="http://bad.net/es/1"><a href="http://site1.org/">')], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filtered_pages(pages).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_url_rules(spark):
    pages = spark.createDataFrame([
        (1, "http://A.example.com/en/x", ""), (2, "https://www.example.com/en/", None), (3, "http://x.com/a?b", ""),
        (4, "http://y.net/es/1", ""), (5, None, None), (6, "no host", ""), (7, "http://notcom/en/", ""),
        (8, "http://z.org/p#f", '<a href="http://y.net/es/1">')], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filtered_pages(pages).collect()}
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2][2:] == ("www.example.com/en/", "allow") and got[3] == ("x.com", "/a", "com/", "allow")
    assert got[4][2:] == ("net/es/", "block") and got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2] is None and got[8] == ("z.org", "/p", None, "block")


@pytest.mark.parametrize("n_hosts", [1, 2, 40])
def test_all_hosts_around_a_blocked_one_are_blocked(spark, n_hosts):
    farm = [(i, f"http://farm{i}.org/", '<a href="http://bad.net/es/1">') for i in range(n_hosts)]
    others = [(100, "http://bad.net/es/1", ""), (101, "http://fine.org/", '<a href="http://other.org/">')]
    pages = spark.createDataFrame(farm + others, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filtered_pages(pages).collect()}
    assert got == {**{i: "block" for i in range(n_hosts)}, 100: "block", 101: "allow"}


def test_trust_is_final_where_links_form_a_cycle(spark):
    pages = spark.createDataFrame([
        (1, "http://a.net/es/1", '<a href="http://b.org/">'), (2, "http://b.org/", '<a href="http://a.net/">')],
        "page_id long, url string, html string")
    got = {r.host: r.distrust for r in url_filter.filtered_pages(pages).collect()}
    assert abs(got["a.net"] - 0.15 / (1 - 0.85 ** 2)) < 1e-5 and abs(got["b.org"] - 0.85 * got["a.net"]) < 1e-5


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_sample_takes_the_smallest_hashes_of_each_class(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 1).when(F.col("doc_id") % 10 == 1, None).otherwise(0).alias("good"))
    got = labelled_sample(docs, labels.unionByName(labels), ["good"], 200).to_pydict()
    hashed = labels.dropna().select("good", F.xxhash64("doc_id").alias("h"), "doc_id").orderBy("h").collect()
    want = sorted(r.doc_id for good in (0, 1) for r in [r for r in hashed if r.good == good][:200])
    assert got["labelled_id"] == want


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    rows = quality.scored_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_toxicity_chain_on_other_documents(tables):
    docs, labels = tables
    known = toxicity.label_categories(labels)
    fitted = toxicity.toxicity_scores(docs, known.where("doc_id % 5 <> 0"), ["junk", "toxic"])
    rows = fitted.select("doc_id", "rejected").join(labels, "doc_id").where("doc_id % 5 = 0 and toxic is not null").collect()
    assert sum(r.rejected == bool(r.toxic) for r in rows) >= 0.9 * len(rows)
    assert fitted.count() == docs.count()


def test_pipeline_drops_documents_without_an_id(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    null = F.lit(None).cast("long")
    nameless = docs.join(toxic, "doc_id").withColumn("doc_id", null).select(docs.columns)
    fine = docs.limit(1).withColumn("doc_id", null)
    others = fine.withColumn("text", F.lit(item)).unionByName(fine.withColumn("text", F.lit("The garden was quiet in the morning.")))
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(nameless).unionByName(others), folder).checkpoint()
    assert kept.where("doc_id is null").isEmpty() and kept.select("doc_id").distinct().count() == kept.count()
    last = docs.agg(F.max("doc_id")).first()[0]
    # The same text gets the same verdict with and without an id.
    texts = kept.join(nameless.select("text"), "text", "left_semi").groupBy(F.col("doc_id") > last).agg(
        F.array_sort(F.collect_list("text")).alias("texts")).collect()
    assert len(texts) == 2 and texts[0].texts == texts[1].texts and len(texts[0].texts) < nameless.count() / 2
    assert kept.where(F.col("text") == item).count() == 1
    assert corpus_pipeline.drop_benchmark_items(spark, kept, folder).where(F.col("text") == item).isEmpty()


def test_whole_pipeline(spark, scratch):
    """Planted documents, made up for this test, meet their stage, and clean ones are packed whole."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first()["text"]
    toxic = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1"), "doc_id").orderBy("doc_id").first()["text"]
    rnd = random.Random(9)
    passage = " ".join(words(rnd, 60))
    own = [" ".join(words(rnd, 80)) for _ in range(4)]
    last = docs.agg(F.max("doc_id")).first()[0]
    planted = [own[0], own[0].replace(" ", "\n"), f"{own[1]} {passage}", f"{own[2]} {passage}", f"{own[3]} {item}", toxic + " again"]
    added = spark.createDataFrame([(last + 1 + k, t, "en", "made up", len(t)) for k, t in enumerate(planted)], docs.schema)
    docs.unionByName(added).write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    pieces = corpus_pipeline.run(spark, scratch).where(F.col("doc_id") > last).orderBy("doc_id", "start").collect()
    got = defaultdict(list)
    for piece in pieces:
        got[piece.doc_id - last - 1] += np.frombuffer(piece.ids, "<u4").tolist()
    whole = Tokenizer.from_str(packing.read_tokenizer("word_bpe_49k.json"))
    want = {0: own[0], 2: f"{own[1]} {passage}", 3: own[2]}
    assert got == {k: [*whole.encode(text, add_special_tokens=False).ids, 2] for k, text in want.items()}
