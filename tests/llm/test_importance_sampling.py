"""Draws by likeness to a target, compared with a plain count of all n-grams."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from listing_analytics.llm.importance_sampling import ngram_crcs, resampled

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["Hello, World héllo 12a", None, "", "x" * 5000 + " Yes " + "y" * 70 + "-" + "z" * 64, "a b", "ÄB'c",
         "The same words " * 9, "The same words " * 9, "long text, " * 50_000, "!?", "one"]


def features(text: str | None) -> list[bytes]:
    words = WORD.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))
    return words + [a + b" " + b for a, b in zip(words, words[1:])]


def test_crcs_from_prefixes_equal_those_of_the_runs():
    crcs, text, _ = ngram_crcs(pa.array(TEXTS))
    for k, each in enumerate(TEXTS):
        assert sorted(crcs[text == k].tolist()) == sorted(map(zlib.crc32, features(each)))


def draw(docs: list[tuple], target: list[str], share: int, smallest: int) -> list[tuple]:
    def counts(texts):
        return Counter(zlib.crc32(f) % 10_000 for x in texts for f in features(x))
    s, t = counts(x for _, x in docs), counts(target)
    all_s, all_t = s.total(), t.total()
    rows = []
    for doc, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
                 for b in (zlib.crc32(f) % 10_000 for f in found)]
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = [r for r, (_, x) in zip(rows, docs) if (len(features(x)) + 1) // 2 >= smallest]
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[:share * len(able) // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=repr)


def test_draw_equals_plain_count(spark):
    docs = [(k, x) for k, x in enumerate(TEXTS * 12)] + [(3, "a b c d"), (3, "a b c d"), (None, "Hello World again")]
    target = ["hello world", None, "the same old words"]
    frame = spark.createDataFrame([(*d, 1, "r") for d in docs], "doc_id long, text string, score int, rank string").repartition(5)
    got = resampled(frame, spark.createDataFrame([(x,) for x in target], "text string"), share=40, smallest=2)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == draw(docs, target, 40, 2)


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert resampled(none, some).count() == 0
    assert [r["rank"] for r in resampled(some, none).collect()] == [None, None]
