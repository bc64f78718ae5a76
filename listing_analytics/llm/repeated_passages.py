"""Removal of passages that an earlier document already has, found with sharded Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import hash_windows, hash_words, texts_of, words_of

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 22
"""Text of one shard of documents, and so of one automaton, on average."""
BUCKET_BYTES = 1 << 26
"""Text whose windows are compared in one task, on average, at most."""
NO_ID = np.iinfo(np.int64).max
"""Stands for a null id, which comes after all others."""


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").fill_null(NO_ID).to_numpy()


class Windows(NamedTuple):
    """Two independent hashes of every window, its first word and its row."""

    hashes: np.ndarray
    checks: np.ndarray
    first: np.ndarray
    row: np.ndarray


def _windows(table: pa.Table) -> Windows:
    texts = texts_of(table.column("text"))
    words = words_of(texts)
    each = hash_words(texts, words)
    hashes, first = hash_windows(each, words.text, WINDOW_WORDS)
    checks, _ = hash_windows(each, words.text, WINDOW_WORDS, seed=5000)
    return Windows(hashes, checks, first, words.text[first])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(33)) % np.uint64(buckets)


def _parts(key: np.ndarray) -> list[tuple[int, int]]:
    """First place, and the one after the last, of each run of equal keys."""
    edges = np.flatnonzero(key[1:] != key[:-1]) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), len(key)])) if len(key) else []


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _binary_table(rows: list[dict], numbers: Sequence[str], binaries: Sequence[str]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([(n, pa.int64()) for n in numbers] + [(n, pa.binary()) for n in binaries]))


def _summarise(buckets: int) -> Callable:
    """For one shard: 32 bits of each different window, dealt into buckets by hash."""
    def run(table: pa.Table) -> pa.Table:
        hashes = np.unique(_windows(table).hashes)
        bucket = _bucket(hashes, buckets)
        order = np.argsort(bucket, kind="stable")
        hashes, bucket = hashes[order], bucket[order]
        shard = table.column("shard")[0].as_py()
        return _binary_table([{"bucket": int(bucket[a]), "shard": shard, "prints": hashes[a:b].astype(np.uint32).tobytes()}
                              for a, b in _parts(bucket)], ["bucket", "shard"], ["prints"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """For one bucket: the prints that several shards have, told to each of them."""
    prints = _joined(table, "prints", np.uint32)
    shard = np.repeat(table.column("shard").to_numpy(), [len(x) // 4 for x in table.column("prints").to_pylist()])
    order = np.lexsort((shard, prints))
    prints, shard = prints[order], shard[order]
    new = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    last = np.append(new[1:], len(prints)) - 1
    several = np.repeat(shard[new] != shard[last], last - new + 1)
    prints, shard = prints[several], shard[several]
    order = np.argsort(shard, kind="stable")
    prints, shard = prints[order], shard[order]
    bucket = table.column("bucket")[0].as_py()
    return _binary_table([{"bucket": bucket, "shard": int(shard[a]), "prints": prints[a:b].tobytes()}
                          for a, b in _parts(shard)], ["bucket", "shard"], ["prints"])


def _claim(buckets: int) -> Callable:
    """For one shard: the full hashes of all windows that may recur, with the smallest id that has each."""
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs):
            return _binary_table([], ["bucket", "shard"], ["hashes", "checks", "ids", "several"])
        hashes, checks, _, row = _windows(docs)
        ids = _ids(docs)[row]
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(hashes[order], kind="stable")]
        hashes, checks, ids = hashes[order], checks[order], ids[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        several = ids[np.append(new[1:], len(hashes)) - 1] != ids[new] if len(new) else np.zeros(0, bool)
        hashes, checks, ids = hashes[new], checks[new], ids[new]
        bucket = _bucket(hashes, buckets)
        sizes = [len(x) // 4 for x in shared.column("prints").to_pylist()]
        elsewhere = np.repeat(shared.column("bucket").to_numpy().astype(np.uint64), sizes) << np.uint64(32) \
            | _joined(shared, "prints", np.uint32)
        use = several | np.isin(bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF), elsewhere)
        hashes, checks, ids, several, bucket = hashes[use], checks[use], ids[use], several[use], bucket[use]
        order = np.argsort(bucket, kind="stable")
        hashes, checks, ids, several, bucket = (x[order] for x in (hashes, checks, ids, several, bucket))
        shard = docs.column("shard")[0].as_py()
        return _binary_table([{"bucket": int(bucket[a]), "shard": shard, "hashes": hashes[a:b].tobytes(),
                               "checks": checks[a:b].tobytes(), "ids": ids[a:b].tobytes(), "several": several[a:b].tobytes()}
                              for a, b in _parts(bucket)], ["bucket", "shard"], ["hashes", "checks", "ids", "several"])
    return run


def _recurring(table: pa.Table) -> pa.Table:
    """For one bucket: the windows of several documents, told to each shard that has a later one of them.

    ``first`` is the smallest id of all that have the window, and ``source`` one of the shard that has it.
    """
    hashes, checks = _joined(table, "hashes", np.uint64), _joined(table, "checks", np.uint64)
    ids, several = _joined(table, "ids", np.int64), _joined(table, "several", bool)
    shard = np.repeat(table.column("shard").to_numpy(), [len(x) // 8 for x in table.column("hashes").to_pylist()])
    order = np.lexsort((checks, hashes))
    hashes, checks, ids, shard, several = (x[order] for x in (hashes, checks, ids, shard, several))
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])))
    first = np.repeat(np.minimum.reduceat(ids, new), np.diff(new, append=len(hashes)))
    told = (ids != first) | several
    order = np.flatnonzero(told)[np.lexsort((first[told], ids[told], shard[told]))]
    hashes, checks, ids, shard, first = (x[order] for x in (hashes, checks, ids, shard, first))
    return _binary_table([{"shard": int(shard[a]), "hashes": hashes[a:b].tobytes(), "checks": checks[a:b].tobytes(),
                           "first": first[a:b].tobytes(), "source": ids[a:b].tobytes()} for a, b in _parts(shard)],
                         ["shard"], ["hashes", "checks", "first", "source"])


def _letters(number: int) -> str:
    """Two letters for a word, from separate alphabets, as nodes with very many branches are slow."""
    return chr(1 + number % 128) + chr(256 + number // 128)


UNKNOWN = "\0\0"
"""Stands for a word that is in none of the passages."""


def _automaton(docs: pa.Table, told: pa.Table) -> tuple[ahocorasick.Automaton, dict[bytes, str]]:
    """The automaton of a shard's recurring passages, over an alphabet with two letters for each word in them.

    Each 13-word window leads to the smallest id that has it.  Passages are read
    from the one document of the shard that is named as their source.
    """
    hashes, checks = _joined(told, "hashes", np.uint64), _joined(told, "checks", np.uint64)
    first = _joined(told, "first", np.int64)
    order = np.argsort(hashes)
    hashes, checks, first = hashes[order], checks[order], first[order]
    sources = docs.filter(pa.array(np.isin(_ids(docs), _joined(told, "source", np.int64))))
    found, found_checks, start, row = _windows(sources)
    place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    known = np.flatnonzero((hashes[place] == found) & (checks[place] == found_checks))
    known = known[np.unique(found[known], return_index=True)[1]]
    known = known[np.argsort(start[known])]
    letters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    words, begins, at = [], 0, -1
    texts = sources.column("text").cast(pa.large_binary()).to_pylist()
    before = np.cumsum([0] + [len((x or b"").split()) for x in texts])
    for begin, text, first_id in zip(start[known].tolist(), row[known].tolist(), first[place[known]].tolist()):
        if text != at:
            words, begins, at = texts[text].split(), int(before[text]), text
        phrase = words[begin - begins:begin - begins + WINDOW_WORDS]
        automaton.add_word("".join([letters.get(w) or letters.setdefault(w, _letters(len(letters)))
                                    for w in phrase]), first_id)
    automaton.make_automaton()
    return automaton, letters


def _strip(docs: pa.Table, told: pa.Table) -> pa.Table:
    """Stream a shard's documents through its automaton and drop the words that earlier documents have."""
    automaton, letters = _automaton(docs, told) if len(told) else (None, {})
    n_words, n_removed, kept = [], [], []
    for doc, text in zip(_ids(docs).tolist(), docs.column("text").cast(pa.large_binary()).to_pylist()):
        words = (text or b"").split()
        parts, done, removed = [], 0, 0
        if letters and len(words) >= WINDOW_WORDS:
            at = 0
            for known in "".join([letters.get(w, UNKNOWN) for w in words]).split(UNKNOWN):
                for end, first in automaton.iter(known) if len(known) >= 2 * WINDOW_WORDS else ():
                    if first < doc:
                        end = at + end // 2 + 1
                        begin = max(end - WINDOW_WORDS, done)
                        parts += words[done:begin]
                        removed += end - begin
                        done = end
                at += len(known) // 2 + 1
        n_words.append(len(words))
        n_removed.append(removed)
        kept.append(b" ".join(parts + words[done:]) if removed else text)
    out = docs.drop_columns(["shard", "text"])
    return out.append_column("text", pa.array(kept, pa.binary()).cast(pa.string())) \
        .append_column("n_words", pa.array(n_words, pa.int64())) \
        .append_column("n_removed", pa.array(n_removed, pa.int64()))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the words that an earlier document has in a passage of 13 words or more.

    A word goes if it lies in a run of 13 words that also stands in a document with a
    smaller id.  All runs are judged on the texts as given.  Returns ``doc_id``, the
    columns named in ``carry`` (as the struct ``carried``, if there are any), ``text``,
    ``n_words`` and ``n_removed``.  A text that loses words has its other words
    joined by single spaces; all others, null ones too, stay as they are.  Rows
    with a null id count as later than all others.  Repeated rows have equal ids and do not
    remove each other's words.

    Documents are dealt into shards of about 4 MB, and their texts move once.  Each shard first sends 32 bits of
    every window, to learn which may recur elsewhere.  Of these it sends 128 bits, which decide.  It
    then gets an automaton of the recurring passages that it holds, and all its documents are streamed through it.
    What is sent for a passage grows with the number of shards, not with its number of copies.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1 + total // BUCKET_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = [F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
               F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(1 + total // SHARD_BYTES)).alias("shard")]
    # All steps group this same frame, so that Spark shuffles the texts once.
    dealt = docs.select(*columns, *([F.struct(*carry).alias("carried")] if carry else []))
    prints = "bucket long, shard long, prints binary"
    shared = dealt.groupBy("shard").applyInArrow(_summarise(buckets), prints).groupBy("bucket").applyInArrow(_shared, prints)
    told = dealt.groupBy("shard").cogroup(shared.groupBy("shard")) \
        .applyInArrow(_claim(buckets), "bucket long, shard long, hashes binary, checks binary, ids binary, several binary") \
        .groupBy("bucket").applyInArrow(_recurring, "shard long, hashes binary, checks binary, first binary, source binary")
    schema = dealt.drop("shard", "text").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    return dealt.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(_strip, schema)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of what is kept."""
    out = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
