"""Token counts that follow edits: a tree of counts per document, of which an edit renews only a few leaves."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import slices

LEAF_CHARACTERS = 512
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are cut before byte pairs are merged.  A space or line feed after a non-space always starts a new piece."""
CUT = re.compile(r"(?<=\S)[ \n]")

EDIT = "struct<start:int,length:int,replacement:string>"


class CountTree:
    """Characters and tokens of a text in a binary tree of sums; leaf ``i`` of ``n`` is node ``n + i``, the root is node 1."""

    def __init__(self, characters: np.ndarray, tokens: np.ndarray):
        self.characters, self.tokens = characters, tokens

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        cuts = [0]
        while (cut := CUT.search(text, cuts[-1] + LEAF_CHARACTERS)) is not None:
            cuts.append(cut.start())
        cuts.append(len(text))
        n = 1 << (len(cuts) - 2).bit_length()
        characters, tokens = np.zeros(2 * n, np.int32), np.zeros(2 * n, np.int32)
        characters[n:n + len(cuts) - 1] = np.diff(cuts)
        tokens[n:n + len(cuts) - 1] = [count(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while n > 1:
            for sums in (characters, tokens):
                sums[n // 2:n] = sums[n:2 * n:2] + sums[n + 1:2 * n:2]
            n //= 2
        return cls(characters, tokens)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts; the last non-empty leaf for the text's end."""
        node, start = 1, 0
        place = min(place, int(self.characters[1]) - 1)
        while node < len(self.characters) // 2:
            node *= 2
            if place - start >= self.characters[node]:
                start += int(self.characters[node])
                node += 1
        return node, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        """Renew one leaf and the sums above it."""
        for sums, value in ((self.characters, characters), (self.tokens, tokens)):
            change, node = value - int(sums[leaf]), leaf
            while node and change:
                sums[node] += change
                node //= 2

    def edit(self, text: str, start: int, length: int, replacement: str, count) -> tuple[str, int]:
        """Replace a part of the text, and return the new text and how many characters were encoded again.

        Only the leaves that the edit touches are encoded, and further ones on either
        side while the edge between them is no longer one at which the tokenizer always cuts.
        """
        start = min(max(start, 0), len(text))
        stop = min(start + max(length, 0), len(text))
        after = text[:start] + replacement + text[stop:]
        grown = len(after) - len(text)
        if not text:
            self.put(len(self.characters) // 2, len(after), count(after))
            return after, len(after)
        first, begin = self.leaf_at(start)
        last, end = self.leaf_at(max(stop - 1, start))
        end += int(self.characters[last])
        while begin > 0 and not CUT.match(after, begin):
            first, begin = self.leaf_at(begin - 1)
        while end < len(text) and not CUT.match(after, end + grown):
            last, at = self.leaf_at(end)
            end = at + int(self.characters[last])
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, end + grown - begin, count(after[begin:end + grown]))
        return after, end + grown - begin


def _counter(ranks: bytes):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _lists(trees: list[CountTree], name: str) -> pa.Array:
    return pa.array([getattr(tree, name) for tree in trees], pa.list_(pa.int32()))


def count_trees(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A count tree for each document: ``doc_id, text, characters, tokens``, whose second elements are the totals.

    ``ranks`` is the content of a byte-pair rank file.  Null texts count as empty, and have one empty leaf.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in slices(batches):
            trees = [CountTree.of(text or "", count) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(trees, "characters"), _lists(trees, "tokens")],
                                             [*batch.schema.names, "characters", "tokens"])

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       *(["edits"] if "edits" in docs.columns else []))
    counts = T.ArrayType(T.IntegerType())
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("characters", counts),
                                              T.StructField("tokens", counts)]))


def recounted(trees: DataFrame, ranks: bytes) -> DataFrame:
    """Apply each document's ``edits`` in turn to its text and its count tree.

    ``trees`` comes from :func:`count_trees`, with ``edits`` as an array of ``start, length,
    replacement``, where ``start`` refers to the text as earlier edits left it.  Places beyond the text mean its end.
    Null edits, and a null replacement, change or add nothing.  Adds ``tokens_before``, the count before all edits, and ``encoded``,
    the number of characters encoded again.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in slices(batches):
            texts, renewed, before, encoded = [], [], [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "edits")), batch.column("characters"),
                       batch.column("tokens"))
            for text, edits, characters, tokens in rows:
                tree = CountTree(characters.values.to_numpy().copy(), tokens.values.to_numpy().copy())
                before.append(int(tree.tokens[1]))
                total = 0
                for edit in edits or []:
                    if edit is not None:
                        text, n = tree.edit(text or "", edit["start"] or 0, edit["length"] or 0,
                                            edit["replacement"] or "", count)
                        total += n
                texts.append(text)
                renewed.append(tree)
                encoded.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), _lists(renewed, "characters"),
                 _lists(renewed, "tokens"), pa.array(before, pa.int64()), pa.array(encoded, pa.int64())],
                ["doc_id", "text", "characters", "tokens", "tokens_before", "encoded"])

    return trees.mapInArrow(run, trees.drop("edits").schema.add("tokens_before", "long").add("encoded", "long"))


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
