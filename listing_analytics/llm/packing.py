"""Packing of tokenised documents into training sequences of one length with next to no padding."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import Texts, Words, hash_words, lower, slices, texts_of, words_of

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
CACHED_WORDS = 2_000_000
"""Words whose token ids a task keeps; when there are more, it starts anew."""


def lower_but_marks(texts: Texts, words: Words) -> Texts:
    """The texts with A-Z in lower case, but for words with a ``|``: they may hold special tokens, whose case counts."""
    bars = np.append(0, np.cumsum(texts.data == ord("|")))
    small = lower(texts)
    for k in np.flatnonzero(bars[words.end] > bars[words.start]):
        small.data[words.start[k]:words.end[k]] = texts.data[words.start[k]:words.end[k]]
    return small


class WordTokens:
    """Token ids of whole texts for lower-casing tokenizers that never join words across white space.

    Each distinct word is encoded once.  Its ids stand in one long array, and a
    text is put together by looking its words up there.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.append(self.ids, np.fromiter((i for ids in coded for i in ids), np.uint32, int(length.sum())))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start = np.insert(self.start, at, start)
        self.length = np.insert(self.length, at, length)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end-of-document id, and the texts' offsets in them."""
        texts = texts_of(column)
        words = words_of(texts)
        texts = lower_but_marks(texts, words)
        hashes, first, which = np.unique(hash_words(texts, words), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes)
        if len(new):
            data = texts.data.tobytes()
            self._add(hashes[new], [data[a:b].decode("utf-8", "replace") for a, b in
                                    zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())])
        entry = np.searchsorted(self.hashes, hashes)[which]
        length, start = self.length[entry], self.start[entry]
        n = len(texts.offsets) - 1
        sizes = np.bincount(words.text, length, n).astype(np.int64) + 1
        ends = np.cumsum(sizes)
        target = np.cumsum(length) - length + words.text
        ids = np.full(int(ends[-1]) if n else 0, END_OF_DOCUMENT, np.uint32)
        steps = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        ids[np.repeat(target, length) + steps] = self.ids[np.repeat(start, length) + steps]
        return ids, np.append(0, ends)


Piece = tuple[int, int, int, np.ndarray]
"""Document id, ids of the document before the piece, ids of the whole document, the piece's ids."""


class SequencePacker:
    """Online packing that keeps the numbers of open sequences at each fill level low and even.

    ``open_at[level]`` counts the open sequences that hold ``level`` ids.  Each piece
    goes where the sum of the squares of these counts grows least.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS):
        self.size = size
        self.open_at = np.zeros(size + 1, np.int64)
        self.waiting: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of at most ``size`` ids into a sequence, and return that sequence if it is now full."""
        n, size, counts = len(piece[3]), self.size, self.open_at
        if n == size:
            return [piece]
        # How much the sum of squares grows, halved, for each level from which the piece may start.
        change = counts[n:] - counts[:size - n + 1]
        change[counts[:size - n + 1] == 0] = np.iinfo(np.int64).max
        change[0] = counts[n]
        change[-1] -= counts[size - n] > 0
        level = int(change.argmin())
        sequence = self.waiting[level].pop() if level else []
        counts[level] -= level > 0
        sequence.append(piece)
        if level + n == size:
            return sequence
        self.waiting[level + n].append(sequence)
        counts[level + n] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """The open sequences, joined and cut anew: full ones, then one for each power of two in what is left."""
        pieces = [p for level in sorted(self.waiting, reverse=True) for s in self.waiting[level] for p in s]
        left = sum(len(p[3]) for p in pieces)
        sequence, room = [], 0
        for doc, start, total, ids in pieces:
            while len(ids):
                if not room:
                    room = min(self.size, 1 << left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, total, part))
                start, left, room = start + len(part), left - len(part), room - len(part)
                if not room:
                    yield sequence
                    sequence = []


def _pack(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The broadcast value lives as long as the worker process, so later tasks find the words of earlier ones.
        kept = tokenizer.value
        if "tokens" not in kept:
            kept["tokens"] = WordTokens(kept["tokenizer"])
        tokens, packer = kept["tokens"], SequencePacker()
        number = TaskContext.get().partitionId() << 36
        done: list[list[Piece]] = []

        def written() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in done:
                offset = 0
                for doc, start, total, ids in sequence:
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1
            done.clear()
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in slices(batches, max_bytes=1 << 20):
            ids, offsets = tokens.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                for at in range(a, b, SEQUENCE_TOKENS):
                    full = packer.place((doc, at - a, b - a, ids[at:min(b, at + SEQUENCE_TOKENS)].copy()))
                    if full:
                        done.append(full)
            yield written()
        done.extend(packer.rest())
        yield written()
    return run


def packed_sequences(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens.

    ``tokenizer`` is the text of a ``tokenizers`` file that lower-cases and whose tokens never span white space.
    Each document, its ids and then the end-of-document id 2, is cut into whole
    sequences and a rest.  Rests are packed as they come.  At its end, a task joins
    the sequences that it has still open, and cuts them into full ones and
    shorter ones whose lengths are powers of two, so nothing is padded.

    Returns ``doc_id, start`` (ids of the document before the piece), ``length, ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens, sequence_id, offset`` (place in the sequence).  A
    null or empty text is one end-of-document id.  Null ids and repeated rows are packed like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(_pack(shared), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table stands, with a checksum of its ids."""
    pieces = packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
