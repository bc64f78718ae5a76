"""Words, word hashes and shingles of whole Arrow batches, computed on the raw UTF-8 bytes with numpy.

A word is a maximal run of bytes other than the space and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
"""Text handled at once, in bytes; a longer single text is handled alone."""

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Byte table that maps A-Z to a-z."""

KEEP_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
"""Masks that keep the first k of eight little-endian bytes."""


class Texts(NamedTuple):
    """Texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of each word, and the number of the text it stands in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``max_bytes``, so that memory per task stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, stop - first)
            first = stop


def words_of(texts: Texts, between: np.ndarray = SPACE) -> Words:
    """The words of each text; ``between`` tells for each byte whether it separates words."""
    data, offsets = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    solid = ~between[data]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = solid[1:] & solid[:-1]
    joined[edges - 1] = False
    start = solid.copy()
    start[1:] &= ~joined
    end = solid
    end[:-1] &= ~joined
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1)


def byte_set(characters: str) -> np.ndarray:
    """A table that tells for each byte whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters.encode("ascii"), np.uint8)] = True
    return table


MARKS = byte_set(".,;:!?\"'()[]{}")


def without_marks(texts: Texts, words: Words) -> Words:
    """The words without up to three punctuation marks at either end; one byte always stays."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3 if len(start) else 0):
        end -= MARKS[texts.data[end - 1]] & (end - start > 1)
        start += MARKS[texts.data[start]] & (end - start > 1)
    return Words(start, end, words.text)


def lower(texts: Texts) -> Texts:
    """The texts with A-Z in lower case."""
    return Texts(LOWER[texts.data], texts.offsets)


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, which is read eight bytes at a time."""
    padded = np.append(texts.data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
    start, left = words.start, words.end - words.start
    out = mix((eights[start] & KEEP_BYTES[np.minimum(left, 8)]) ^ mix(left.astype(np.uint64)))
    more = np.flatnonzero(left > 8)
    while len(more):
        start, left = start[left > 8] + 8, left[left > 8] - 8
        out[more] = mix(out[more] ^ (eights[start] & KEEP_BYTES[np.minimum(left, 8)]))
        more = more[left > 8]
    return out


def hash_windows(hashes: np.ndarray, text: np.ndarray, size: int, seed: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the number of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = mix(np.arange(seed, seed + size, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += hashes[k:k + n] * factors[k]
    inside = np.flatnonzero(text[size - 1:] == text[:n])
    return mix(out[inside]), inside


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text with A-Z lower-cased, as (text number, hash), sorted.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    words = words_of(texts)
    hashes = hash_words(lower(texts), words)
    shingles, first = hash_windows(hashes, words.text, size)
    owner = words.text[first]
    counts = np.bincount(words.text, minlength=len(texts.offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.searchsorted(words.text, short)
        whole = [mix(np.array([sum(int(h) * (2 * k + 3) for k, h in enumerate(hashes[b:b + counts[i]]))
                               + int(counts[i]) & 0xFFFFFFFFFFFFFFFF], np.uint64))[0]
                 for i, b in zip(short, begins)]
        shingles, owner = np.append(shingles, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(counts))), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], shingles[new]
