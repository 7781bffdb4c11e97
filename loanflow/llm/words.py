"""Words of whole text columns and hashes of word windows, vectorised over Arrow buffers.

A word is a maximal run of bytes of one class (UTF-8 continuation bytes are always
part of a word). Word and window hashes are polynomial (Rabin-Karp) sums over random
64-bit values modulo 2**64, computed from prefix sums, so the cost of a window does not
depend on its length. Two different sequences share a hash with a chance of about
2**-50 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space and the ASCII white-space controls.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word when only letters, digits and non-ASCII characters count.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Text bytes hashed at a time; longer single texts are taken whole.
SLAB_BYTES = 1 << 20

BYTE_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
WORD_MULTIPLIER = 0xD6E8FEB86659FD93 | 3
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a run of rows. Row i of the slab has words first[i] to first[i + 1]."""

    rows: slice
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray


def _power_tables(multiplier: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, at least ``length`` of them."""
    have = _powers.get(multiplier)
    if have is None or len(have[0]) < length:
        size = max(length, SLAB_BYTES + 1)
        tables = []
        for base in (multiplier, pow(multiplier, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = _powers[multiplier] = (tables[0], tables[1])
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, multiplier: int) -> np.ndarray:
    """Polynomial hash of values[start:stop] for each span, from one pass of prefix sums."""
    powers, inverses = _power_tables(multiplier, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    lengths = (stops - starts).astype(np.uint64)
    return mix((sums[stops] - sums[starts]) * inverses[starts] + lengths)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each row and the UTF-8 bytes of a string column; a null has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets, data


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of every row, in slabs of whole rows. ``lower`` folds A-Z first, so it may precede separators."""
    if not len(texts):
        return
    offsets, data = text_buffers(texts)
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside, values = inside[fold], BYTE_VALUES[fold]
    row = 0
    while row < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(offsets) - 1)
        low, high = int(offsets[row]), int(offsets[last])
        slab, bounds = data[low:high], offsets[row: last + 1] - low
        member = np.zeros(len(slab) + 2, bool)
        member[1:-1] = inside[slab]
        begins, ends = member[1:] & ~member[:-1], member[:-1] & ~member[1:]
        edges = bounds[1:-1]  # a word never runs on into the next row
        edges = edges[member[edges] & member[edges + 1]]
        begins[edges] = ends[edges] = True
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
        hashes = span_hashes(values[slab], starts, stops, BYTE_MULTIPLIER)
        yield Words(slice(row, last), np.searchsorted(starts, bounds), hashes, starts, stops, slab)
        row = last


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row within the slab, first word within the row, and hash of every window of ``length`` words."""
    counts = np.maximum(np.diff(words.first) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = words.first[rows] + within
    return rows, within, span_hashes(words.hashes, begin, begin + length, WORD_MULTIPLIER)


def sequence_hashes(words: Words) -> np.ndarray:
    """Hash of each row's whole word sequence."""
    return span_hashes(words.hashes, words.first[:-1], words.first[1:], WORD_MULTIPLIER)
