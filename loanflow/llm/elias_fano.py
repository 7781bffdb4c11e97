"""Elias-Fano coding of rising integers, with select.

n values up to u take about 2 + log2(u / n) bits each: low bits are stored as they are,
high bits in unary as one bitmap. Counts of set bits per block of the bitmap lead select
to the block that holds a value.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 64  # bytes of the bitmap for each count


class EliasFano:
    """A sequence of non-falling integers from 0 on."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % _BLOCK))).reshape(-1, _BLOCK).sum(1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values).astype(np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel())
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bitmap = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        bitmap[places] = 1
        return cls(count, low_bits, low, np.packbits(bitmap))

    def select(self, first: int, stop: int) -> np.ndarray:
        """Values number ``first`` to ``stop`` (not included), read from their blocks alone."""
        if stop <= first:
            return np.zeros(0, np.uint64)
        block = int(np.searchsorted(self.before, first, "right")) - 1
        end = int(np.searchsorted(self.before, stop, "left"))
        places = np.flatnonzero(np.unpackbits(self.high[block * _BLOCK: end * _BLOCK])) + block * _BLOCK * 8
        skip = first - int(self.before[block])
        high = places[skip: skip + stop - first] - np.arange(first, stop)
        bit, end_bit = first * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[bit // 8: -(-end_bit // 8)])[bit % 8:][: end_bit - bit]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(stop - first, self.low_bits) * weights).sum(1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQQ", self.count, self.low_bits, len(self.low), len(self.high)) + \
            self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence that starts at ``at`` and the place after it."""
        count, low_bits, low, high = struct.unpack_from("<QBQQ", data, at)
        at += struct.calcsize("<QBQQ")
        values = np.frombuffer(data, np.uint8, low + high, at)
        return cls(count, low_bits, values[:low], values[low:]), at + low + high
