"""Elias-Fano code of an ascending list of integers.

The low bits of each value are stored as they are, the high bits as the places of
ones in a bit list: about two bits a value more than the values' mean distance
needs.  ``select`` returns one value without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK = 64


class EliasFano:
    HEADER = struct.Struct("<QQB")

    def __init__(self, count: int, highest: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.highest, self.low_bits, self.low, self.high = count, highest, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        blocks = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK)) if len(ones) else ones
        self.ones_before = np.concatenate([[0], np.cumsum(blocks)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.int64)
        count, highest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (highest // max(count, 1)).bit_length() - 1)
        low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        high = np.zeros(count + (highest >> low_bits) + 1, np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, highest, low_bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return self.HEADER.pack(self.count, self.highest, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The list that starts at ``at``, and where it ends."""
        count, highest, low_bits = cls.HEADER.unpack_from(data, at)
        at += cls.HEADER.size
        sizes = [-(-count * low_bits // 8), -(-(count + (highest >> low_bits) + 1) // 8)]
        low, high = np.frombuffer(data, np.uint8, sizes[0], at), np.frombuffer(data, np.uint8, sizes[1], at + sizes[0])
        return cls(count, highest, low_bits, low, high), at + sum(sizes)

    def select(self, i: int) -> int:
        """The value at place ``i``."""
        block = int(np.searchsorted(self.ones_before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * _BLOCK : (block + 1) * _BLOCK], bitorder="little")
        place = block * _BLOCK * 8 + int(np.flatnonzero(bits)[i - self.ones_before[block]])
        first = i * self.low_bits
        part = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :][: self.low_bits]
        return (place - i) << self.low_bits | sum(int(b) << k for k, b in enumerate(part))

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
