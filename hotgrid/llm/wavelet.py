"""A wavelet matrix over token ids: bit-planes with rank support.

The sequence is stored as one bit-plane per bit of an id, highest bit first;
after each plane the ids are reordered stably by that bit.  Access, counting
and occurrence lookup each touch one position per plane.
"""

from __future__ import annotations

import numpy as np

# Bits between two stored rank counts.
BLOCK = 4096


def bit_planes(ids: np.ndarray, depth: int) -> list[bytes]:
    """Bit-planes of ``ids``, all below 2**depth, from the highest bit."""
    planes, rest = [], ids
    for level in range(depth - 1, -1, -1):
        bits = (rest & rest.dtype.type(1 << level)) != 0
        planes.append(np.packbits(bits).tobytes())
        rest = np.concatenate([np.compress(~bits, rest), np.compress(bits, rest)])
    return planes


class WaveletMatrix:
    """Token access, counting and lookup on packed bit-planes."""

    def __init__(self, size: int, planes: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ranks = []
        for plane in self.planes:
            ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK // 8), dtype=np.int64) if size else []
            self.ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int64))
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> WaveletMatrix:
        """The matrix of ``ids``, all below 2**depth."""
        return cls(len(ids), bit_planes(ids, depth))

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1

    def _ones(self, level: int, i: int) -> int:
        """Set bits before position ``i`` of a plane."""
        block = i // BLOCK
        part = self.planes[level][block * BLOCK // 8:(i >> 3) + 1]
        total = int(self.ranks[level][block])
        if i & 7:
            return total + int(np.bitwise_count(part[:-1]).sum()) + (int(part[-1]) >> (8 - (i & 7))).bit_count()
        return total + int(np.bitwise_count(part[:(i - block * BLOCK) >> 3]).sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value = value << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of ``token``."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            if self.count(token, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def decode(self) -> np.ndarray:
        """All ids, by undoing the reorderings from the last plane to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level, plane in reversed(list(enumerate(self.planes))):
            bits = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[~bits] = ids[:self.zeros[level]]
            before[bits] = ids[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            ids = before
        return ids
