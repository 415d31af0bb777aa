"""Hashes of five-word shingles, computed on whole batches of texts at once.

Words are runs of characters other than space and the controls 9 to 13, with
the letters A-Z lower-cased.  Hashes have 64 bits and don't depend on where a
word stands, so equal shingles have equal hashes in every text and task.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
# Bytes hashed at a time; longer buffers are cut between words.
BLOCK = 1 << 19

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_PLACE = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    visible = np.flatnonzero(~_SPACE[data])
    if not len(visible):
        return visible, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(visible, prepend=-2) != 1)
    sizes = np.diff(first, append=len(visible))
    place = np.arange(len(visible)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _STEP, np.uint64))
    return visible[first], mix(np.add.reduceat(_BYTE[data[visible]] * powers[place], first))


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            gap = np.flatnonzero(_SPACE[data[end:end + BLOCK]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + BLOCK, len(data))
        s, h = _block_words(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    edges = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), edges))


def shingles_of(texts: list[str | None]) -> list[np.ndarray]:
    """Shingle hashes of each text in order: one per word from the first to the fifth last.

    A text of fewer words has one shingle, its whole sequence, and a text
    without words has none.
    """
    words, counts = words_of(texts)
    ends = np.cumsum(counts)
    n = max(0, len(words) - WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(WORDS):
        rolled += words[k:k + n] * _PLACE[k]
    rolled = mix(rolled)
    out = []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= WORDS:
            out.append(rolled[start:end - WORDS + 1])
        elif end > start:
            short = (words[start:end] * _PLACE[:end - start]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(end - start)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
