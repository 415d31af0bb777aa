"""Similarity digests of texts, made of their least probable byte windows.

Every window of ``WINDOW`` bytes has an entropy.  How rare an entropy is among
all windows of the corpus ranks the windows; those that are the rarest of
their surroundings often enough are the text's features.  Features go into a
chain of small Bloom filters, and two texts are compared by the bits that
their filters share beyond what chance explains.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.batches import text_column, text_slices
from hotgrid.llm.shingles import mix

# Bytes of a window, and neighbouring windows that it is compared with at a time.
WINDOW = 16
REACH = 16
# Of the REACH comparisons that a window takes part in, those it must win to be a feature.
WINS = 6
# Entropies are told apart in this many steps.
STEPS = 1000
# Bytes of a Bloom filter, bits set by a feature, and features held by one filter.
FILTER = 256
HASHES = 5
CAPACITY = 160
# Standard deviations by which common bits must exceed their expected number to count.
SURPRISE = 2.0
# Windows ranked at a time, few enough to stay in the processor's cache.
PART = 1 << 17
# Windows with less entropy than this, such as rules of one character, are ranked last.
PLAIN = STEPS // 4

_count = np.arange(WINDOW + 1, dtype=np.float64)
# n * log2(n) in fixed point, so that sums don't depend on their order.
_PLOGP = np.round(_count * np.log2(np.maximum(_count, 1)) * (1 << 20)).astype(np.int64)
_FULL = int(_PLOGP[WINDOW])
_random = np.random.default_rng(20260109)
_PLACE = _random.integers(1, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy step (0 to STEPS) of the window that starts at each byte, as far as whole windows go.

    Moving a window by one byte changes its sum of n*log(n) by what the leaving
    and the entering byte add, which depends on how often each occurs among
    its neighbours.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    first = int(_PLOGP[np.bincount(data[:WINDOW])].sum())
    leaving, entering = after[:n - WINDOW], before[WINDOW:]
    change = _PLOGP[entering + 1] - _PLOGP[entering] - _PLOGP[leaving + 1] + _PLOGP[leaving]
    sums = np.cumsum(np.concatenate([[first], change]))
    return STEPS * (_FULL - sums) // _FULL


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with one byte between texts, and where each text starts and ends.

    Texts shorter than a window are filled up with zeros; empty ones stay empty.
    """
    encoded = [t.encode("utf-8", "surrogatepass").ljust(WINDOW, b"\0") if t else b"" for t in texts]
    data = np.frombuffer(b"\0".join([*encoded, b""]), np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ends = np.cumsum(sizes + 1) - 1
    return data, ends - sizes, ends


def _whole(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether the window at each byte lies within one text."""
    whole = np.zeros(length + 1, np.int8)
    filled = ends > starts
    np.add.at(whole, starts[filled], 1)
    np.add.at(whole, ends[filled] - WINDOW + 1, -1)
    return np.cumsum(whole[:length], dtype=np.int8).astype(bool)


def _parts(data: np.ndarray, whole: np.ndarray, margin: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Entropies in parts: where a part begins and what it begins with before that, its entropies, and which count."""
    for start in range(0, len(data), PART):
        first, last = max(0, start - margin), min(len(data), start + PART + margin)
        part = np.full(last - first, 0, np.int64)
        found = entropies(data[first:last + WINDOW - 1])
        part[:len(found)] = found
        yield start, start - first, part, whole[first:last]


def features(data: np.ndarray, whole: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the windows begin that are the rarest of their surroundings at least ``WINS`` times."""
    chosen = []
    for start, before, entropy, counts in _parts(data, whole, REACH - 1):
        never = len(ranks) << 20
        keys = np.where(counts, ranks[entropy] << 20, never) | np.arange(len(entropy))
        least = np.concatenate([np.full(REACH - 1, never), keys, np.full(REACH - 1, never)]).astype(np.int32)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        wins = np.bincount(least[least < never] & ((1 << 20) - 1), minlength=len(keys))
        own = np.flatnonzero(wins[before:before + PART] >= WINS)
        chosen.append(own + start)
    return np.concatenate(chosen) if chosen else np.zeros(0, np.int64)


def digests(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text; a text without bytes has none."""
    data, starts, ends = _joined(texts)
    found = features(data, _whole(starts, ends, len(data)), ranks)
    text = np.searchsorted(ends, found, side="right")
    marks = np.zeros(len(found), np.uint64)
    for k in range(WINDOW):
        marks += (data[found + k].astype(np.uint64) + np.uint64(1)) * _PLACE[k]
    marks = mix(marks)
    _, new = np.unique(mix(marks + text.astype(np.uint64)), return_index=True)  # a feature counts once per text
    new.sort()
    marks, text = marks[new], text[new]
    counts = np.bincount(text, minlength=len(texts))
    filters = -(-counts // CAPACITY)
    first = np.concatenate([[0], np.cumsum(filters)])
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = np.zeros((int(first[-1]), 8 * FILTER), bool)
    for k in range(HASHES):
        bits[first[text] + nth // CAPACITY, (marks >> np.uint64(11 * k)) & np.uint64(8 * FILTER - 1)] = True
    packed = np.packbits(bits, axis=1).tobytes()
    return [packed[a * FILTER:b * FILTER] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def compare(one: bytes, other: bytes) -> float:
    """Likeness from 0 to 1 of two digests.

    Each filter of the digest with fewer bits takes its best match in the
    other one.  A match counts by the common bits beyond those that two
    unrelated filters are likely to share.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(d, np.uint64).reshape(-1, FILTER // 8) for d in (one, other))
    ones_a, ones_b = (np.bitwise_count(d).sum(axis=1).astype(float) for d in (a, b))
    if ones_a.sum() > ones_b.sum():
        a, b, ones_a, ones_b = b, a, ones_b, ones_a
    total = 0.0
    for filter_bits, ones in zip(a, ones_a):
        common = np.bitwise_count(b & filter_bits).sum(axis=1)
        chance = ones * ones_b / (8 * FILTER)
        chance = chance + SURPRISE * np.sqrt(chance)
        room = np.minimum(ones, ones_b) - chance
        total += ones * float(np.max(np.where(room > 0, np.clip((common - chance) / np.where(room > 0, room, 1), 0, 1), 0)))
    return total / ones_a.sum()


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank every entropy step by how few windows of all texts have it; 0 is the rarest.

    Spark counts the windows of whole texts; only the counts of the steps are
    collected.  Without texts, the order of the steps decides.
    """
    def count(batches):
        total = np.zeros(STEPS + 1, np.int64)
        for batch in text_slices(batches, "text"):
            data, starts, ends = _joined(batch.column(0).to_pylist())
            for _, _, entropy, counts in _parts(data, _whole(starts, ends, len(data)), 0):
                total += np.bincount(entropy[counts], minlength=STEPS + 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["step", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n"))
    windows = np.zeros(STEPS + 1)
    for row in counted.collect():
        windows[row.step] = row.n
    ranks = np.empty(STEPS + 1, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(STEPS + 1)
    ranks[:PLAIN] = STEPS
    return ranks


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """The digest of a text column as base64 text.

    Equal texts have equal digests under the same ``ranks``.  Null and empty
    texts have the empty digest; texts shorter than a window have one feature.
    """
    return text_column(text, "string", lambda: lambda texts: [b64encode(d).decode() for d in digests(texts, ranks)])


def likeness(one: Column | str, other: Column | str) -> Column:
    """Likeness of two digest columns from 0 (unrelated) to 1 (equal); null counts as the empty digest."""
    @F.arrow_udf("double")
    def alike(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([compare(b64decode(a or ""), b64decode(b or "")) for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())

    return alike(one, other)
