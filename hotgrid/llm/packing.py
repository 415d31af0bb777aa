"""Pack token sequences into training sequences with minimum bin slack."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.batches import map_texts
from hotgrid.llm.encoding import tokenizer_path, unit_encoder
from hotgrid.session import read_table, workspace


def fullest_fill(counts: dict[int, int], room: int) -> Counter:
    """Lengths, each used at most as often as it is available, with the greatest sum up to ``room``.

    Bit s of a set tells whether sum s can be reached; adding n pieces of one
    length is a shift, in powers of two, of the whole set.
    """
    steps, reach, mask = [], 1, (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], room // length)
        size = 1
        while left > 0 and not reach >> room & 1:
            take = min(size, left)
            steps.append((reach, length, take))
            reach |= reach << take * length & mask
            left, size = left - take, size * 2
    total, used = reach.bit_length() - 1, Counter()
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= take * length
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Bin patterns as (number of bins, lengths in each), by minimum bin slack.

    Each pattern takes the longest length left and the fullest feasible
    combination beside it, and repeats while its lengths last.  The work
    depends on the number of distinct lengths, not of pieces.
    """
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        pattern = Counter([longest])
        others = {k: n - (k == longest) for k, n in left.items() if n > (k == longest) and k <= capacity - longest}
        if others:
            pattern += fullest_fill(others, capacity - longest)
        bins = min(left[k] // n for k, n in pattern.items())
        plan.append((bins, pattern))
        for k, n in pattern.items():
            left[k] -= bins * n
            if not left[k]:
                del left[k]
    return plan


def _slots(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Rows (length, first rank, pieces per bin, first bin, offset), sorted by length and rank."""
    rank, rows, first_bin = Counter(), [], 0
    for bins, pattern in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, rank[length], n, first_bin, offset))
            rank[length] += bins * n
            offset += n * length
        first_bin += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_texts(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode whole texts and place them in as few sequences of ``capacity`` ids as minimum bin slack finds.

    ``end_id`` closes each document, so null and empty texts have that one id.
    Only documents longer than ``capacity`` are cut, into full pieces after a
    shorter first one.  Returns one row per piece: the id, ``piece``,
    ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of
    little-endian 32-bit ids), ``sequence_id`` and ``offset`` in the sequence.

    Bins are planned from the number of pieces of each length (at most
    ``capacity`` numbers); pieces then find their places by their rank within
    their length, so no task or driver holds the pieces.
    """
    workspace(docs.sparkSession)

    def make():
        encoder = unit_encoder(vocabulary)
        close = np.array([end_id], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()

        def cut(ids, texts):
            rows, which = [], []
            for i, data in enumerate(encoder.encode(texts)):
                data += close
                n = len(data) // 4
                first = n % capacity or capacity
                for piece, end in enumerate(range(first, n + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    length = end - start
                    rows.append((piece, start, length, zlib.crc32(data[4 * start:4 * end]), part, seen[length]))
                    seen[length] += 1
                    which.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            names = ("piece", "start", "length", "ids_crc32", "part", "nth")
            return {"id": ids.take(pa.array(which, pa.int64()))} | {
                name: pa.array(c.astype(np.int32) if name == "piece" else c) for name, c in zip(names, columns)}

        return cut

    columns = "piece int, start long, length long, ids_crc32 long, part long, nth long"
    pieces = map_texts(docs, id_col, text_col, columns, make).checkpoint()
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(packing_plan(totals, capacity))
    before = Window.partitionBy("length").orderBy("part")
    bases = sizes.select("length", "part", (F.sum("n").over(before) - F.col("n")).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    return place_ranks(ranked, slots).select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def place_ranks(ranked: DataFrame, slots: np.ndarray) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry their rank within their length."""
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = slots[:, 0] << 48 | slots[:, 1]
        found = slots[np.searchsorted(key, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 2],
                             "offset": found[:, 4] + nth % found[:, 2] * found[:, 0]})

    return ranked.withColumn("place", place("length", "rank")).select("*", "place.*").drop("place")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return pack_texts(read_table(spark, tables, "documents"), tokenizer_path())
