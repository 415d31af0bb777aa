"""Near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link when they share at least ``MIN_SHARE`` percent of the union of
their shingles.  All sets are kept in one global order, the most common
shingles last, so two linked sets always share a shingle within their first quarter.

1. Sets meet on those first shingles.  Shingles that exactly the same sets hold,
   such as those of one passage, are one meeting that weighs as many shingles.
2. Every set is first compared with a single partner, so a large group of near
   copies costs one comparison per set; connected sets need no further one.
   Only pairs that are still in different components are then compared
   directly, which loses no link between components.
3. Pairs are compared over a prefix tree: partners in global order share the
   work on their common beginnings, and a branch ends as soon as what is left
   of the sets can't reach the needed overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.batches import map_texts, text_slices
from hotgrid.llm.shingles import shingles_of
from hotgrid.operators.components import smallest_linked
from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import read_table, workspace

# Percent of the union that linked sets share.
MIN_SHARE = 75
# Counters of shingles by their hash, and the parts in which tasks' counters are added up.
BUCKETS, PARTS = 1 << 22, 64
# 64-bit words of a set's bitmap, in which each of its first shingles sets one bit.
BITMAP = 16
# Copies of sets, in rows, that are broadcast to leave them out.
COPIES = 1_000_000
# Shingles compared at a time between two checks of the bound.
STRIDE = 256


def needed(a, b):
    """Least number of common shingles of two linked sets of ``a`` and ``b`` shingles."""
    return -(-MIN_SHARE * (a + b) // (100 + MIN_SHARE))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(8)) & np.uint64(BUCKETS - 1)


def shingle_levels(docs: DataFrame, text_col: str) -> np.ndarray:
    """How common the shingles of each bucket are: 0 for most of them, else the logarithm of their number.

    Every shingle of every text is counted in one of ``BUCKETS`` buckets, and a
    bucket stands out when it holds a shingle that many texts have.  The levels
    only set the global order; links don't depend on them.
    """
    def count(batches):
        counts = np.zeros(BUCKETS, np.uint32)
        for batch in text_slices(batches, text_col):
            np.add.at(counts, _bucket(np.concatenate(shingles_of(batch.column(0).to_pylist()))), np.uint32(1))
        if counts.any():
            parts = [zlib.compress(np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T).tobytes(), 1) for part in np.split(counts, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def level(batches):
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                planes = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(4, -1)
                sums[part] = sums.get(part, 0) + np.ascontiguousarray(planes.T).view(np.uint32)[:, 0].astype(np.int64)
        for part, n in sums.items():
            usual = np.median(n)
            more = n - usual
            found = np.where(more > 20 + 4 * usual ** 0.5, np.log2(np.maximum(more, 1)), 0).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["part", "levels"])

    counts = docs.select(text_col).mapInArrow(count, "part int, counts binary").repartition("part")
    levels = np.zeros((PARTS, BUCKETS // PARTS), np.uint8)
    for row in counts.mapInArrow(level, "part int, levels binary").collect():
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1)


def in_order(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A text's distinct shingles in global order: common ones last, by level and then by hash."""
    grams = np.unique(grams)
    return grams[np.argsort(levels[_bucket(grams)], kind="stable")]


def bitmap(grams: np.ndarray) -> list[int] | None:
    """The bits that a set's first shingles set, as signed 64-bit words; none if they would fill most bits."""
    if len(grams) > 48 * BITMAP:
        return None
    bits = np.zeros(64 * BITMAP, bool)
    bits[(grams >> np.uint64(40)) % np.uint64(64 * BITMAP)] = True
    return np.packbits(bits).view(np.int64).tolist()


def quarter(n):
    """How many of a set's ``n`` shingles are its first ones."""
    return n - -(-MIN_SHARE * n // 100) + 1


def _may_link(n_a: Column, bits_a: list[Column], n_b: Column, bits_b: list[Column]) -> Column:
    """Whether sizes and bitmaps allow a link: every bit of one set alone is a first shingle that isn't shared."""
    alone = F.coalesce(sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(bits_a[1:], bits_b[1:])), F.bit_count(bits_a[0].bitwiseXOR(bits_b[0]))), F.lit(0))
    first = n_a + n_b + 2 - F.ceil(MIN_SHARE * n_a / 100) - F.ceil(MIN_SHARE * n_b / 100)
    return _sizes_fit(n_a, n_b) & (alone <= first - 2 * _least_met(n_a, n_b))


def _words(end: str = "") -> list[Column]:
    """The words of a bitmap, each in a column of its own."""
    return [F.col(f"word{i}{end}") for i in range(BITMAP)]


def _need(n_a: Column, n_b: Column) -> Column:
    return F.ceil(MIN_SHARE * (n_a + n_b) / (100 + MIN_SHARE))


def _least_met(n_a: Column, n_b: Column) -> Column:
    """Least number of common shingles in the first quarters of two linked sets.

    The k-th common shingle of two linked sets has at most k-1 common ones and
    a set's few unshared ones before it.
    """
    return _need(n_a, n_b) + 1 - F.ceil(MIN_SHARE * F.greatest(n_a, n_b) / 100)


def _sizes_fit(n_a: Column, n_b: Column) -> Column:
    return _need(n_a, n_b) <= F.least(n_a, n_b)


def shingle_sets(docs: DataFrame, levels: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per text: its set's size and bitmap, and the first quarter of its set, common shingles apart.

    ``key`` is a 128-bit hash of the whole set.  A set that a task has met
    before refers to the earlier id instead.
    """
    def make():
        met: dict[bytes, object] = {}

        def sets(ids, texts):
            sizes, same, keys, rare, common, bits = [], [], [], [], [], []
            for key, grams in zip(ids.to_pylist(), shingles_of(texts)):
                grams = in_order(grams, levels)
                n = len(grams)
                name = blake2b(grams.tobytes(), digest_size=16).digest()
                first = met.setdefault(name, key) if n and key is not None else key
                own = n and first == key and key is not None
                start = grams[:quarter(n)]
                often = levels[_bucket(start)] > 0
                sizes.append(n)
                same.append(first)
                keys.append(name if own else None)
                bits.append(bitmap(start) if own else None)
                # 40 bits of a hash are enough to meet, and take less room.
                start = (start >> np.uint64(24)).view(np.int64)
                rare.append(start[~often] if own else None)
                common.append(start[often] if own else None)
            return {"id": ids, "n": pa.array(sizes, pa.int64()), "same": pa.array(same, ids.type), "key": pa.array(keys, pa.binary()), "bits": pa.array(bits, pa.list_(pa.int64())),
                    "rare": pa.array(rare, pa.list_(pa.int64())), "common": pa.array(common, pa.list_(pa.int64()))}

        return sets

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text",
                     f"n long, same {kind}, key binary, bits array<bigint>, rare array<bigint>, common array<bigint>", make)


def same_sets(sets: DataFrame) -> DataFrame:
    """Rows (id, key, first): sets that another task has found too, with the smallest id that has the same one."""
    own = sets.where("key is not null").select("id", "key")
    firsts = own.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return own.join(firsts, "key").where("id <> first").select("id", "key", "first")


def set_sizes(sets: DataFrame) -> DataFrame:
    """Per distinct set its id, size ``n`` and bitmap, one word to a column."""
    words = [F.get("bits", F.lit(i)).alias(f"word{i}") for i in range(BITMAP)]
    return sets.where("rare is not null").select("id", "n", *words).dropDuplicates(["id"])


def linked_partners(probe: np.ndarray, partners: list[np.ndarray]) -> Iterator[int]:
    """Indexes of the partners that link with ``probe``, by one walk over their prefix tree.

    Sorted by their shingles in global order, partners are visited as the
    leaves of the tree.  ``common`` holds the overlap after each shingle of the
    last one, and is reused for as much as the next one begins alike.
    """
    probe = np.sort(probe)
    last, common, known = np.zeros(0, np.uint64), np.zeros(1, np.int64), 0
    for i in sorted(range(len(partners)), key=lambda i: partners[i].astype(">u8").tobytes()):
        grams = partners[i]
        m = min(known, len(grams))
        differ = np.flatnonzero(grams[:m] != last[:m])
        at = int(differ[0]) if len(differ) else m
        counts = np.empty(len(grams) + 1, np.int64)
        counts[:at + 1] = common[:at + 1]
        need = needed(len(probe), len(grams))
        while at < len(grams) and counts[at] + len(grams) - at >= need:
            end = min(at + STRIDE, len(grams))
            place = np.minimum(np.searchsorted(probe, grams[at:end]), len(probe) - 1)
            counts[at + 1:end + 1] = counts[at] + np.cumsum(probe[place] == grams[at:end])
            at = end
        last, common, known = grams, counts, at
        if at == len(grams) and counts[at] >= need:
            yield i


def meetings(sets: DataFrame) -> DataFrame:
    """Where sets meet: rows (meeting, id, n, weight).

    A meeting stands for all first shingles that exactly the same sets hold, and
    ``weight`` is their number.  It is named by a hash of its sets, so a clash of
    hashes can only make sets meet that needn't.
    """
    holders = F.xxhash64("id")
    # A rare shingle's sets, ordered by size: those before and after a gap that no link can span never meet.
    by_size = Window.partitionBy("gram").orderBy("n")
    fits = F.coalesce(100 * F.lag("n").over(by_size) >= MIN_SHARE * F.col("n"), F.lit(False))
    fits_next = F.coalesce(100 * F.col("n") >= MIN_SHARE * F.lead("n").over(by_size), F.lit(False))
    rare = (sets.select("id", "n", F.explode("rare").alias("gram")).withColumns({"fits": fits, "fits_next": fits_next})
            .withColumn("part", F.sum(F.when(F.col("fits"), 0).otherwise(1)).over(by_size)).where("fits or fits_next")
            .withColumn("meeting", F.bit_xor(holders).over(Window.partitionBy("gram", "part"))))
    # A common one can be held by a large share of all sets, so its hash is combined within tasks first.
    common = sets.select("id", "n", F.explode("common").alias("gram"))
    named = common.groupBy("gram").agg(F.bit_xor(holders).alias("meeting"), F.count("*").alias("holders")).where("holders > 1").drop("holders")
    common = common.join(bounded_broadcast(named), "gram")
    return (rare.select("meeting", "id", "n").unionByName(common.select("meeting", "id", "n"))
            .groupBy("meeting", "id", "n").agg(F.count("*").alias("weight")))


def _one_partner(met: DataFrame, rank: Column) -> DataFrame:
    """Pair every set with one other of its meetings: of those that rank first in one, the one it shares most with."""
    chosen = met.groupBy("meeting").agg(F.min(F.struct(rank.alias("rank"), F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("label").alias("label_a"))).alias("c"))
    pairs = (met.join(chosen.select("meeting", "c.a", "c.n_a", "c.label_a"), "meeting").where((F.col("label") != F.col("label_a")) & _sizes_fit(F.col("n"), F.col("n_a")))
             .groupBy("id", "a").agg(F.sum("weight").alias("weight")))
    best = pairs.groupBy("id").agg(F.max_by("a", F.struct("weight", "a")).alias("a"))
    return best.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def _all_partners(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """All pairs of sets in different components that may link."""
    one = met.join(sizes.drop("n"), "id")
    other = one.select("meeting", *[F.col(c).alias(f"{c}_b") for c in one.columns if c != "meeting"])
    n_a, n_b = F.col("n"), F.col("n_b")
    return (one.join(other, (one.meeting == other.meeting) & (F.col("id") < F.col("id_b")) & (F.col("label") != F.col("label_b"))
                     & _may_link(n_a, _words(), n_b, _words("_b")))
            .groupBy(F.col("id").alias("a"), F.col("id_b").alias("b"), _least_met(n_a, n_b).alias("least"))
            .agg(F.sum(F.least("weight", "weight_b")).alias("common")).where("common >= least").select("a", "b"))


def sketch(grams: np.ndarray) -> bytes:
    """A bitmap of 8 to 16 bits per shingle, in which every shingle sets one."""
    bits = np.zeros(1 << max(6, (8 * len(grams)).bit_length()), bool)
    bits[(grams >> np.uint64(20)) & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def sketches_allow(a: bytes, n_a: int, b: bytes, n_b: int) -> bool:
    """Whether two sets may link: a bit that one sketch has alone is a shingle that isn't shared."""
    size = min(len(a), len(b))
    x, y = (np.bitwise_or.reduce(np.frombuffer(s, np.uint8).reshape(-1, size), axis=0) for s in (a, b))
    alone_a, alone_b = (int(np.bitwise_count(one & ~other).sum()) for one, other in ((x, y), (y, x)))
    return needed(n_a, n_b) <= min(n_a - alone_a, n_b - alone_b)


def _side_by_side(pairs: DataFrame, sets: DataFrame, column: Column) -> DataFrame:
    """Rows (a, b, set_a, set_b): pairs with a column of both sets."""
    first = sets.join(bounded_broadcast(pairs.select(F.col("a").alias("id")).distinct()), "id", "left_semi")
    second = sets.select(F.col("id").alias("b"), column.alias("set_b")).join(bounded_broadcast(pairs), "b")
    return second.join(first.select(F.col("id").alias("a"), column.alias("set_a")), "a").select("a", "b", "set_a", "set_b")


def _links(pairs: DataFrame, texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """The pairs (a, b) that link: sifted by sketches, then compared over their whole sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def make():
        def sets(ids, texts):
            grams = [in_order(g, levels) for g in shingles_of(texts)]
            return {"id": ids, "n": [len(g) for g in grams], "sketch": [sketch(g) for g in grams], "grams": [g.tobytes() for g in grams]}

        return sets

    def sift(batches):
        for batch in batches:
            one, other = batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()
            kept = pa.array([sketches_allow(x["sketch"], x["n"], y["sketch"], y["n"]) for x, y in zip(one, other)], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    def compare(batches):
        for batch in batches:
            partners: dict = {}
            a, b = batch.column("a").to_pylist(), batch.column("b")
            for row, key in enumerate(a):
                partners.setdefault(key, []).append(row)
            found = []
            for rows in partners.values():
                probe = np.frombuffer(batch.column("set_a")[rows[0]].as_buffer(), np.uint64)
                others = [np.frombuffer(batch.column("set_b")[r].as_buffer(), np.uint64) for r in rows]
                found += [rows[i] for i in linked_partners(probe, others)]
            kept = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("a").take(kept), b.take(kept)], ["u", "v"])

    kind = texts.schema["id"].dataType.simpleString()
    sets = map_texts(texts.join(bounded_broadcast(ids), "id", "left_semi"), "id", "text", "n long, sketch binary, grams binary", make).checkpoint()
    near = _side_by_side(pairs, sets, F.struct("n", "sketch")).mapInArrow(sift, f"a {kind}, b {kind}").distinct().checkpoint()
    return _side_by_side(near, sets, F.col("grams")).mapInArrow(compare, f"u {kind}, v {kind}").distinct().checkpoint()


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are connected by links of Jaccard similarity 0.75 or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links.  Texts of one to four
    words have one shingle, the whole sequence; null texts and texts without
    words have none and link with nothing.  Rows that repeat an id share their
    links, and a row with a null id has a null component.
    """
    workspace(docs.sparkSession)
    levels = shingle_levels(docs, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = shingle_sets(docs, levels, id_col, text_col).checkpoint()
    # Of equal sets only one is compared with others, however many tasks have found it.
    copies = same_sets(sets).checkpoint()
    unlike = sets.join(bounded_broadcast(copies.select("id", "key"), COPIES), ["id", "key"], "left_anti")
    met = meetings(unlike).withColumn("label", F.col("id")).checkpoint()
    sizes = set_sizes(unlike).checkpoint()

    links = sets.where("same <> id").select(F.col("id").alias("u"), F.col("same").alias("v"))
    links = links.unionByName(copies.select(F.col("id").alias("u"), F.col("first").alias("v")))
    links = links.unionByName(_links(_fitting(_one_partner(met, F.lit(0)), sizes, met).checkpoint(), texts, levels))
    met = _still_open(met, smallest_linked(links)).checkpoint()
    links = links.unionByName(_links(_fitting(_one_partner(met, F.xxhash64("meeting", "id")), sizes, met).checkpoint(), texts, levels))
    met = _still_open(met, smallest_linked(links)).checkpoint()
    links = links.unionByName(_links(_all_partners(met, sizes).checkpoint(), texts, levels))
    labels = smallest_linked(links)
    return (sets.select("id", "n").join(labels.withColumnRenamed("u", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")))


def _fitting(pairs: DataFrame, sizes: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes, bitmaps and common first shingles allow a link."""
    def side(name):
        return sizes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), *[w.alias(f"word{i}_{name}") for i, w in enumerate(_words())])

    def at(name):
        return met.select("meeting", F.col("id").alias(name), F.col("weight").alias(f"weight_{name}"))

    n_a, n_b = F.col("n_a"), F.col("n_b")
    near = (pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link(n_a, _words("_a"), n_b, _words("_b")))
            .select("a", "b", _least_met(n_a, n_b).alias("least")))
    return (near.join(at("a"), "a").join(at("b"), ["b", "meeting"]).groupBy("a", "b", "least")
            .agg(F.sum(F.least("weight_a", "weight_b")).alias("common")).where("common >= least").select("a", "b"))


def _still_open(met: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets with their new labels, at the meetings whose sets are not all connected yet."""
    met = met.drop("label").join(labels.withColumnRenamed("u", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    unlike = met.groupBy("meeting").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return met.join(unlike.select("meeting"), "meeting", "left_semi")


def drop_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the text with the smallest id of each component of similar texts; all columns stay."""
    gone = similar_texts(docs, id_col, text_col).where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(bounded_broadcast(gone), id_col, "left_anti")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_texts(read_table(spark, tables, "documents"))
