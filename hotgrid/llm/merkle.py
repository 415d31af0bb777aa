"""A hash tree over a document table whose parents can be recomputed from the middle.

Every row is a leaf.  The leaves of a source, in id order, and then the
sources' own roots are hashed three at a time until one root is left.  A
parent keeps the state that its hash had before each child.  To see what a
changed leaf does to the root, the hash resumes from the state kept before
that leaf and reads only the new digest and the children to its right.

Spark numbers the leaves and cuts each source into runs of some thousand
leaves, which climb to one node each in their own task, so a source of any size
is spread over many tasks and each pass has thousands of times fewer nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import sha256
from hotgrid.operators.joins import bounded_broadcast
from hotgrid.operators.sequence import position_within
from hotgrid.session import workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Children of a parent, and levels that a run of nodes climbs within one task.
WIDTH = 3
LEVELS = 7
# Nodes whose way to the root is broadcast: at most about 2 kB each.
NEAR_NODES = 5_000
# One level of a leaf's way up: the parent's children, the leaf's place among
# them, the hash state before it, and the other children from left to right.
STEP = np.dtype([("children", "u1"), ("slot", "u1"), ("state", "<u4", 8), ("others", "<u4", (WIDTH - 1, 8))])


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 (binary) of a row's fields: byte length, a colon and the value, or a dash for null."""
    def written(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(written, fields)).cast("binary"), 256))


def climb(digests: np.ndarray, place: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash consecutive runs of nodes up to ``levels`` levels.

    ``place`` counts from 0 within each run.  Returns the steps (node, level),
    where 0 children mean that the level doesn't exist, the top digest of each
    run and the row at which each run begins.
    """
    steps = np.zeros((len(digests), int(levels.max(initial=0))), STEP)
    starts = np.flatnonzero(place == 0)
    at = np.arange(len(digests))
    for level in range(steps.shape[1]):
        climbs = levels > level
        begins = ~climbs | (place % WIDTH == 0)
        parent, first = np.cumsum(begins) - 1, np.flatnonzero(begins)
        count = np.bincount(parent)
        children = np.zeros((len(first), WIDTH, 8), np.uint32)
        children[parent, np.arange(len(place)) - first[parent]] = digests
        # The state before each child, and after the last one.
        states = np.zeros((len(first), WIDTH + 1, 8), np.uint32)
        states[:, 0] = sha256.START
        live = climbs[first]
        for slot in range(WIDTH):
            has = live & (count > slot)
            states[has, slot + 1] = sha256.resume(states[has, slot], sha256.hex_block(children[has, slot]))
        top = children[:, 0].copy()
        top[live] = sha256.resume(states[live, count[live]], sha256.end_block(count[live]))

        leaves = np.flatnonzero(climbs[at])
        node = at[leaves]
        above, slot = parent[node], node - first[parent[node]]
        step = np.zeros(len(leaves), STEP)
        step["children"], step["slot"], step["state"] = count[above], slot, states[above, slot]
        for k in range(WIDTH - 1):
            step["others"][:, k] = children[above, k + (k >= slot)]
        steps[leaves, level] = step
        digests, place, levels, at = top, place[first] // WIDTH, levels[first], parent[at]
    return steps, digests[at[starts]], starts


def fold(digests: np.ndarray, proofs: np.ndarray, passed: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Carry digests up their steps, as if each had taken its leaf's place.

    ``proofs`` are the states of a hash over all other children met on the way
    and ``passed`` their number; all three are returned as they are at the top.
    """
    digests, proofs, passed = digests.copy(), proofs.copy(), passed.copy()
    for level in range(steps.shape[1]):
        rows = np.flatnonzero(steps[:, level]["children"] > 0)
        step = steps[rows, level]
        state = sha256.resume(step["state"], sha256.hex_block(digests[rows]))
        for k in range(WIDTH - 1):
            there = step["children"] - 1 > k
            block = sha256.hex_block(step["others"][there, k])
            proofs[rows[there]] = sha256.resume(proofs[rows[there]], block)
            right = step["slot"][there] <= k
            resumed = np.flatnonzero(there)[right]
            state[resumed] = sha256.resume(state[resumed], block[right])
        digests[rows] = sha256.resume(state, sha256.end_block(step["children"]))
        passed[rows] += step["children"] - 1
    return digests, proofs, passed


def _whole_runs(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.Table]:
    """Join sorted batches so that none ends within a run."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        begins = np.flatnonzero(table["place"].to_numpy() % WIDTH ** height == 0)
        cut = int(begins[-1]) if len(begins) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return sha256.to_words(column.to_pylist())


def _levels(sizes: np.ndarray, height: int) -> np.ndarray:
    """Levels that a run climbs: until one node is left, or all if its tree has further runs."""
    levels, left = np.zeros(len(sizes), np.int64), sizes.copy()
    for _ in range(height):
        levels += left > 1
        left = -(-left // WIDTH)
    return levels


def _run(height: int) -> Column:
    return F.floor(F.col("place") / WIDTH ** height)


def _in_runs(nodes: DataFrame, sizes: DataFrame, height: int) -> DataFrame:
    """Nodes with the size of their tree, each run whole and in order in one task."""
    return (nodes.join(bounded_broadcast(sizes), "tree").withColumn("run", _run(height))
            .repartition("tree", "run").sortWithinPartitions("tree", "run", "place"))


def _climb_table(table: pa.Table, height: int) -> tuple[np.ndarray, list[bytes | None]]:
    steps, tops, starts = climb(_words(table["digest"]), table["place"].to_numpy() % WIDTH ** height,
                                _levels(table["size"].to_numpy(), height))
    top: list[bytes | None] = [None] * table.num_rows
    for row, digest in zip(starts.tolist(), sha256.to_bytes(tops)):
        top[row] = digest
    return steps, top


def ways_up(nodes: DataFrame, height: int = LEVELS) -> DataFrame:
    """Hash the nodes (tree, place, digest) of every tree to one digest.

    Returns per node its tree, place, ``way`` (its steps to the top as bytes)
    and ``top``.  Places count from 0 without gaps.
    """
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    if largest <= 1:
        return nodes.select("tree", "place", F.lit(b"").alias("way"), F.col("digest").alias("top"))

    def run(batches):
        for table in _whole_runs(batches, height):
            steps, top = _climb_table(table, height)
            ways = [row[row["children"] > 0].tobytes() for row in steps]
            yield pa.RecordBatch.from_pydict({"tree": table["tree"].combine_chunks(), "place": table["place"].combine_chunks(),
                                              "way": pa.array(ways, pa.binary()), "top": pa.array(top, pa.binary())})

    climbed = _in_runs(nodes, sizes, height).select("tree", "place", "digest", "size").mapInArrow(
        run, "tree string, place long, way binary, top binary").checkpoint()
    upper = ways_up(_run_tops(climbed, height), height).select("tree", F.col("place").alias("run"), F.col("way").alias("onward"), F.col("top").alias("last"))
    return (climbed.drop("top").withColumn("run", _run(height)).join(upper, ["tree", "run"])
            .select("tree", "place", F.concat("way", "onward").alias("way"), F.col("last").alias("top")))


def _run_tops(climbed: DataFrame, height: int) -> DataFrame:
    return climbed.where("top is not null").select("tree", _run(height).alias("place"), F.col("top").alias("digest"))


def dataset_manifest(docs: DataFrame, changed: Column | None = None, fields: Sequence[str] = FIELDS,
                     id_col: str = "doc_id", source_col: str = "source", height: int = LEVELS) -> DataFrame:
    """Hash a document table to one root and prove each row's place in it.

    ``changed`` is the digest (binary) that a row has elsewhere, such as in a
    copy to be checked; null stands for an unchanged row.  A task climbs
    ``height`` levels at a time.

    Returns one row per input row, digests as lower-case hexadecimal text: the
    id, ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (over
    the digests that prove the leaf), ``folded_root`` (the root that the
    changed digest leads to) and ``verified`` (whether that is the root).
    Null values are hashed as such, and a null source is a source of its own,
    ordered first.  Rows that repeat an id are leaves of their own, ordered by
    their digests.  An empty table has no rows and no root.
    """
    workspace(docs.sparkSession)
    own = leaf_digest(fields)
    leaves = docs.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
                         own.alias("digest"), F.coalesce(own if changed is None else changed, own).alias("changed"),
                         F.monotonically_increasing_id().alias("row"))
    leaves = (position_within(leaves, "tree", ["id", "digest", "row"], "place", "long").withColumn("place", F.col("place") - 1)
              .drop("row").checkpoint())
    kind = docs.schema[id_col].dataType.simpleString()

    def lowest(batches):
        for table in _whole_runs(batches, height):
            steps, top = _climb_table(table, height)
            n = table.num_rows
            folded = fold(_words(table["changed"]), np.tile(sha256.START, (n, 1)), np.zeros(n, np.int64), steps)
            yield pa.RecordBatch.from_pydict({
                "id": table["id"].combine_chunks(), "tree": table["tree"].combine_chunks(), "place": table["place"].combine_chunks(),
                "digest": table["digest"].combine_chunks(), "folded": sha256.to_bytes(folded[0]), "proof": sha256.to_bytes(folded[1]),
                "passed": folded[2], "top": pa.array(top, pa.binary())})

    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    climbed = _in_runs(leaves, sizes, height).select("id", "tree", "place", "digest", "changed", "size").mapInArrow(
        lowest, f"id {kind}, tree string, place long, digest binary, folded binary, proof binary, passed long, top binary").checkpoint()

    sources = ways_up(_run_tops(climbed, height), height).checkpoint()
    subroots = sources.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    subroots = position_within(subroots, "all", ["source"], "place", "long").withColumn("place", F.col("place") - 1).checkpoint()
    roots = ways_up(subroots.select(F.col("all").alias("tree"), "place", "digest"), height).select(
        "place", F.col("way").alias("onward"), F.col("top").alias("root"))
    roots = subroots.join(roots, "place").select(F.col("source").alias("tree"), "onward", "root")
    upper = sources.join(roots, "tree").select("tree", F.col("place").alias("run"), F.concat("way", "onward").alias("way"),
                                               F.col("top").alias("subroot"), "root")

    def highest(batches):
        for batch in batches:
            ways = batch.column("way").to_pylist()
            steps = np.zeros((len(ways), max(map(len, ways), default=0) // STEP.itemsize), STEP)
            for row, way in enumerate(ways):
                steps[row, :len(way) // STEP.itemsize] = np.frombuffer(way, STEP)
            folded, proof, passed = fold(*[sha256.to_words(batch.column(c).to_pylist()) for c in ("folded", "proof")],
                                         batch.column("passed").to_numpy(), steps)
            proof = sha256.resume(proof, sha256.end_block(passed))
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("id", "digest", "subroot", "root")}
                                             | {"proof": sha256.to_bytes(proof), "folded": sha256.to_bytes(folded)})

    joined = climbed.drop("top").withColumn("run", _run(height)).join(bounded_broadcast(upper, NEAR_NODES), ["tree", "run"])
    proved = joined.select("id", "digest", "folded", "proof", "passed", "way", "subroot", "root").mapInArrow(
        highest, f"id {kind}, digest binary, subroot binary, root binary, proof binary, folded binary")

    def text(name):
        return F.lower(F.hex(name))

    return proved.select(F.col("id").alias(id_col), text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
                         text("proof").alias("proof_sha256"), text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
