"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.session import workspace


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges (u, v) of struct nodes.

    Large-star links every neighbour larger than a node to the node's
    smallest neighbour (or itself); small-star links a node and its smaller
    neighbours to the smallest of them.  Alternating both contracts every
    component into a star around its smallest node in O(log^2 n) rounds,
    however long its chains are.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not large:
        both = both.filter(F.col("v") < F.col("u"))
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = both.join(mins, "u")
    if large:
        out = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            mins.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node has two smaller neighbours and no node with a
    smaller neighbour also has a larger one; one aggregate checks both.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    per = both.groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("lower"),
                                F.count_if(F.col("v") > F.col("u")).alias("higher"))
    bad = per.filter((F.col("lower") > 1) | ((F.col("lower") == 1) & (F.col("higher") > 0)))
    return bad.limit(1).count() == 0


def smallest_linked(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of the edges (u, v) with the smallest node it is connected to.

    Large- and small-star steps alternate until every component is a star,
    each round saved to the checkpoint folder so the plan does not grow.
    """
    workspace(edges.sparkSession)
    current = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u < v").distinct()
    for _ in range(max_rounds):
        current = _star(_star(current, large=True), large=False).checkpoint()
        if _is_stars(current):
            both = current.select("u", "v").unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
            return both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label"))
    raise RuntimeError("component labelling did not converge")
