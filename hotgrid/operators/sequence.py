"""Positions of rows within a key, without sending a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.session import workspace


def position_within(df: DataFrame, key: str, order: Sequence[str], out: str = "seq", kind: str = "int") -> DataFrame:
    """Add the 1-based position of each row among the rows of its ``key`` by ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY key ORDER BY order)``,
    but a key holding a third of all rows is not sorted by a single task:
    rows are range-partitioned on (key, order), which cuts a large key over
    several tasks, numbered within each task, and shifted by the number of
    rows of the same key in earlier tasks (a table of one row per key and
    task).  ``order`` must be unique within a key.  Keys with more than two
    billion rows need ``kind="long"``.
    """
    workspace(df.sparkSession)
    ranged = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # The ids depend on where rows landed, so they are written once and
    # read back rather than recomputed.
    tagged = ranged.withColumns({"__p": F.spark_partition_id(),
                                 "__m": F.monotonically_increasing_id()}).checkpoint()
    spans = tagged.groupBy(key, "__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__m").alias("__m0"))
    earlier = Window.partitionBy(key).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = tagged.join(spans, [key, "__p"])
    return numbered.withColumn(out, (F.col("__before") + F.col("__m") - F.col("__m0") + 1).cast(kind)).drop(
        "__p", "__m", "__n", "__m0", "__before")


def carry_forward(df: DataFrame, key: str, seq: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row, by ``seq`` within ``key``.

    Equivalent to ``last(value, ignorenulls) OVER (PARTITION BY key ORDER BY
    seq)``, without sending a large key to one task: rows are
    range-partitioned on (key, seq), each task carries values forward over
    its own slice, and a slice that starts without a value takes the last
    value of the key in earlier tasks (one row per key and task).
    """
    workspace(df.sparkSession)
    ranged = df.repartitionByRange(key, seq).withColumn("__p", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy(key, "__p").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("__local", F.last(value, ignorenulls=True).over(local))
    tails = ranged.groupBy(key, "__p").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(seq)))
                                           .alias("__tail"))
    before = Window.partitionBy(key).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.withColumn("__carry", F.last("__tail", ignorenulls=True).over(before)).select(key, "__p", "__carry")
    joined = within.join(tails, [key, "__p"])
    return joined.withColumn(out, F.coalesce(F.col("__local"), F.col("__carry"))).drop("__p", "__local", "__carry")
