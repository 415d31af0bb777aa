"""Whole-table measures: share-of-maximum filters, min-max scaling, summaries.

Each global statistic is one aggregate (partial aggregation on every
executor, one tiny final merge) used as a scalar subquery: a constant of
the outer plan, so its size is one row no matter how large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.numbers import log_scale, round_half_up


def _stats(df: DataFrame, **aggs) -> Column:
    """One struct of whole-table aggregates as a scalar subquery.

    Spark runs the aggregate once (partial on every executor, a single tiny
    final merge) and uses the result as a constant in the outer plan, so the
    rows are never shuffled or paired with anything.
    """
    return df.agg(F.struct(*[a.alias(k) for k, a in aggs.items()])).scalar()


def log_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure by log10(x + 1) (NULL for x <= -1)."""
    return df.withColumns({m: log_scale(F.col(m)) for m in measures})


def above_fraction_of_max(df: DataFrame, measures: Sequence[str],
                          fraction: float = 0.75) -> DataFrame:
    """Rows where every measure is strictly above ``fraction`` of its maximum.

    All maxima are taken over the whole input before any row is dropped; a
    NULL measure never passes.
    """
    maxima = _stats(df, **{m: F.max(m) for m in measures})
    cond = None
    for m in measures:
        term = F.col(m) > F.lit(fraction) * maxima[m]
        cond = term if cond is None else cond & term
    return df.filter(cond)


def min_max_scale(df: DataFrame, measures: Sequence[str], digits: int | None = None,
                  constant_value: float = 0.5) -> DataFrame:
    """Map each measure to (x - min) / (max - min) over all rows.

    A constant column maps to ``constant_value`` (0.5, as MLlib's MinMaxScaler
    does).  NULL values stay NULL and do not count for the extremes.  With
    ``digits`` the result is rounded, halves away from zero.
    """
    stats = _stats(df, **{f"{s}_{m}": fn(m) for m in measures
                          for s, fn in (("min", F.min), ("max", F.max))})
    scaled = {}
    for m in measures:
        lo, hi = stats[f"min_{m}"], stats[f"max_{m}"]
        value = F.when(F.col(m).isNull(), F.lit(None)).when(
            hi == lo, F.lit(constant_value)).otherwise((F.col(m) - lo) / (hi - lo))
        scaled[m] = round_half_up(value, digits) if digits is not None else value
    return df.withColumns(scaled)


def summarize(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unweighted mean of lon and lat, each measure's maximum and the row count."""
    return df.agg(
        F.avg("lon").alias("lon_mean"), F.avg("lat").alias("lat_mean"),
        *[F.max(m).alias(f"{m}_max") for m in measures],
        F.count(F.lit(1)).alias("n_points"),
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many values are NULL or NaN, and the row count.

    One pass computes every count; the result is unpivoted with ``stack`` so
    the output has a row per column in the given order.
    """
    aggs = [F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(f"m{i}")
            for i, c in enumerate(columns)]
    counted = df.agg(*aggs, F.count(F.lit(1)).alias("total"))
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(columns))
    return counted.select(
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, missing)"), "total")


def top_n(df: DataFrame, n: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, with a 1-based rank.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only its best n rows, so no full sort is shuffled.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
