"""Small operators on feature tables: projections, casts, fills and filters.

They are the building blocks the analyses compose with ``df.transform``:
pick properties out of nested GeoJSON rows, split coordinates, read
measure text leniently, fill what is missing, and drop empty or internal
rows and columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.numbers import lenient_number
from hotgrid.operators.joins import bounded_broadcast


def select_properties(df: DataFrame, measures: Sequence[str],
                      renames: Mapping[str, str] | None = None) -> DataFrame:
    """``geometry.coordinates`` and the named properties, optionally renamed."""
    renames = renames or {}
    return df.select(F.col("geometry.coordinates").alias("coordinates"),
                     *[F.col(f"properties.{m}").alias(renames.get(m, m)) for m in measures])


def split_coordinates(df: DataFrame, column: str = "coordinates") -> DataFrame:
    """Element 0 becomes ``lon`` and element 1 ``lat``; NULL when missing."""
    c = F.col(column)
    return df.withColumns({"lon": F.get(c, 0), "lat": F.get(c, 1)}).drop(column)


def cast_measures(df: DataFrame, measures: Sequence[str], dtype: str = "double") -> DataFrame:
    """Read measure text as numbers; malformed text ('--', 'nan', '') becomes NULL."""
    return df.withColumns({m: lenient_number(F.col(m).cast("string")).cast(dtype) for m in measures})


def fill_missing(df: DataFrame, value: float = 0.0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN in numeric columns (all of them unless ``columns`` is given)."""
    return df.na.fill(value, subset=list(columns) if columns else None)


def drop_empty(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows where any measure is above 0; a NULL or NaN measure does not count."""
    cond = None
    for m in measures:
        term = F.coalesce(F.nanvl(F.col(m), F.lit(0.0)) > 0, F.lit(False))
        cond = term if cond is None else cond | term
    return df.filter(cond)


def in_clusters(df: DataFrame, clusters: DataFrame | Sequence[int], column: str = "cluster") -> DataFrame:
    """Rows whose cluster id is among the chosen clusters.

    A table of chosen clusters has at most k rows; it is broadcast after its
    size is checked.
    """
    if isinstance(clusters, DataFrame):
        return df.join(bounded_broadcast(clusters.select(column)), column, "left_semi")
    return df.filter(F.col(column).isin(list(clusters)))


def drop_internal(df: DataFrame) -> DataFrame:
    """Remove the stored ``_id`` and working columns (names starting with '__')."""
    return df.drop(*[c for c in df.columns if c == "_id" or c.startswith("__")])


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows, per group when ``by`` names columns."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))
