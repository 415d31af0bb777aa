"""The stored point collection: one GeoJSON Point document per block centre.

Documents keep their measures as text (``properties.pop``,
``properties.old_females``) and their location in ``geometry.coordinates``
as ``[lon, lat]`` (sometimes with a third element, sometimes shorter).
Two flat views are used by the analyses:

* ``flatten_points``: every document, with unreadable values read as 0,
  as the clustering and threshold analyses see the collection;
* ``located_points``: only documents with two leading coordinates, as the
  spatial lookups see it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.numbers import lenient_number
from hotgrid.operators.features import fill_missing
from hotgrid.session import read_table

MEASURES = ("pop", "old_females")


def read_point_docs(spark: SparkSession, base_dir: str, name: str = "point_docs") -> DataFrame:
    """Scan the stored point collection."""
    return read_table(spark, base_dir, name)


def coordinate(docs: DataFrame, i: int) -> Column:
    """Element ``i`` (0-based) of ``geometry.coordinates``; NULL when absent."""
    return F.get(F.col("geometry.coordinates"), i)


def has_location() -> Column:
    """True when the document has two leading (non-NULL) coordinates."""
    c = F.col("geometry.coordinates")
    return F.coalesce((F.size(c) >= 2) & F.get(c, 0).isNotNull() & F.get(c, 1).isNotNull(),
                      F.lit(False))


def measure_text(name: str) -> Column:
    """Raw text of one measure; NULL when ``properties`` is NULL."""
    return F.col(f"properties.{name}")


def parsed_points(docs: DataFrame, measures=MEASURES) -> DataFrame:
    """doc_id, lon, lat and measures before any fill: NULL where unreadable."""
    cols = [F.col("doc_id"), coordinate(docs, 0).alias("lon"), coordinate(docs, 1).alias("lat")]
    cols += [lenient_number(measure_text(m)).alias(m) for m in measures]
    return docs.select(*cols)


def flatten_points(docs: DataFrame, measures=MEASURES) -> DataFrame:
    """Every document as numeric doc_id, lon, lat and measures, NULLs read as 0."""
    return fill_missing(parsed_points(docs, measures), 0.0, ["lon", "lat", *measures])


def located_points(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Documents with two leading coordinates: doc_id, lon, lat and ``extra``."""
    return docs.filter(has_location()).select(
        "doc_id", coordinate(docs, 0).alias("lon"), coordinate(docs, 1).alias("lat"), *extra)
