"""GeoJSON features, FeatureCollections and their files.

Features are built as Spark structs; a FeatureCollection is built only at the
edge, when a result is exported.  A collection file is sorted and written by
Spark in parts, which are joined as bytes, so its size is not bound by the
memory of the driver or of a task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes that the parts of a collection file are copied in.
COPY_BYTES = 1 << 20


def point_geometry(lon: Column, lat: Column) -> Column:
    """GeoJSON Point geometry struct with ``[lon, lat]`` coordinates."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"))


def point_feature(lon: Column, lat: Column, measures: Sequence[str],
                  stringify: bool = False) -> Column:
    """GeoJSON Point Feature struct.

    Measures are numbers in results and text on the ingest topic
    (``stringify=True``), where a NULL sum stays JSON ``null``.
    """
    props = [(F.col(m).cast("string") if stringify else F.col(m).cast("double")).alias(m)
             for m in measures]
    return F.struct(F.lit("Feature").alias("type"), F.struct(*props).alias("properties"),
                    point_geometry(lon, lat).alias("geometry"))


def feature_collection(features: DataFrame, feature_col: str, order: Sequence[str]) -> DataFrame:
    """One row holding all features in a repeatable order.

    ``order`` names columns of ``features`` that sort the elements; they are
    packed in front of the feature, sorted with ``sort_array`` and stripped.
    An empty input gives one row with an empty ``features`` array.
    """
    keyed = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)],
                     F.col(feature_col).alias("feature"))
    return features.agg(F.sort_array(F.collect_list(keyed)).alias("__items")).select(
        F.lit("FeatureCollection").alias("type"),
        F.transform(F.coalesce(F.col("__items"), F.array()), lambda x: x["feature"]).alias("features"),
    )


def encode_messages(df: DataFrame) -> DataFrame:
    """Each row as UTF-8 JSON bytes in ``value``; NULL fields are written as null."""
    return df.select(F.encode(to_json_text(F.struct(*[F.col(c) for c in df.columns])), "UTF-8").alias("value"))


def write_features(df: DataFrame, target: str, mode: str = "append", fmt: str = "parquet",
                   **options) -> None:
    """Write result features to a collection in one distributed write.

    ``append`` adds the rows (a rerun adds them again, as an append-only
    results collection does); ``overwrite`` replaces the collection.  Other
    formats, such as a document-store connector, take their options here.
    """
    df.write.format(fmt).mode(mode).options(**options).save(target)


def to_json_text(c: Column) -> Column:
    """JSON text of a struct; NULL fields are written as ``null``, not dropped."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def write_feature_collection(spark: SparkSession, features: DataFrame, feature_col: str,
                             order: Sequence[str], path: str) -> int:
    """Write features as one GeoJSON FeatureCollection file at ``path``, sorted by ``order``.

    Spark sorts the features and writes them as text, one per line, in as many
    parts as the sort makes.  The parts are then joined as a byte stream into a
    staging file, which replaces ``path`` in one step, so readers always find a
    whole collection.  A folder at ``path`` is refused.  Returns the number of
    features written.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = files.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target) and fs.getFileStatus(target).isDirectory():
        raise IsADirectoryError(f"{path} is a folder")
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    lines = features.orderBy(*order).select(F.concat(F.lit(","), to_json_text(F.col(feature_col))).alias("value"))
    lines.write.option("compression", "none").text(f"{staging}-parts")
    n = spark.read.text(f"{staging}-parts").count()
    _join_parts(spark, fs, f"{staging}-parts", staging)
    fs.delete(files.Path(f"{staging}-parts"), True)
    overwrite = spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 1)
    overwrite[0] = getattr(files, "Options$Rename").OVERWRITE
    files.FileContext.getFileContext(target.toUri(), conf).rename(files.Path(staging), target, overwrite)
    return n


def _join_parts(spark: SparkSession, fs, parts: str, target: str) -> None:
    """Join part files of lines that hold a comma and a feature into one collection file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    out = fs.create(hadoop.fs.Path(target), False)
    try:
        out.write(bytearray(b'{"type":"FeatureCollection","features":[\n'))
        found = [p for p in fs.listStatus(hadoop.fs.Path(parts)) if p.getPath().getName().startswith("part-") and p.getLen()]
        for i, part in enumerate(sorted(found, key=lambda p: p.getPath().getName())):
            source = fs.open(part.getPath())
            try:
                if i == 0:
                    source.read()  # no comma before the first feature
                hadoop.io.IOUtils.copyBytes(source, out, COPY_BYTES, False)
            finally:
                source.close()
        out.write(bytearray(b"]}\n"))
    finally:
        out.close()
