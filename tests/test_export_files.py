"""Exported FeatureCollection files: one valid file of any size, replaced whole, also after a restart."""

import json
import os

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import export
from hotgrid.streaming import change_feed


def _points(spark, n):
    df = spark.range(n).repartition(5).select((F.col("id") % 180).cast("double").alias("lon"), F.lit(1.0).alias("lat"),
                                              F.col("id").cast("double").alias("pop"))
    return df.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), ["pop"]))


def _read(path):
    with open(path) as f:
        return json.load(f)


def test_many_partitions_give_one_sorted_file_that_a_later_export_replaces(spark, scratch):
    path = f"{scratch}/points.geojson"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert export.write_feature_collection(spark, _points(spark, 1000), "feature", ["lon", "pop"], path) == 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = [(f["geometry"]["coordinates"][0], f["properties"]["pop"]) for f in _read(path)["features"]]
    assert got == sorted((float(i % 180), float(i)) for i in range(1000))
    assert export.write_feature_collection(spark, _points(spark, 3), "feature", ["lon"], path) == 3
    assert len(_read(path)["features"]) == 3
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["points.geojson"]


def test_a_folder_is_never_replaced(spark, scratch):
    with pytest.raises(IsADirectoryError):
        export.write_feature_collection(spark, _points(spark, 3), "feature", ["lon"], scratch)
    assert os.path.isdir(scratch)


def test_live_export_resumes_from_its_checkpoint(spark, base, scratch):
    first = sorted(map(str, change_feed.results_live_export(spark, base, scratch).collect()))
    again = sorted(map(str, change_feed.results_live_export(spark, base, scratch).collect()))
    assert first and first == again
    assert len(_read(f"{scratch}/results.geojson")["features"]) == len(first)
