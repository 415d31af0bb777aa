"""Refresh the results map in one run, from new messages to the exported file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.numbers import number_or_zero
from hotgrid.operators import export
from hotgrid.operators.centres import CentreModel
from hotgrid.operators.cluster import fit_kmeans
from hotgrid.operators.measures import min_max_scale
from hotgrid.plans.topics import merge_messages
from hotgrid.session import run_folder
from hotgrid.sources import changes as ch
from hotgrid.sources.points import MEASURES

FEATURES = ("lon", "lat", *MEASURES)


def dense_points(points: DataFrame, k: int = 15, n: int = 7, seed: int = 1) -> DataFrame:
    """Points (doc_id, lon, lat, pop, old_females) of the ``n`` clusters with the greatest mean pop, scaled to [0, 1].

    Adds ``centre``, the cluster's unscaled centre.  All are kept if fewer clusters form.
    """
    fitted, data = fit_kmeans(points, FEATURES, k, seed)
    model = CentreModel(FEATURES, {i: tuple(map(float, c)) for i, c in enumerate(fitted.clusterCenters())})
    near = data.select("doc_id", *FEATURES, model.nearest().alias("near"))
    kept = near.where(F.col("near.centre_id").isin(model.top("pop", n))).select("doc_id", *FEATURES, F.col("near.centre").alias("centre"))
    return min_max_scale(kept, MEASURES, digits=3)


def append_results(documents: DataFrame, feed: str) -> None:
    """Append result documents (doc_id, lon, lat, measures) to the change feed at ``feed``, one insert event each."""
    feature = export.point_feature(F.col("lon"), F.col("lat"), MEASURES)
    body = F.struct(F.col("doc_id").alias("_id"), feature["type"].alias("type"), feature["properties"].alias("properties"), feature["geometry"].alias("geometry"))
    events = documents.select(F.concat(F.lit("insert-"), "doc_id").alias("event_id"), F.lit("insert").alias("op"), "doc_id",
                              F.current_timestamp().alias("cluster_time"), export.to_json_text(body).alias("full_document"))
    events.write.mode("append").parquet(feed)


def hotspot_map_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the messages, cluster the store, append the densest clusters' points to the results and export them all.

    The results collection is the landed change feed and what earlier runs in
    the same ``folder`` appended; a second run appends again.  The collection is
    exported whole to ``<folder>/results.geojson``.  Returns it with ``centre``,
    the cluster centre of each document that this run added.
    """
    folder = folder or run_folder(spark, "hotspot_map_refresh")
    landed, feed = ch.read_changes(spark, base_dir), f"{folder}/changes"
    merged, _ = merge_messages(spark, base_dir)
    store = merged.select("doc_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("lon", "lat")], *[number_or_zero(F.col(m)).alias(m) for m in MEASURES])
    added = dense_points(store).withColumn("doc_id", F.concat(F.lit("result-"), F.expr("uuid()"))).checkpoint()
    append_results(added, feed)
    events = landed.unionByName(spark.read.schema(landed.schema).parquet(feed))
    results = ch.parse_results(ch.current_documents(ch.distinct_events(events))).drop("is_json").checkpoint()
    features = results.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), MEASURES))
    export.write_feature_collection(spark, features, "feature", ["doc_id"], f"{folder}/results.geojson")
    return results.join(added.select("doc_id", "centre"), "doc_id", "left")
