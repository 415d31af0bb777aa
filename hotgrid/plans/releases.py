"""Load a new raster release into the stored point collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.numbers import lenient_number
from hotgrid.operators import export, grid, spatial
from hotgrid.operators.features import drop_empty
from hotgrid.plans.rasters import POP_RASTER
from hotgrid.plans.topics import store_documents
from hotgrid.session import read_table, run_folder
from hotgrid.sources import raster as rs
from hotgrid.sources.points import MEASURES
from hotgrid.sources.topics import POINT_TOPIC, publish

WINDOW_KEY = ["layer", "row_off", "col_off"]


def window_points(windows: DataFrame, g: dict, block: int = 128) -> DataFrame:
    """One point (lon, lat, pop, old_females) per block of grid ``g`` with people, from windows of both layers.

    Windows may straddle blocks; copies of a window count once.  Windows are
    reduced where they lie, so only sums are shuffled.
    """
    on_grid = grid.blocks_of_grid(block)
    parts = grid.sums_in_blocks(windows, WINDOW_KEY, F.col("row_off"), F.col("col_off"), F.lit(g["nodata"]).cast("double"), on_grid, on_grid)
    own = parts.dropDuplicates([*WINDOW_KEY, "block_row", "block_col"]).where("valid_pixels > 0")
    sums = own.groupBy("block_row", "block_col").agg(*[F.sum(F.when(F.col("layer") == m, F.col("total"))).alias(m) for m in MEASURES])
    shaped = sums.withColumns({f"g_{c}": F.lit(g[c]) for c in ("width", "height", "origin_lon", "origin_lat", "pixel_width", "pixel_height")})
    lon, lat = grid.block_centre(F.col("block_row"), F.col("block_col"), block)
    return drop_empty(shaped, MEASURES).select(lon.alias("lon"), lat.alias("lat"), *MEASURES)


def load_points(store: DataFrame, points: DataFrame, tolerance_m: float = 0.01) -> DataFrame:
    """Put points into a store (doc_id, lon, lat, pop, old_females), replacing the document at each point's place.

    The nearest document within ``tolerance_m`` takes the point's location and
    measures; a point without one becomes a new document, whose id follows from
    its place.  So loading the same points again inserts nothing.  Points must
    lie further apart than twice the tolerance.  Adds ``status``: updated,
    inserted or unchanged.
    """
    points = points.select("lon", "lat", *[F.col(c).alias(f"new_{c}") for c in ("lon", "lat", *MEASURES)]).checkpoint()
    located = store.where("lon is not null and lat is not null")
    matched = points.join(spatial.match_within(points, located, tolerance_m), ["lon", "lat"], "left").drop("lon", "lat").checkpoint()
    updates = matched.where("doc_id is not null")
    place = F.concat_ws(",", F.col("new_lon").cast("string"), F.col("new_lat").cast("string"))
    values = ["new_lon", "new_lat", *[f"new_{m}" for m in MEASURES]]
    inserted = matched.where("doc_id is null").select(F.concat(F.lit("release-"), F.substring(F.sha2(place, 256), 1, 24)).alias("doc_id"),
                                                      F.lit("inserted").alias("status"), *[F.col(v).alias(v.removeprefix("new_")) for v in values])
    hit = F.col("new_lon").isNotNull()
    kept = store.join(updates, "doc_id", "left").select("doc_id", F.when(hit, "updated").otherwise("unchanged").alias("status"),
                                                        *[F.when(hit, F.col(v)).otherwise(F.col(v.removeprefix("new_"))).alias(v.removeprefix("new_")) for v in values])
    return kept.unionByName(inserted)


def raster_release_load(spark: SparkSession, base_dir: str, block: int = 128, target: str | None = None,
                        kafka_servers: str | None = None) -> DataFrame:
    """Load the newer raster release: one point per block with people replaces the stored point there.

    Each block point is published as a Point Feature message, with measures as
    text, and the updated collection is written to ``<target>/collection``.
    """
    g = rs.raster_header(rs.read_catalogue(spark, base_dir), POP_RASTER)
    points = window_points(read_table(spark, base_dir, "release_windows"), g, block).checkpoint()
    store = store_documents(spark, base_dir).select("doc_id", "lon", "lat", *[lenient_number(F.col(m)).alias(m) for m in MEASURES])
    after = load_points(store, points).checkpoint()
    folder = target or run_folder(spark, "raster_release_load")
    publish(points, POINT_TOPIC, folder, export.to_json_text(export.point_feature(F.col("lon"), F.col("lat"), MEASURES, stringify=True)),
            kafka_servers=kafka_servers)
    after.drop("status").write.mode("errorifexists").parquet(f"{folder}/collection")
    return after
