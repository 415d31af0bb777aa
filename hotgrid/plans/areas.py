"""Contiguous hotspot areas, and rasters brought onto another grid's blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import grid
from hotgrid.operators.components import smallest_linked
from hotgrid.operators.measures import above_fraction_of_max, log_measures
from hotgrid.plans.rasters import POP_RASTER, block_points
from hotgrid.sources import raster as rs

# One direction to each of a block's eight neighbours; the others see it from their side.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def join_blocks(blocks: DataFrame) -> DataFrame:
    """Add ``area`` to blocks (block_row, block_col): the smallest block that neighbours link them to, as a struct."""
    place = F.struct("block_row", "block_col")
    steps = F.array(*[F.struct((F.col("block_row") + dr).alias("block_row"), (F.col("block_col") + dc).alias("block_col")) for dr, dc in NEIGHBOURS])
    beside = blocks.select(place.alias("u"), F.explode(steps).alias("v"))
    edges = beside.join(blocks.select(place.alias("v")), "v", "left_semi")
    linked = smallest_linked(edges).select(F.col("u.block_row").alias("block_row"), F.col("u.block_col").alias("block_col"), "label")
    return blocks.join(linked, ["block_row", "block_col"], "left").withColumn("area", F.coalesce("label", place)).drop("label")


def hotspot_areas(spark: SparkSession, base_dir: str, fraction: float = 0.75, block: int = 128) -> DataFrame:
    """Neighbouring hotspot blocks joined into areas, with the people who live there and the area's bounds.

    Corners count as neighbours; areas don't join across the date line.
    """
    points = block_points(spark, base_dir, block=block).fillna(0.0, subset=["pop", "old_females"]).checkpoint()
    logged = log_measures(points.withColumns({"log_pop": F.col("pop"), "log_old": F.col("old_females")}), ["log_pop", "log_old"])
    areas = join_blocks(above_fraction_of_max(logged, ["log_pop", "log_old"], fraction).checkpoint())
    g = rs.raster_header(rs.read_catalogue(spark, base_dir), POP_RASTER)

    def lon(col):
        return F.lit(g["origin_lon"]) + F.least(col * block, F.lit(g["width"])) * F.lit(g["pixel_width"])

    def lat(row):
        return F.lit(g["origin_lat"]) + F.least(row * block, F.lit(g["height"])) * F.lit(g["pixel_height"])

    return areas.groupBy("area").agg(
        F.count("*").alias("blocks"), F.sum("pop").alias("pop"), F.sum("old_females").alias("old_females"),
        lon(F.min("block_col")).alias("west"), lat(F.max("block_row") + 1).alias("south"),
        lon(F.max("block_col") + 1).alias("east"), lat(F.min("block_row")).alias("north"),
    ).select(F.col("area.block_row").alias("first_row"), F.col("area.block_col").alias("first_col"), "blocks", "pop", "old_females",
             "west", "south", "east", "north")


def regridded_block_sums(spark: SparkSession, base_dir: str, target_id: int = POP_RASTER, block: int = 128) -> DataFrame:
    """Sums of all rasters that lie on another grid than the target, per block of the target's grid.

    A pixel counts whole in the block that holds its centre; pixels outside the
    target's extent are left out.  Rasters in another reference system are too.
    """
    catalogue = rs.read_catalogue(spark, base_dir)
    g = rs.raster_header(catalogue, target_id)
    shape = ["width", "height", "origin_lon", "origin_lat", "pixel_width", "pixel_height"]
    others = catalogue.where((F.col("crs") == g["crs"]) & (F.struct(*shape) != F.struct(*[F.lit(g[c]).cast(catalogue.schema[c].dataType).alias(c) for c in shape])))
    tiles = rs.with_grid(rs.spread_tiles(rs.read_tiles(spark, base_dir)), others)
    rows = grid.blocks_of_other_grid(F.col("g_origin_lat"), F.col("g_pixel_height"), g["origin_lat"], g["pixel_height"], g["height"], block)
    cols = grid.blocks_of_other_grid(F.col("g_origin_lon"), F.col("g_pixel_width"), g["origin_lon"], g["pixel_width"], g["width"], block)
    parts = grid.sums_in_blocks(tiles, rs.TILE_KEY, *rs.tile_origin(), F.col("g_nodata"), rows, cols)
    return (parts.dropDuplicates([*rs.TILE_KEY, "block_row", "block_col"]).groupBy("raster_id", "block_row", "block_col")
            .agg(F.sum("valid_pixels").alias("valid_pixels"), F.sum("total").alias("total")).where("valid_pixels > 0"))
