"""Each query with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from hotgrid.plans import points, rasters
from tests.compare import same_rows
from tests.conftest import data_dir

TABLES = ["point_docs", "rasters", "raster_tiles", "topic_records", "pixel_features",
          "geojson_files", "result_changes"]

CASES = {
    "flat_points": (points.flat_points, points.FLAT_POINTS_SQL),
    "global_summary": (points.global_summary, points.GLOBAL_SUMMARY_SQL),
    "threshold_hotspots": (points.threshold_hotspots, points.THRESHOLD_HOTSPOTS_SQL),
    "min_max_scaled_points": (points.min_max_scaled_points, points.MIN_MAX_SCALED_POINTS_SQL),
    "log_intensity_map": (points.log_intensity_map, points.LOG_INTENSITY_MAP_SQL),
    "top_ten_points": (points.top_ten_points, points.TOP_TEN_POINTS_SQL),
    "box_lookup": (points.box_lookup, points.BOX_LOOKUP_SQL),
    "box_preview": (points.box_preview, points.BOX_PREVIEW_SQL),
    "nearest_points": (points.nearest_points, points.NEAREST_POINTS_SQL),
    "duplicate_location_report": (points.duplicate_location_report, points.DUPLICATE_LOCATION_REPORT_SQL),
    "nearest_hotspot_distance": (points.nearest_hotspot_distance, points.NEAREST_HOTSPOT_DISTANCE_SQL),
    "block_sums": (rasters.block_sums, rasters.BLOCK_SUMS_SQL),
    "multiscale_block_sums": (rasters.multiscale_block_sums, rasters.MULTISCALE_BLOCK_SUMS_SQL),
    "window_totals": (rasters.window_totals, rasters.WINDOW_TOTALS_SQL),
    "window_pixels": (rasters.window_pixels, rasters.WINDOW_PIXELS_SQL),
    "pixel_scan": (rasters.pixel_scan, rasters.PIXEL_SCAN_SQL),
    "positive_pixels": (rasters.positive_pixels, rasters.POSITIVE_PIXELS_SQL),
    "year_over_year_blocks": (rasters.year_over_year_blocks, rasters.YEAR_OVER_YEAR_BLOCKS_SQL),
    "raster_block_points": (rasters.raster_block_points, rasters.RASTER_BLOCK_POINTS_SQL),
    "hotspot_blocks_from_tiles": (rasters.hotspot_blocks_from_tiles, rasters.HOTSPOT_BLOCKS_FROM_TILES_SQL),
    "raster_catalogue": (rasters.raster_catalogue, rasters.RASTER_CATALOGUE_SQL),
    "raster_metadata_messages": (rasters.raster_metadata_messages, rasters.RASTER_METADATA_MESSAGES_SQL),
    "block_windows": (rasters.block_windows, rasters.BLOCK_WINDOWS_SQL),
    "layer_alignment_check": (rasters.layer_alignment_check, rasters.LAYER_ALIGNMENT_CHECK_SQL),
    "masked_tiles": (rasters.masked_tiles, rasters.MASKED_TILES_SQL),
    "raster_value_profile": (rasters.raster_value_profile, rasters.RASTER_VALUE_PROFILE_SQL),
    "block_subdivision": (rasters.block_subdivision, rasters.BLOCK_SUBDIVISION_SQL),
    "tile_validation": (rasters.tile_validation, rasters.TILE_VALIDATION_SQL),
    "point_raster_sample": (rasters.point_raster_sample, rasters.POINT_RASTER_SAMPLE_SQL),
    "ingest_reconciliation": (rasters.ingest_reconciliation, rasters.INGEST_RECONCILIATION_SQL),
    "raster_cells": (rasters.raster_cells, rasters.RASTER_CELLS_SQL),
    "point_grid_check": (points.point_grid_check, points.POINT_GRID_CHECK_SQL),
    "spatial_layout_write": (points.spatial_layout_write, points.SPATIAL_LAYOUT_WRITE_SQL),
    "hotspot_block_trend": (rasters.hotspot_block_trend, rasters.HOTSPOT_BLOCK_TREND_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql = CASES[name]
    folder = data_dir(sf)
    actual = job(spark, folder).collect()
    expected = duck(folder).sql(sql).fetchall()
    ok, why = same_rows(actual, expected)
    assert ok, f"{name} at {sf}: {why}"
