"""Operators on small hand-built inputs, including odd rows, and brute-force checks."""

from __future__ import annotations

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row, Window
from pyspark.sql import functions as F
from hotgrid.operators import export, features, grid, measures, sequence
from hotgrid.operators.cluster import top_clusters
from hotgrid.plans.rasters import require_aligned
from hotgrid.sources import raster as rs
from tests import model

CATALOGUE = ("raster_id bigint, width int, height int, tile_width int, tile_height int, origin_lon double, "
             "origin_lat double, pixel_width double, pixel_height double, crs string, nodata double")
TILES = "raster_id bigint, band int, tile_row int, tile_col int, width int, height int, pixel_values array<float>"


def test_ragged_grid_windows_and_corner_centre(spark):
    cat = spark.createDataFrame([(1, 5, 5, 2, 2, 10.0, 50.0, 1.0, -1.0, "EPSG:4326", -1.0)], CATALOGUE)
    wins = grid.block_windows(cat, block=2).collect()
    assert len(wins) == 9
    corner = [w for w in wins if w.block_row == 2 and w.block_col == 2][0]
    assert (corner.width, corner.height, corner.window_index) == (1, 1, 8)
    g = cat.select([F.col(c).alias("g_" + c) for c in cat.columns])
    lon, lat = grid.block_centre(F.lit(2), F.lit(2), 2)
    centre = g.select(lon.alias("lon"), lat.alias("lat")).first()
    # Centre of pixel (4, 4): origin + 4.5 pixels.
    assert (centre.lon, centre.lat) == (14.5, 45.5)
    bounds = grid.window_centre(grid.window_bounds(
        spark.createDataFrame([(1, 4, 4, 1, 1)], "raster_id bigint, col_off int, row_off int, width int, height int"),
        cat)).first()
    assert (bounds.lon, bounds.lat) == (14.5, 45.5)


def test_block_sums_mask_nodata_nan_and_straddling_tiles(spark):
    cat = spark.createDataFrame([(1, 6, 4, 3, 2, 0.0, 0.0, 1.0, -1.0, "c", -9.0)], CATALOGUE)
    nan = float("nan")
    tiles = spark.createDataFrame([
        (1, 1, 0, 0, 3, 2, [1.0, 2.0, -9.0, nan, -1.0, 4.0]),
        (1, 1, 0, 0, 3, 2, [1.0, 2.0, -9.0, nan, -1.0, 4.0]),   # an exact copy
        (1, 1, 0, 1, 3, 2, [-9.0, -9.0, -9.0, -9.0, -9.0, -9.0]),
        (1, 1, 1, 0, 3, 2, None),                               # unreadable tile
    ], TILES)
    sums = {(r.block_row, r.block_col): (r.valid_pixels, r.total)
            for r in grid.block_sums(rs.with_grid(tiles, cat), block=2).collect()}
    # Tile (0,0) straddles block columns 0 and 1; tile (0,1) covers columns 3..5.
    assert sums[(0, 0)] == (3, 1.0 + 2.0 - 1.0)
    assert sums[(0, 1)] == (1, 4.0)
    assert sums[(0, 2)] == (0, None)


@settings(max_examples=15, deadline=None)
@given(st.integers(2, 9), st.lists(st.floats(-5, 100, width=32), min_size=36, max_size=36))
def test_block_sums_conserve_the_total(spark, block, values):
    cat = spark.createDataFrame([(1, 6, 6, 3, 3, 0.0, 0.0, 1.0, -1.0, "c", None)], CATALOGUE)
    rows = []
    for tr in range(2):
        for tc in range(2):
            vals = [values[(tr * 3 + r) * 6 + tc * 3 + c] for r in range(3) for c in range(3)]
            rows.append((1, 1, tr, tc, 3, 3, vals))
    tiles = spark.createDataFrame(rows, TILES)
    got = grid.block_sums(rs.with_grid(tiles, cat), block=block).agg(F.sum("total")).first()[0]
    assert math.isclose(got, sum(float(v) for v in values), rel_tol=1e-9, abs_tol=1e-6)


def test_subdivisions_tile_their_block(spark):
    wins = spark.createDataFrame([(0, 0, 0, 0, 128, 128, 128), (0, 1, 128, 0, 100, 70, 128)],
                                 "block_row int, block_col int, col_off int, row_off int, width int, height int, "
                                 "block_size int")
    subs = grid.subdivide(wins, 16).collect()
    for br, bc, w, h in [(0, 0, 128, 128), (0, 1, 100, 70)]:
        parts = [s for s in subs if (s.block_row, s.block_col) == (br, bc)]
        assert sum(p.width * p.height for p in parts) == w * h
    assert len([s for s in subs if s.block_col == 1]) == 4 * 3  # 4 columns and 3 rows remain
    with pytest.raises(ValueError):
        grid.subdivide(wins, 8)


def test_misaligned_layers_fail(spark):
    cat = spark.createDataFrame([(1, 5, 5, 2, 2, 0.0, 0.0, 1.0, -1.0, "c", None),
                                 (2, 5, 5, 2, 2, 0.5, 0.0, 1.0, -1.0, "c", None)], CATALOGUE)
    with pytest.raises(ValueError):
        require_aligned(cat, [1, 2])


def test_bad_measures_read_as_zero(spark):
    df = spark.createDataFrame([("--",), ("nan",), (None,), ("1.2e+07",), ("  12 ",), ("",), ("inf",)], "x string")
    got = [r.x for r in features.fill_missing(features.cast_measures(df, ["x"]), 0.0).collect()]
    assert got == [0.0, 0.0, 0.0, 12000000.0, 12.0, 0.0, 0.0]


def test_strict_threshold(spark):
    df = spark.createDataFrame([(9999.0, 9999.0), (999.0, 999.0), (1000.0, 1000.0)], "a double, b double")
    kept = measures.above_fraction_of_max(measures.log_measures(df, ["a", "b"]), ["a", "b"], 0.75)
    assert sorted(round(10 ** r.a - 1) for r in kept.collect()) == [1000, 9999]


def test_constant_column_scales_to_half_and_nulls_stay(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (4.0,), (None,)], "x double")
    assert [r.x for r in measures.min_max_scale(df, ["x"]).collect()] == [0.5, 0.5, 0.5, None]


def test_tied_centres_keep_distinct_ids_and_n_below_k(spark):
    centres = spark.createDataFrame([(0, 5.0), (1, 5.0), (2, 1.0)], "cluster int, pop double")
    assert sorted(r.cluster for r in top_clusters(centres, "pop", 2, 3).collect()) == [0, 1]
    with pytest.raises(ValueError):
        top_clusters(centres, "pop", 3, 3)


def test_drop_empty_and_internal(spark):
    df = spark.createDataFrame([(0.0, None, "a"), (float("nan"), 1.0, "b"), (0.0, 0.0, "c")],
                               "pop double, old double, _id string")
    kept = features.drop_internal(features.drop_empty(df, ["pop", "old"]))
    assert kept.columns == ["pop", "old"] and kept.count() == 1


DOCS = "doc_id string, lon double, lat double, pop string, old_females string"
MSGS = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, lon double, lat double, pop string, old_females string"


def _ts(i):
    import datetime as dt
    return dt.datetime(2020, 4, 1) + dt.timedelta(minutes=i)


def _points(rnd, n, spread):
    return [(f"p{i}", rnd.uniform(-180, 180) if spread else rnd.choice([170.0, -170.0]) + rnd.uniform(-1e-7, 1e-7),
             rnd.uniform(-89, 89) if spread else 80.0 + rnd.uniform(-1e-7, 1e-7)) for i in range(n)]


def test_position_within_equals_row_number_with_a_hot_key(spark):
    rows = [("hot", i, f"e{i:05d}") for i in range(3000)] + [(f"k{i % 40}", i, f"f{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "doc string, t long, event string")
    got = sequence.position_within(df, "doc", ["t", "event"]).select("event", "seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("doc").orderBy("t", "event")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("event", "seq").collect()))


def test_empty_feature_collection_export(spark, scratch):
    empty = spark.createDataFrame([], "lon double, lat double, pop double, old_females double")
    feats = empty.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), ["pop", "old_females"]))
    assert export.write_feature_collection(spark, feats, "feature", ["lon", "lat"], f"{scratch}/x.geojson") == 0
    text = "".join(r.value for r in spark.read.text(f"{scratch}/x.geojson").collect())
    assert json.loads(text) == {"type": "FeatureCollection", "features": []}
    one = export.feature_collection(feats, "feature", ["lon", "lat"]).first()
    assert one.type == "FeatureCollection" and one.features == []


def test_feature_collection_export_with_null_measure(spark, scratch):
    df = spark.createDataFrame([(1.0, 2.0, None, 3.0)], "lon double, lat double, pop double, old_females double")
    feats = df.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"), ["pop", "old_females"]))
    export.write_feature_collection(spark, feats, "feature", ["lon", "lat"], f"{scratch}/y.geojson")
    doc = json.loads("".join(r.value for r in spark.read.text(f"{scratch}/y.geojson").collect()))
    assert doc["features"][0]["properties"] == {"pop": None, "old_females": 3.0}
    assert doc["features"][0]["geometry"] == {"type": "Point", "coordinates": [1.0, 2.0]}


def test_retile_cuts_tiles_across_cells_and_fills_gaps_with_null(spark):
    # A 5 x 3 raster in 3 x 2 tiles: the first has a nodata pixel, the second a short last row, the third is missing.
    grid_cols = dict(raster_id=1, g_width=5, g_height=3, g_tile_width=3, g_tile_height=2, g_nodata=-9.0)
    tiles = spark.createDataFrame([Row(tile_row=0, tile_col=0, width=3, pixel_values=[1.0, 2.0, 3.0, 4.0, -9.0, 6.0], **grid_cols),
                                   Row(tile_row=0, tile_col=1, width=2, pixel_values=[7.0, 8.0, float("nan")], **grid_cols),
                                   Row(tile_row=1, tile_col=1, width=2, pixel_values=[10.0, 11.0], **grid_cols)])
    tiles = tiles.withColumns({"pixel_values": F.col("pixel_values").cast("array<float>"), "width": F.col("width").cast("int")})
    retiled = grid.retile(tiles, 2)
    # Cells reach Python in groups of one, not in batches of thousands.
    assert "FlatMapGroupsInArrow" in retiled._jdf.queryExecution().executedPlan().toString()
    cells = retiled.orderBy("cell_row", "cell_col").collect()
    assert [(c.cell_row, c.cell_col, c.width, c.height, c.pixel_values) for c in cells] == [
        (0, 0, 2, 2, [1.0, 2.0, 4.0, None]), (0, 1, 2, 2, [3.0, 7.0, 6.0, None]), (0, 2, 1, 2, [8.0, None]),
        (1, 1, 2, 1, [None, 10.0]), (1, 2, 1, 1, [11.0])]


def _blobs(spark):
    rnd = random.Random(11)
    rows = []
    for b, (lon, lat, pop) in enumerate([(10.0, 50.0, 100.0), (60.0, 20.0, 5000.0), (-40.0, -10.0, 900.0)]):
        for i in range(40):
            rows.append((f"b{b}-{i:02d}", lon + rnd.uniform(-1, 1), lat + rnd.uniform(-1, 1),
                         pop + rnd.uniform(-10, 10), pop / 10 + rnd.uniform(-1, 1)))
    return spark.createDataFrame(rows, "doc_id string, lon double, lat double, pop double, old_females double")


def test_cluster_hotspots_keep_the_most_populous_planted_cluster(spark):
    from hotgrid.operators import cluster

    hot = cluster.cluster_hotspots(_blobs(spark), ("lon", "lat", "pop", "old_females"), "pop", k=3, n=1, seed=1)
    rows = hot.collect()
    assert {r.doc_id[:2] for r in rows} == {"b1"} and len(rows) == 40
    # Measures are scaled over the kept points only, so they span 0 to 1.
    assert min(r.pop for r in rows) == 0.0 and max(r.pop for r in rows) == 1.0
    with pytest.raises(ValueError):
        cluster.cluster_hotspots(_blobs(spark), ("lon", "lat", "pop"), "pop", k=3, n=3)


def test_every_point_gets_its_nearest_centre(spark):
    from hotgrid.operators import cluster

    feats = ["lon", "lat", "pop"]
    model, data = cluster.fit_kmeans(_blobs(spark).select("doc_id", *feats), feats, k=3, seed=1)
    centres = [list(c) for c in model.clusterCenters()]
    for r in cluster.assign_clusters(data, model).collect():
        d = [sum((r[f] - c[i]) ** 2 for i, f in enumerate(feats)) for c in centres]
        assert r.cluster == d.index(min(d))


def test_densest_cluster_flags_the_top_cluster(spark):
    from hotgrid.operators import cluster

    pts = _blobs(spark).select("doc_id", "lon", "lat", F.col("pop").alias("raster_val"))
    flagged = cluster.densest_cluster(pts, "raster_val", k=3, n=1, seed=1).filter("in_top_cluster").collect()
    assert {r.doc_id[:2] for r in flagged} == {"b1"}


def test_carry_forward_equals_last_ignoring_nulls_with_a_hot_key(spark):
    rnd = random.Random(2)
    rows = [("hot", i, (f"v{i}" if rnd.random() < 0.05 else None)) for i in range(4000)]
    rows += [(f"k{i % 30}", i, (f"w{i}" if rnd.random() < 0.3 else None)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, s long, v string")
    got = sequence.carry_forward(df, "k", "s", "v", "c").select("k", "s", "c")
    w = Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("c", F.last("v", ignorenulls=True).over(w)).select("k", "s", "c")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hotspot_export_file_holds_the_returned_collection(spark, scratch):
    from hotgrid.plans import points
    from tests.conftest import data_dir

    target = f"{scratch}/hotspots.geojson"
    row = points.hotspot_feature_collection(spark, data_dir("sf0.01"), export_to=target).first()
    doc = json.loads("".join(r.value for r in spark.read.text(target).collect()))
    assert doc["type"] == row.type == "FeatureCollection"
    returned = [(f.geometry.coordinates, f.properties.pop, f.properties.old_females) for f in row.features]
    written = [(f["geometry"]["coordinates"], f["properties"]["pop"], f["properties"]["old_females"])
               for f in doc["features"]]
    assert sorted(map(repr, written)) == sorted(map(repr, returned)) and len(written) == len(returned) > 0
    assert all(set(f) == {"type", "properties", "geometry"} for f in doc["features"])
