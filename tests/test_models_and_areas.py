"""Saved models, areas, regridding, releases and the map refresh against plain Python."""

from __future__ import annotations

import glob
import json
import math
import random
import re
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from hotgrid.operators.centres import CentreModel, latest_model, refine
from hotgrid.plans import areas, models, refresh, releases
from hotgrid.plans.rasters import block_points
from hotgrid.sources import changes as ch
from hotgrid.streaming import labels
from hotgrid.streaming.change_feed import results_live_export
from tests.conftest import data_dir

FEATURES = ("lon", "lat", "pop", "old_females")


def table(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet")


def number(text):
    try:
        value = float((text or "").strip())
        return value if math.isfinite(value) else 0.0
    except ValueError:
        return 0.0


def test_a_stopped_label_stream_resumes(spark, scratch):
    base = data_dir("sf0.001")
    records = table(spark, base, "topic_records").repartition(4)
    records.write.parquet(f"{scratch}/topic_records.parquet")
    shutil.copytree(f"{scratch}/topic_records.parquet", f"{scratch}/all")
    table(spark, base, "saved_centres").write.parquet(f"{scratch}/saved_centres.parquet")
    first = labels.message_cluster_labels(spark, scratch, f"{scratch}/run").count()
    records.limit(500).write.mode("append").parquet(f"{scratch}/topic_records.parquet")  # delivered again
    assert labels.message_cluster_labels(spark, scratch, f"{scratch}/run").count() == first > 0


def test_refined_centres_follow_plain_steps(spark):
    r = random.Random(1)
    rows = [(r.gauss(5 * (i % 3), 1), r.random(), float(i % 50), 1.0) for i in range(600)]
    start = {7: (0.0, 0.0, 0.0, 0.0), 3: (4.0, 0.0, 20.0, 0.0), 5: (9.0, 0.0, 45.0, 0.0), 9: (1e6, 0.0, 0.0, 0.0)}
    model = CentreModel(FEATURES, dict(sorted(start.items())))
    points = spark.createDataFrame(rows, "lon double, lat double, pop double, old_females double")
    _, history = refine(points.repartition(5), model)
    _, again = refine(points.coalesce(1), model)
    assert [h[:3] for h in history] == [h[:3] for h in again]
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for h, g in zip(history, again) for a, b in zip(h[3:], g[3:]))
    costs = defaultdict(float)
    for step, _, _, cost, *_ in history:
        costs[step] += cost
    assert all(b <= a * (1 + 1e-12) for a, b in zip(list(costs.values()), list(costs.values())[1:]))
    given = defaultdict(list)
    for row in rows:
        given[min(start, key=lambda k: (sum((a - b) ** 2 for a, b in zip(row, start[k])), k))].append(row)
    for step, key, n, _, *centre in history[:4]:
        want = [sum(c) / n for c in zip(*given[key])] if n else start[key]
        assert (step, n) == (1, len(given[key])) and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(centre, want))


def test_refit_saves_a_new_version_beside_the_old_ones(spark, scratch):
    base = data_dir("sf0.001")
    saved = table(spark, base, "saved_centres")
    saved.write.parquet(f"{scratch}/models")
    steps = models.saved_model_refit(spark, base, f"{scratch}/models").collect()
    after = spark.read.parquet(f"{scratch}/models")
    last = [r for r in steps if r.step == max(s.step for s in steps)]
    assert after.count() == saved.count() + len(last) == after.select("centre_id").distinct().count()
    newest = latest_model(after, FEATURES)
    assert sorted(newest.centres.values()) == sorted(tuple(r[f] for f in FEATURES) for r in last)


def test_membership_compares_the_two_nearest_centres(spark):
    rows = models.cluster_membership_check(spark, data_dir("sf0.01")).collect()
    points = {r.doc_id: r for r in models.flatten_points(models.read_point_docs(spark, data_dir("sf0.01"), "fine_point_docs")).collect()}
    centres = {r.cluster: tuple(r.centre) for r in rows}
    assert len(rows) == len(points) and len(centres) > 1
    for row in rows:
        far = sorted(math.dist([points[row.doc_id][f] for f in FEATURES], c) for c in centres.values())
        assert math.isclose(row.own_distance, far[0], rel_tol=1e-9, abs_tol=1e-6) and row.other_distance <= far[1] * (1 + 1e-9)
        assert tuple(row.centre) == centres[row.cluster] != tuple(row.other_centre)


def metres(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6378100 * math.asin(math.sqrt(min(1, h)))


def valid_pixels(row, width, nodata):
    return [(i // width, i % width, v) for i, v in enumerate(row.pixel_values or []) if v is not None and not math.isnan(v) and v != nodata]


def test_other_grids_are_summed_by_pixel_centre(spark, base):
    rasters = {r.raster_id: r for r in table(spark, base, "rasters").collect()}
    target, other = rasters[101], rasters[104]
    tiles = {(t.tile_row, t.tile_col): t for t in table(spark, base, "raster_tiles").where("raster_id = 104").collect() if t.pixel_values}
    want = defaultdict(lambda: [0, 0.0])
    for (tr, tc), tile in tiles.items():
        for r, c, v in valid_pixels(tile, tile.width, other.nodata):
            x = (other.origin_lon + (tc * other.tile_width + c + .5) * other.pixel_width - target.origin_lon + 1e-9) / target.pixel_width
            y = (target.origin_lat - other.origin_lat - (tr * other.tile_height + r + .5) * other.pixel_height + 1e-9) / -target.pixel_height
            if 0 <= x < target.width and 0 <= y < target.height:
                cell = want[int(y // 128), int(x // 128)]
                cell[0], cell[1] = cell[0] + 1, cell[1] + v
    got = {(r.block_row, r.block_col): (r.valid_pixels, r.total) for r in areas.regridded_block_sums(spark, base).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], t, rel_tol=1e-9, abs_tol=1e-6) for k, (n, t) in want.items())


def test_blocks_join_over_corners_and_chains(spark):
    blocks = [(0, 0), (1, 1), (2, 0), (3, 0), (9, 9), (9, 11), (5, 5), (5, 6)] + [(20 + i, i) for i in range(40)]
    got = defaultdict(set)
    for r in areas.join_blocks(spark.createDataFrame([(*b, 1) for b in blocks], "block_row int, block_col int, n int")).collect():
        got[tuple(r.area)].add((r.block_row, r.block_col))
    assert dict(got) == {(0, 0): {(0, 0), (1, 1), (2, 0), (3, 0)}, (9, 9): {(9, 9)}, (9, 11): {(9, 11)}, (5, 5): {(5, 5), (5, 6)}, (20, 0): set(blocks[8:])}


def test_areas_hold_all_hotspot_blocks(spark, base):
    points = [(r.block_row, r.block_col, r.pop or 0.0, r.old_females or 0.0) for r in block_points(spark, base).collect()]
    logs = [(math.log10(p + 1), math.log10(f + 1)) for _, _, p, f in points]
    high = [0.75 * max(x) for x in zip(*logs)]
    hot = [p for p, x in zip(points, logs) if x[0] > high[0] and x[1] > high[1]]
    got = areas.hotspot_areas(spark, base).collect()
    assert sum(r.blocks for r in got) == len(hot) and math.isclose(sum(r["pop"] for r in got), sum(p[2] for p in hot))
    assert math.isclose(sum(r.old_females for r in got), sum(p[3] for p in hot))
    for r in got:
        assert r.west < r.east <= 180 and r.south < r.north <= 84 and math.isclose((r.west + 180) % 0.5, 0)


def test_a_release_replaces_points_and_loads_twice_alike(spark, base, scratch):
    g = {r.raster_id: r for r in table(spark, base, "rasters").collect()}[101]
    windows = {(w.layer, w.row_off, w.col_off): w for w in table(spark, base, "release_windows").collect() if w.pixel_values}
    sums = defaultdict(dict)
    for (layer, row, col), w in windows.items():
        for r, c, v in valid_pixels(w, w.width, g.nodata):
            block = (row + r) // 128, (col + c) // 128
            sums[block][layer] = sums[block].get(layer, 0.0) + v
    kept = {b: s for b, s in sums.items() if max(s.values()) > 0}
    rows = releases.raster_release_load(spark, base, target=scratch).collect()
    loaded = {((r.lat - 84) // -0.5, (r.lon + 180) // 0.5): (r["pop"], r.old_females) for r in rows if r.status != "unchanged"}
    assert loaded == {(float(r), float(c)): (s.get("pop"), s.get("old_females")) for (r, c), s in kept.items()}
    store = {d.doc_id for d in table(spark, base, "point_docs").collect()}
    assert {r.doc_id for r in rows if r.status != "inserted"} == store and len(rows) == len({r.doc_id for r in rows})
    messages = [json.loads(bytes(m.value)) for m in spark.read.parquet(f"{scratch}/grid.points.b128").collect()]
    assert len(messages) == len(kept) and all(isinstance(v, (str, type(None))) for m in messages for v in m["properties"].values())
    written = spark.read.parquet(f"{scratch}/collection")
    changed = [r.doc_id for r in rows if r.status != "unchanged"]
    again = releases.load_points(written, written.where(F.col("doc_id").isin(changed))).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in again}.get("updated") == len(changed) and "inserted" not in {r.status for r in again}


def test_the_map_refresh_appends_and_exports(spark, scratch):
    base = data_dir("sf0.01")
    before = {r.doc_id: tuple(r) for r in results_live_export(spark, base).collect()}
    first = refresh.hotspot_map_refresh(spark, base, scratch).collect()
    new = [r for r in first if r.centre]
    assert {r.doc_id: tuple(r)[:5] for r in first if not r.centre} == before and new
    centres = {tuple(r.centre) for r in new}
    assert len(centres) <= 7 and {max(r["pop"] for r in new), min(r["pop"] for r in new)} <= {0.0, 0.5, 1.0}
    events = spark.read.parquet(f"{scratch}/changes").collect()
    assert sorted(e.doc_id for e in events) == sorted(r.doc_id for r in new) and {e.op for e in events} == {"insert"}
    second = refresh.hotspot_map_refresh(spark, base, scratch).collect()
    assert len(second) == len(first) + len(new) and {r.doc_id for r in first} < {r.doc_id for r in second}
    with open(glob.glob(f"{scratch}/results.geojson")[0]) as file:
        exported = json.load(file)["features"]
    assert len(exported) == len(second) and all(set(f) == {"type", "properties", "geometry"} for f in exported)
    assert all(set(f["properties"]) == {"pop", "old_females"} for f in exported)


def test_present_documents_of_any_shape_have_a_row(spark):
    shapes = {  # made up, one for each way a document can differ
        '{"geometry":{"coordinates":[1.5,2]},"properties":{"pop":0.5,"old_females":"0.25"}}': (1.5, 2.0, 0.5, 0.25),
        '{"geometry":{"coordinates":["1","2"]},"properties":{"pop":"nan"}}': (None, None, None, None),
        '{"geometry":"here","properties":{"pop":1}}': (None, None, 1.0, None),
        '{"geometry":{"type":"Polygon","coordinates":[[[1,2],[3,4]]]},"properties":[1,2]}': (None, None, None, None),
        '{"geometry":{"coordinates":[7]}}': (7.0, None, None, None), "{}": (None,) * 4, "{broken": (None,) * 4}
    docs = spark.createDataFrame(list(enumerate(shapes)), "doc_id int, full_document string")
    got = {r.doc_id: tuple(r)[1:] for r in ch.parse_results(docs).collect()}
    assert [got[i][:4] for i in range(len(shapes))] == list(shapes.values())
    assert [got[i][4] for i in range(len(shapes))] == [True] * (len(shapes) - 1) + [False]
