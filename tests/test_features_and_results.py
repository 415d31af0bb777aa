"""Pixel-feature, GeoJSON-file and change-feed jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hotgrid.plans import results
from hotgrid.streaming import change_feed
from tests import model
from tests.compare import same_rows
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def _features(folder):
    return {r["doc_id"]: model.feature_parts(r["body"]) for r in model.table(folder, "pixel_features")}


@pytest.mark.parametrize("sf", SCALES)
def test_result_change_feed(spark, sf, scratch):
    folder = data_dir(sf)
    evts = model.events(folder)
    by_doc = {}
    for e in sorted(evts, key=lambda e: (e["cluster_time"], e["event_id"])):
        by_doc.setdefault(e["doc_id"], []).append(e)
    want = [(e["event_id"], d, e["op"], e["cluster_time"], i + 1, e["full_document"] is not None)
            for d, es in by_doc.items() for i, e in enumerate(es)]
    got = change_feed.result_change_feed(spark, folder, folder=f"{scratch}/feed").collect()
    ok, why = same_rows(got, want)
    assert ok, why
    again = change_feed.result_change_feed(spark, folder, folder=f"{scratch}/feed").collect()
    assert len(again) == len(got)


@pytest.mark.parametrize("sf", SCALES)
def test_result_doc_history(spark, sf):
    folder = data_dir(sf)
    evts = model.events(folder)
    present = model.apply_events(evts)
    by_doc = {}
    for e in sorted(evts, key=lambda e: (e["cluster_time"], e["event_id"])):
        by_doc.setdefault(e["doc_id"], []).append(e)
    want = [(d, len(es), es[0]["cluster_time"], max(e["cluster_time"] for e in es), es[-1]["op"], d in present)
            for d, es in by_doc.items()]
    got = results.result_doc_history(spark, folder).collect()
    ok, why = same_rows(got, want)
    assert ok, why


@pytest.mark.parametrize("sf", SCALES)
def test_results_as_of(spark, sf):
    folder = data_dir(sf)
    moment = dt.datetime(2020, 5, 4, tzinfo=dt.timezone.utc)
    seen = {}
    for e in model.table(folder, "result_changes"):
        seen.setdefault(e["event_id"], e)
    evts = [e for e in seen.values() if e["cluster_time"] <= moment and e["op"] in model.KNOWN]
    docs = model.apply_events(evts)
    want = [(d, *p) for d, doc in docs.items() if (p := model.parse_result(doc)) is not None]
    got = results.results_as_of(spark, folder).collect()
    ok, why = same_rows(got, want)
    assert ok, why


@pytest.mark.parametrize("sf", SCALES)
def test_results_live_export(spark, sf, scratch):
    folder = data_dir(sf)
    docs = model.apply_events(model.events(folder))
    want = [(d, *p) for d, doc in docs.items() if (p := model.parse_result(doc)) is not None]
    run = f"{scratch}/live"
    got = change_feed.results_live_export(spark, folder, folder=run).collect()
    ok, why = same_rows(got, want)
    assert ok, why
    text = "".join(spark.read.text(f"{run}/results.geojson").toPandas()["value"])
    exported = json.loads(text)
    assert exported["type"] == "FeatureCollection"
    assert len(exported["features"]) == len(want)
    assert all("_id" not in f["properties"] for f in exported["features"])
