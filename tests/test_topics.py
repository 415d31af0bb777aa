"""Topic jobs against the plain-Python model: decoding, counts, matching, upserts."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from hotgrid.streaming import archive, upsert_stream
from tests import model
from tests.compare import same_rows
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def _merged(folder):
    docs, ops = model.merge(folder)
    return docs, ops


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_upsert_stream_equals_batch_merge_and_restarts(spark, sf, scratch):
    folder = data_dir(sf)
    docs, _ = _merged(folder)
    run = f"{scratch}/upsert"
    first = upsert_stream.point_upsert_stream(spark, folder, folder=run).collect()
    ok, why = same_rows(first, docs)
    assert ok, why
    again = upsert_stream.point_upsert_stream(spark, folder, folder=run).collect()
    ok, why = same_rows(again, docs)
    assert ok, why


@pytest.mark.parametrize("sf", SCALES)
def test_text_message_archive(spark, sf, scratch):
    folder = data_dir(sf)
    want = {}
    for r in model.table(folder, "topic_records"):
        if r["topic"] != "inbox.text":
            continue
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in want:
            continue
        day = r["kafka_ts"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        data = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        want[key] = (*key, day, data)
    run = f"{scratch}/archive"
    got = archive.text_message_archive(spark, folder, folder=run).collect()
    ok, why = same_rows(got, list(want.values()))
    assert ok, why
    # A restart over the same records appends nothing.
    again = archive.text_message_archive(spark, folder, folder=run).collect()
    assert len(again) == len(got)


def test_upsert_stream_over_several_batches_with_late_records(spark, scratch):
    folder = data_dir("sf0.01")
    docs, ops = _merged(folder)
    # Land the topic as four files cut by offset, so batches overlap in time
    # and late records reach batches after newer ones were applied.
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    landed = f"{scratch}/landed"
    (records.repartitionByRange(4, "kafka_offset").write.parquet(f"{landed}/topic_records.parquet"))
    spark.read.parquet(f"{folder}/point_docs.parquet").write.parquet(f"{landed}/point_docs.parquet")
    run = f"{scratch}/upsert-batches"
    got = upsert_stream.point_upsert_stream(spark, landed, folder=run, files_per_batch=1).collect()
    ok, why = same_rows(got, docs)
    assert ok, why
    # Late records replace the change rows of messages that they precede.
    changes = upsert_stream.applied_changes(spark, run).select("kafka_partition", "kafka_offset", "op").collect()
    ok, why = same_rows(changes, [(*key, op) for key, op in ops.items()])
    assert ok, why


def test_every_applied_message_has_a_change_row(spark, scratch):
    folder = data_dir("sf0.001")
    _, ops = _merged(folder)
    upsert_stream.point_upsert_stream(spark, folder, folder=f"{scratch}/upsert")
    changes = spark.read.parquet(f"{scratch}/upsert/state/changes").select("kafka_partition", "kafka_offset", "op").collect()
    ok, why = same_rows(changes, [(*key, op) for key, op in ops.items()])
    assert ok, why


def test_a_batch_writes_only_the_documents_it_changes(spark, scratch):
    folder = data_dir("sf0.001")
    docs, ops = _merged(folder)
    landed, run = f"{scratch}/in-order", f"{scratch}/upsert-changed"
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    middle = records.selectExpr("percentile_approx(kafka_ts, 0.5) AS t").first().t
    for part in (records.where(records.kafka_ts <= middle), records.where(records.kafka_ts > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{landed}/topic_records.parquet")
    spark.read.parquet(f"{folder}/point_docs.parquet").write.parquet(f"{landed}/point_docs.parquet")
    got = upsert_stream.point_upsert_stream(spark, landed, folder=run, files_per_batch=1).collect()
    ok, why = same_rows(got, docs)
    assert ok, why
    written = spark.read.parquet(f"{run}/state/written")
    changed = spark.read.parquet(f"{run}/state/changes").select("version", "doc_id").distinct()
    assert written.count() == changed.count()
    assert all(r["count"] < len(docs) for r in written.groupBy("version").count().collect())
    assert written.join(changed, ["version", "doc_id"], "left_anti").count() == 0
