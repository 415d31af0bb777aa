"""Streams over the results change feed: a clean event table and a live export.

Both read the feed from its first event, drop replayed events (same
event_id) with streaming deduplication, and commit each micro-batch through
``BatchLog`` so that a restart from the checkpoint neither skips nor
repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from hotgrid.operators import export
from hotgrid.operators.sequence import position_within
from hotgrid.session import run_folder
from hotgrid.sources import changes as ch
from hotgrid.streaming.batches import BatchLog

EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("doc_id", StringType()),
    StructField("op", StringType()), StructField("cluster_time", TimestampType()),
    StructField("has_document", BooleanType()),
])
RAW_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("op", StringType()),
    StructField("doc_id", StringType()), StructField("cluster_time", TimestampType()),
    StructField("full_document", StringType()),
])
STATE_SCHEMA = StructType([
    StructField("doc_id", StringType()), StructField("op", StringType()),
    StructField("cluster_time", TimestampType()), StructField("event_id", StringType()),
    StructField("full_document", StringType()),
])


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (stream.dropDuplicates(["event_id"]).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_feed(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start the clean-feed query: known events kept, unknown operations quarantined."""
    log = BatchLog(stream.sparkSession, f"{folder}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        kept = ch.known(batch).select("event_id", "doc_id", "op", "cluster_time",
                                      F.col("full_document").isNotNull().alias("has_document"))
        odd = batch.filter(~F.col("op").isin(*ch.KNOWN_OPS) | F.col("op").isNull())
        log.write(batch_id, {"events": kept, "quarantine": odd.select(*RAW_SCHEMA.fieldNames())})

    return _start(stream, handle, f"{folder}/checkpoint", available_now)


def result_change_feed(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Clean event table of the results feed, each event numbered within its document.

    The stream stores the kept events; their position within each
    document's history (by cluster_time, then event_id) is computed over the
    stored table, so an event delivered late still gets its place.
    """
    folder = folder or run_folder(spark, "result_change_feed")
    clean_feed(ch.stream_changes(spark, base_dir), folder).awaitTermination()
    events = BatchLog(spark, f"{folder}/state").read("events", EVENT_SCHEMA)
    return position_within(events, "doc_id", ["cluster_time", "event_id"]).select(
        "event_id", "doc_id", "op", "cluster_time", "seq", "has_document")


def merge_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Latest state-deciding event per document, from the old state and new events."""
    deciding = ch.known(events).filter(ch.sets_state()).select(*STATE_SCHEMA.fieldNames())
    both = state.unionByName(deciding)
    last = both.groupBy("doc_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in STATE_SCHEMA.fieldNames() if c != "doc_id"]),
                 ch.event_order()).alias("s"))
    return last.select("doc_id", "s.*")


def present_documents(state: DataFrame) -> DataFrame:
    """Documents that exist in a state table, parsed to doc_id, lon, lat, pop, old_females."""
    present = state.filter((F.col("op") != "delete") & F.col("full_document").isNotNull())
    return ch.parse_results(present.select("doc_id", "full_document")).drop("is_json")


def export_state(spark: SparkSession, state: DataFrame, path: str) -> int:
    """Rewrite the FeatureCollection file of the present documents, replacing it whole.

    Features carry the measures and the Point geometry; the stored ``_id``
    is not a property.
    """
    docs = present_documents(state)
    feats = docs.withColumn("feature", export.point_feature(F.col("lon"), F.col("lat"),
                                                            ["pop", "old_females"]))
    return export.write_feature_collection(spark, feats, "feature", ["doc_id"], path)


def live_export(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start the live export: keep the state table and the export file in step."""
    spark = stream.sparkSession
    log = BatchLog(spark, f"{folder}/state")
    export_path = f"{folder}/results.geojson"
    export_state(spark, _state_at(log, log.last_batch()), export_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        before = _state_at(log, log.last_batch())
        state = merge_state(before, batch).checkpoint()
        log.write(batch_id, {"state": state})
        export_state(spark, state, export_path)

    return _start(stream, handle, f"{folder}/checkpoint", available_now)


def _state_at(log: BatchLog, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        return log.spark.createDataFrame([], STATE_SCHEMA)
    paths = [p for p in log.paths("state") if p.split("/batch=")[1].startswith(f"{batch_id}/")]
    return log.spark.read.schema(STATE_SCHEMA).parquet(*paths)


def results_live_export(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Run the live export over the whole feed; return the exported documents.

    The FeatureCollection file lives at ``<folder>/results.geojson``; it is
    written once at the start and rewritten after every batch of changes.
    """
    folder = folder or run_folder(spark, "results_live_export")
    live_export(ch.stream_changes(spark, base_dir), folder).awaitTermination()
    log = BatchLog(spark, f"{folder}/state")
    return present_documents(_state_at(log, log.last_batch()))
