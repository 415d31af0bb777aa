"""Keep the stored point collection current from the point topic.

A Structured Streaming query reads the topic from the earliest offset; each
micro-batch is handled in ``foreachBatch``.  Messages must apply in order of
(kafka_ts, partition, offset), but records can arrive later than newer ones.
So each batch:

1. decodes its records; undecodable ones go to a quarantine output;
2. drops messages already applied (copies carry the same kafka_ts, so only
   applied messages of the batch's time range are read);
3. applies the rest onto the current collection with ``upsert_parts``,
   continuing the ordered fold;
4. if messages are older than one already applied, recomputes the groups of
   neighbouring places that they touch from the initial documents and all
   messages there instead, so the result stays exact;
5. commits the documents written, the applied messages and one change
   row (insert or update) per applied message through ``BatchLog``.  Where a
   recomputation changes what an earlier message did, a new row with a higher
   ``version`` replaces the old one; ``applied_changes`` reads the latest.
   The whole collection is written only after such a recomputation and once
   every ``WHOLE_EVERY`` batches.

With the query checkpoint this makes a restart neither lose nor re-apply
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from hotgrid.operators.joins import bounded_broadcast
from hotgrid.operators.upsert import components, place_edges, upsert_parts, upsert_points
from hotgrid.plans.topics import store_documents
from hotgrid.session import run_folder
from hotgrid.sources import topics as tp
from hotgrid.streaming.batches import BatchLog

MESSAGE_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()), StructField("lon", DoubleType()),
    StructField("lat", DoubleType()), StructField("pop", StringType()),
    StructField("old_females", StringType()),
])
STORE_SCHEMA = StructType([
    StructField("doc_id", StringType()), StructField("lon", DoubleType()), StructField("lat", DoubleType()),
    StructField("pop", StringType()), StructField("old_females", StringType()),
])
MARK_SCHEMA = StructType([StructField("kafka_ts", TimestampType()), StructField("kafka_partition", IntegerType()),
                          StructField("kafka_offset", LongType()), StructField("whole", LongType())])
WRITTEN_SCHEMA = StructType([*STORE_SCHEMA.fields, StructField("version", LongType())])
# Batches that write only changed documents before one writes the whole collection again.
WHOLE_EVERY = 50
CHANGE_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()), StructField("op", StringType()), StructField("doc_id", StringType()),
    StructField("version", LongType()),
])
KEY = ["kafka_partition", "kafka_offset"]
ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def _read_batches(log: BatchLog, name: str, schema: StructType, first: int, last: int) -> DataFrame:
    """Rows of an output that the batches ``first`` to ``last`` wrote."""
    paths = [p for p in log.paths(name) if first <= int(p.split("/batch=")[-1].split("/")[0]) <= last]
    return log.spark.read.schema(schema).parquet(*paths) if paths else log.spark.createDataFrame([], schema)


def _last_mark(log: BatchLog) -> Row | None:
    """The newest message applied so far, and ``whole``: the last batch that wrote the whole collection, if any."""
    last = log.last_batch()
    return None if last is None else _read_batches(log, "mark", MARK_SCHEMA, last, last).first()


def _collection(log: BatchLog, initial: DataFrame, mark: Row | None) -> DataFrame:
    """The last whole collection, with the documents written since in their latest form."""
    if mark is None:
        return initial
    whole = -1 if mark.whole is None else mark.whole
    base = initial if mark.whole is None else _read_batches(log, "store", STORE_SCHEMA, whole, whole)
    latest = (_read_batches(log, "written", WRITTEN_SCHEMA, whole + 1, log.last_batch()).groupBy("doc_id")
              .agg(F.max_by(F.struct("lon", "lat", "pop", "old_females"), "version").alias("d")).select("doc_id", "d.*"))
    kept = base.join(bounded_broadcast(latest.select("doc_id")), "doc_id", "left_anti")
    return kept.select(*STORE_SCHEMA.fieldNames()).unionByName(latest)


def _latest_changes(log: BatchLog) -> DataFrame:
    rows = log.read("changes", CHANGE_SCHEMA)
    return rows.groupBy(*KEY).agg(F.max_by(F.struct("kafka_ts", "op", "doc_id"), "version").alias("c")).select(*KEY, "c.*")


def _touched_places(initial: DataFrame, messages: DataFrame, late: DataFrame, tolerance_m: float) -> DataFrame:
    """All places (lon, lat) in the groups of neighbouring places that ``late`` messages lie in."""
    located = initial.where("lon is not null and lat is not null").select("lon", "lat")
    places = messages.select("lon", "lat").unionByName(located).distinct().checkpoint()
    labels = components(places, place_edges(places, tolerance_m).checkpoint()).checkpoint()
    touched = labels.join(late.select("lon", "lat").distinct(), ["lon", "lat"], "left_semi").select("label").distinct()
    return labels.join(touched, "label", "left_semi").select("lon", "lat").checkpoint()


def upsert_batch(initial: DataFrame, log: BatchLog, tolerance_m: float):
    """The ``foreachBatch`` function of the upsert stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        spark = batch.sparkSession
        decoded = tp.distinct_records(tp.decode_points(batch)).checkpoint()
        quarantine = decoded.filter(F.col("status") != "ok").select(
            *tp.RECORD_KEY, "kafka_ts", "value", F.col("status").alias("reason"))
        fresh = decoded.filter(F.col("status") == "ok").select(*MESSAGE_SCHEMA.fieldNames())

        last = _last_mark(log)
        store = _collection(log, initial, last)

        # Copies carry the kafka_ts of the original, so only applied
        # messages within this batch's time range can be copies.
        span = fresh.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
        if span[0] is not None:
            applied = log.read("messages", MESSAGE_SCHEMA).filter(F.col("kafka_ts").between(span[0], span[1]))
            fresh = fresh.join(applied.select(*KEY), KEY, "left_anti").checkpoint()

        newest = fresh.agg(F.max(F.struct(*ORDER))).first()[0]
        top = tuple(last)[:3] if last is not None and last.kafka_ts is not None else None
        late = None
        if top is not None:
            late = fresh.filter(F.struct(*ORDER) < F.struct(*[
                F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(top, MARK_SCHEMA)]))
        whole = None if last is None else last.whole
        if late is None or late.isEmpty():
            kept, written, changes = upsert_parts(store, fresh, tolerance_m)
            if batch_id - (-1 if whole is None else whole) > WHOLE_EVERY:
                whole = batch_id
                documents = {"store": kept.unionByName(written)}
            else:
                documents = {"written": written.withColumn("version", F.lit(batch_id).cast("long"))}
        else:
            messages = log.read("messages", MESSAGE_SCHEMA).unionByName(fresh)
            touched = _touched_places(initial, messages, late, tolerance_m)
            place = ["lon", "lat"]
            redone, redone_changes = upsert_points(
                initial.join(touched, place, "left_semi"), messages.join(touched, place, "left_semi"), tolerance_m)
            others, other_changes = upsert_points(
                store.join(touched, place, "left_anti"), fresh.join(touched, place, "left_anti"), tolerance_m)
            # Documents that earlier batches inserted can be gone now, so the whole collection is written.
            whole = batch_id
            documents = {"store": others.unionByName(redone)}
            replaced = redone_changes.join(_latest_changes(log), [*KEY, "op", "doc_id"], "left_anti")
            changes = other_changes.unionByName(replaced.select(*other_changes.columns))
        tops = [tuple(t) for t in (top, newest) if t is not None]
        log.write(batch_id, {
            "messages": fresh.sortWithinPartitions("kafka_ts"),
            "mark": spark.createDataFrame([(*(max(tops) if tops else (None, None, None)), whole)], MARK_SCHEMA),
            "quarantine": quarantine,
            "changes": changes.withColumn("version", F.lit(batch_id).cast("long")).select(*CHANGE_SCHEMA.fieldNames()),
            **documents,
        })

    return handle


def upsert_stream(stream: DataFrame, initial: DataFrame, folder: str, tolerance_m: float = 0.01,
                  available_now: bool = True) -> StreamingQuery:
    """Start the upsert query over a stream of point-topic records."""
    log = BatchLog(stream.sparkSession, f"{folder}/state")
    writer = (stream.writeStream.foreachBatch(upsert_batch(initial, log, tolerance_m))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_store(spark: SparkSession, folder: str, initial: DataFrame) -> DataFrame:
    """The collection after every message received so far."""
    log = BatchLog(spark, f"{folder}/state")
    return _collection(log, initial, _last_mark(log))


def applied_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applied message: its key, kafka_ts, op ('insert' or 'update') and the doc_id it wrote."""
    return _latest_changes(BatchLog(spark, f"{folder}/state"))


def point_upsert_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                        tolerance_m: float = 0.01, files_per_batch: int | None = None) -> DataFrame:
    """Run the upsert stream over all landed point records and return the collection.

    Passing the ``folder`` of an earlier run resumes it from its checkpoint.
    """
    folder = folder or run_folder(spark, "point_upsert_stream")
    initial = store_documents(spark, base_dir)
    stream = tp.stream_records(spark, base_dir, tp.POINT_TOPIC, files_per_batch=files_per_batch)
    upsert_stream(stream, initial, folder, tolerance_m).awaitTermination()
    return current_store(spark, folder, initial)
