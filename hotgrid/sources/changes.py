"""The change feed of the results collection.

Each event carries a resume token (``event_id``), an operation, the
document id, the cluster time and, for most operations, the full document
after the change as JSON.  Events may be replayed as exact copies (same
event_id) and may arrive out of cluster-time order; per document they
apply in order of (cluster_time, event_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hotgrid.functions.jsontext import is_object, parse_object
from hotgrid.functions.numbers import JSON_NUMBER, lenient_number
from hotgrid.session import read_table, stream_table

KNOWN_OPS = ("insert", "update", "replace", "delete")

RESULT_SCHEMA = StructType([
    StructField("_id", StringType()), StructField("type", StringType()),
    StructField("properties", StructType([StructField("pop", StringType()),
                                          StructField("old_females", StringType())])),
    StructField("geometry", StructType([StructField("type", StringType()), StructField("coordinates", StringType())])),
])


def read_changes(spark: SparkSession, base_dir: str, name: str = "result_changes") -> DataFrame:
    """The landed change feed."""
    return read_table(spark, base_dir, name)


def stream_changes(spark: SparkSession, base_dir: str, name: str = "result_changes") -> DataFrame:
    """The landed change feed as a stream from its first event."""
    return stream_table(spark, base_dir, name)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; replays are exact copies."""
    return events.dropDuplicates(["event_id"])


def known(events: DataFrame) -> DataFrame:
    """Events whose operation changes documents."""
    return events.filter(F.col("op").isin(*KNOWN_OPS))


def sets_state() -> Column:
    """True for events that decide a document's state.

    insert and replace set it, delete removes it, and update sets it only
    when it carries the full document.
    """
    op = F.col("op")
    return op.isin("insert", "replace", "delete") | ((op == "update") & F.col("full_document").isNotNull())


def event_order() -> Column:
    return F.struct(F.col("cluster_time"), F.col("event_id"))


def current_documents(events: DataFrame) -> DataFrame:
    """The present documents after all given events: doc_id and full_document.

    The last state-deciding event per document wins (a combinable
    ``max_by``); a document is present when that event left a document.
    """
    last = known(events).filter(sets_state()).groupBy("doc_id").agg(
        F.max_by(F.struct(F.col("op"), F.col("full_document")), event_order()).alias("last"))
    present = (F.col("last.op") != "delete") & F.col("last.full_document").isNotNull()
    return last.filter(present).select("doc_id", F.col("last.full_document").alias("full_document"))


def parse_results(docs: DataFrame) -> DataFrame:
    """doc_id, lon, lat, pop, old_females and ``is_json`` of result documents.

    Every document has a row.  What isn't a number where one belongs, such as
    coordinates of a polygon or a measure "nan", is NULL; text that isn't one
    JSON object has no values at all.
    """
    parsed = docs.withColumn("__j", parse_object(F.col("full_document"), RESULT_SCHEMA))
    coordinates, measures = F.col("__j.geometry.coordinates"), F.col("__j.properties")

    def number(pattern):
        return F.regexp_extract(coordinates, pattern, 1).try_cast("double")

    return parsed.select(
        "doc_id", number(rf"^\s*\[\s*({JSON_NUMBER})\s*[,\]]").alias("lon"),
        number(rf"^\s*\[[^\[\],]*,\s*({JSON_NUMBER})\s*[,\]]").alias("lat"),
        *[lenient_number(measures[m]).alias(m) for m in ("pop", "old_females")], is_object(F.col("__j")).alias("is_json"))
