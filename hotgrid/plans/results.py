"""Jobs on the results change feed: clean events, history, point-in-time views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.sequence import position_within
from hotgrid.sources import changes as ch


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct known events with their position within the document's history."""
    kept = ch.known(ch.distinct_events(events))
    slim = kept.select("event_id", "doc_id", "op", "cluster_time",
                       F.col("full_document").isNotNull().alias("has_document"))
    return position_within(slim, "doc_id", ["cluster_time", "event_id"]).select(
        "event_id", "doc_id", "op", "cluster_time", "seq", "has_document")


def doc_history(events: DataFrame) -> DataFrame:
    """Per document: number of changes, first and last time, last op, whether it exists.

    One aggregation: the last event of any kind gives ``last_op``; the last
    state-deciding event (an ordering of NULL leaves the others out of
    ``max_by``) tells whether the document exists.
    """
    kept = ch.known(ch.distinct_events(events))
    deciding = F.when(ch.sets_state(), ch.event_order())
    hist = kept.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("cluster_time").alias("first_time"),
        F.max("cluster_time").alias("last_time"),
        F.max_by("op", ch.event_order()).alias("last_op"),
        F.max_by(F.struct(F.col("op"), F.col("full_document")), deciding).alias("state"))
    present = F.coalesce((F.col("state.op") != "delete") & F.col("state.full_document").isNotNull(),
                         F.lit(False))
    return hist.select("doc_id", "events", "first_time", "last_time", "last_op", present.alias("present"))


def result_doc_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change history summary of each results document."""
    return doc_history(ch.read_changes(spark, base_dir))


# Moment of the point-in-time example, in UTC.
AS_OF = dt.datetime(2020, 5, 4, 0, 0, 0)


def as_of(events: DataFrame, moment: dt.datetime) -> DataFrame:
    """The results collection as it stood at ``moment`` (inclusive), without documents that aren't JSON objects."""
    instant = moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment
    micros = int(instant.timestamp() * 1_000_000)
    before = ch.distinct_events(events).filter(F.col("cluster_time") <= F.timestamp_micros(F.lit(micros)))
    return ch.parse_results(ch.current_documents(before)).where("is_json").drop("is_json")


def results_as_of(spark: SparkSession, base_dir: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """The results collection reconstructed at a given moment (naive means UTC) from its change feed."""
    return as_of(ch.read_changes(spark, base_dir), moment)
