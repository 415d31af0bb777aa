"""Archive of the text topic: every record as a dated document.

A Structured Streaming query from the earliest offset: exact re-deliveries
(same partition and offset) are dropped with streaming deduplication, every
other record (repeated texts included) is appended to a Parquet archive by
the file sink, whose log and the query checkpoint make a restart neither
skip nor repeat records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.functions.numbers import utc_day
from hotgrid.session import run_folder
from hotgrid.sources import topics as tp


def archive_rows(records: DataFrame) -> DataFrame:
    """Archive documents of text records: key, date_received ('yyyy-MM-dd', UTC) and data."""
    return records.select(
        "kafka_partition", "kafka_offset",
        F.date_format(utc_day(F.col("kafka_ts")), "yyyy-MM-dd").alias("date_received"),
        tp.decoded_text(F.col("value")).alias("data"))


def archive_messages(stream: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the archive query: deduplicate by record key and append to ``target``."""
    rows = archive_rows(stream).dropDuplicates(["kafka_partition", "kafka_offset"])
    writer = (rows.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def text_message_archive(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Run the text archive over all landed records and return the archive.

    Passing the ``folder`` of an earlier run resumes it from its checkpoint.
    """
    folder = folder or run_folder(spark, "text_message_archive")
    stream = tp.stream_records(spark, base_dir, tp.TEXT_TOPIC)
    query = archive_messages(stream, f"{folder}/archive", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/archive")
