"""Label arriving point messages with the clusters of a saved model.

The model's centres are constants of the streaming plan, so no message waits
for a fit.  Copies of a record are dropped by key in the query's state, and the
file sink's log makes a restart neither skip nor repeat messages.  A restarted
query reads the newest saved model; labels written before keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.functions.numbers import number_or_zero
from hotgrid.operators.centres import CentreModel, latest_model
from hotgrid.session import read_table, run_folder
from hotgrid.sources import topics as tp

FEATURES = ("lon", "lat", "pop", "old_females")


def with_labels(points: DataFrame, model: CentreModel, rank_by: str = "pop", n: int = 7) -> DataFrame:
    """Add centre_id, distance and hotspot (whether the centre is among the ``n`` with the greatest ``rank_by``)."""
    near = points.withColumn("near", model.nearest())
    return near.withColumns({"centre_id": F.col("near.centre_id"), "distance": F.sqrt("near.square"),
                             "hotspot": F.col("near.centre_id").isin(model.top(rank_by, n))}).drop("near")


def label_messages(stream: DataFrame, model: CentreModel, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start the query that appends one labelled row per valid point message to ``target``."""
    valid = tp.decode_points(stream).where("status = 'ok'")
    points = valid.withColumns({m: number_or_zero(F.col(m)) for m in ("pop", "old_females")})
    rows = with_labels(points, model).select("kafka_partition", "kafka_offset", "centre_id", "distance", "hotspot")
    writer = (rows.dropDuplicates(["kafka_partition", "kafka_offset"]).writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def message_cluster_labels(spark: SparkSession, base_dir: str, folder: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Label all landed point messages with the last saved model and return the labels.

    Passing the ``folder`` of an earlier run resumes it from its checkpoint.
    """
    folder = folder or run_folder(spark, "message_cluster_labels")
    model = latest_model(read_table(spark, base_dir, "saved_centres"), FEATURES)
    stream = tp.stream_records(spark, base_dir, tp.POINT_TOPIC, files_per_batch=files_per_batch)
    label_messages(stream, model, f"{folder}/labels", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/labels")
