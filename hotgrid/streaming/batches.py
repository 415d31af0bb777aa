"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows.  A batch's outputs are written under a
fresh attempt folder and become visible only when a commit row for the
batch is appended afterwards; a batch that already has a commit is
skipped.  Readers see exactly the first committed attempt of each batch,
so a replay neither loses nor repeats rows, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchLog:
    """Committed micro-batch outputs under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.folder}/_commits"

    def _commits(self) -> DataFrame | None:
        if not _exists(self.spark, self.commits_path):
            return None
        c = self.spark.read.parquet(self.commits_path)
        return c.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def committed(self, batch_id: int) -> bool:
        c = self._commits()
        return c is not None and c.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> bool:
        """Write the named outputs of one batch and commit them; False if done before."""
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(self._path(name, batch_id, attempt))
        row = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                         F.lit(attempt).alias("attempt"))
        row.coalesce(1).write.mode("append").parquet(self.commits_path)
        return True

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.folder}/{name}/batch={batch_id}/attempt={attempt}"

    def paths(self, name: str, up_to: int | None = None) -> list[str]:
        """Committed folders of output ``name`` (only batch ids are collected)."""
        c = self._commits()
        if c is None:
            return []
        if up_to is not None:
            c = c.filter(F.col("batch_id") <= up_to)
        return [self._path(name, r.batch_id, r.attempt) for r in c.orderBy("batch_id").collect()]

    def read(self, name: str, schema, up_to: int | None = None) -> DataFrame:
        """All committed rows of output ``name`` (empty with ``schema`` if none)."""
        paths = self.paths(name, up_to)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def last_batch(self) -> int | None:
        c = self._commits()
        if c is None:
            return None
        return c.agg(F.max("batch_id")).collect()[0][0]
