"""Exact duplicates of whole texts, with frequent texts handled apart."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import read_table, workspace

# Digests counted by each task, and digests treated as frequent overall.
COUNTERS = 512


def _frequent(digests: DataFrame, counters: int) -> DataFrame:
    """Digests that may be frequent: at most ``counters`` rows.

    Each task keeps Misra-Gries counters over its rows, so a digest with more
    than 1/counters of all rows survives in at least one task.
    """
    def summary(batches):
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            if len(counts) > counters:
                least = sorted(counts.values(), reverse=True)[counters]
                counts = Counter({d: n - least for d, n in counts.items() if n > least})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])

    kept = digests.select("digest").mapInArrow(summary, "digest binary, n long")
    return (kept.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """Group identical texts and keep the row with the largest id of each group.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex).
    Frequent digests are found by Misra-Gries counting, verified exactly, and
    their winners broadcast (at most ``counters`` rows), so rows of a very
    common text are decided where they lie; all other digests are grouped by
    an ordinary shuffle.  Null counts as the empty text.  Of repeated rows
    with the same id and text one stays; null ids stay only if no other does.
    """
    workspace(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("id"),
                          F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    best = [F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size")]
    frequent = F.broadcast(_frequent(digests, counters))
    winners = F.broadcast(digests.join(frequent, "digest").groupBy("digest").agg(*best).withColumn("hot", F.lit(True)))
    split = digests.join(winners, "digest", "left")
    rest = split.where("hot is null").select("id", "digest", "row")
    decided = split.where("hot").drop("hot").unionByName(rest.join(rest.groupBy("digest").agg(*best), "digest"))
    return decided.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"),
                          F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the row with the largest id of each group of identical texts; all columns stay.

    Texts are shuffled only if more rows go than may be broadcast, or if a row
    that stays is repeated with the same id and text.
    """
    decided = exact_duplicates(docs, id_col, text_col).select(id_col, "kept", "text_sha256").groupBy(id_col, "text_sha256").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")).checkpoint()
    gone = bounded_broadcast(decided.where("not kept").select(id_col, "text_sha256"))
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256)
    left = docs.join(gone, docs[id_col].eqNullSafe(gone[id_col]) & (digest == gone["text_sha256"]), "left_anti")
    repeated = decided.where("kept and rows > 1").limit(1).count()
    return left.dropDuplicates([id_col, text_col]) if repeated else left


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables, "documents"))
