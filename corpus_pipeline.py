"""Prepare a document table for training: filter, deduplicate, clean and pack.

Each stage works on all rows that the one before it kept.  ``run`` writes every
stage's result as Parquet below the session's checkpoint folder and reads it
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.encoding import tokenizer_path
from hotgrid.llm.exact_dedup import drop_exact_duplicates
from hotgrid.llm.jaccard_join import drop_similar_texts
from hotgrid.llm.packing import pack_texts
from hotgrid.llm.secrets import ranks_path, redact_secrets
from hotgrid.llm.toxicity import drop_toxic, held_out, train_toxicity
from hotgrid.session import read_table, run_folder


def toxicity(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model learned from the labels scores as toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, tables, "labels").where(~held_out())))


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group connected by a similarity of 0.75 or more."""
    return drop_similar_texts(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return redact_secrets(docs, ranks_path()).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all documents' token ids in sequences of at most 1024."""
    return pack_texts(docs, tokenizer_path())


STAGES = [("toxicity", toxicity), ("exact copies", exact_copies), ("near copies", near_copies),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
