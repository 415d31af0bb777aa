"""Token ids of a corpus as compressed shards that answer lookups.

A shard is one row of a Parquet table: the bit-planes of a wavelet matrix over
the ids of consecutive documents, with the documents' ids and lengths.  Any
store that Spark reads can hold it, and a lost task writes its shards again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hotgrid.llm.batches import text_slices
from hotgrid.llm.encoding import tokenizer_path, unit_encoder
from hotgrid.llm.wavelet import WaveletMatrix, bit_planes
from hotgrid.session import read_table, run_folder

# Ids after which a shard ends; a document is never split between shards.
SHARD_TOKENS = 1 << 20


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write their ids in ascending id order as wavelet-matrix shards.

    ``end_id`` closes each document, so an empty or null text has that one id.
    Documents are range-partitioned by id; null ids come first, and repeated
    ids follow each other in any order.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("planes", T.ArrayType(T.BinaryType())),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.IntegerType()))])

    def build(batches):
        encoder = unit_encoder(vocabulary)
        depth = max(encoder.library.get_vocab_size() - 1, end_id).bit_length()
        close = np.array([end_id], dtype="<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        ids, data, size = [], [], 0

        def packed():
            tokens = np.frombuffer(b"".join(data), dtype="<u4").astype(np.uint16 if depth <= 16 else np.uint32)
            row = {"part": part, "shard": shard, "n_tokens": len(tokens), "planes": bit_planes(tokens, depth), "ids": ids,
                   "lengths": [len(b) // 4 for b in data]}
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in text_slices(batches, "text"):
            for key, found in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids.append(key)
                data.append(found + close)
                size += len(found) // 4 + 1
                if size >= shard_tokens:
                    yield packed()
                    ids, data, size, shard = [], [], 0, shard + 1
        if ids:
            yield packed()

    arrow_schema = to_arrow_schema(schema)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(build, schema).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read shards back: each document's place, length and checksum of its ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and ``ids_crc32`` is taken over little-endian 32-bit ids.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy("shard")
    bases = (sizes.withColumn("base", F.sum("n_tokens").over(inside) - F.col("n_tokens")).join(before, "part")
             .select("part", "shard", (F.col("base") + F.col("parts_before")).alias("base")))
    id_type = shards.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()),
                           T.StructField(id_col, id_type), T.StructField("offset", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                size, planes, lengths = (row.column(c)[0].as_py() for c in ("n_tokens", "planes", "lengths"))
                tokens = WaveletMatrix(size, planes).decode().astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(tokens[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row.column("part")[0].as_py(), np.int32)),
                     pa.array(np.full(n, row.column("shard")[0].as_py(), np.int32)),
                     row.column("ids").flatten(), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(sums, pa.int64())], schema.names)

    return (shards.mapInArrow(unpack, schema).join(bases, ["part", "shard"])
            .select(id_col, (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids to a new store and read every document back from it."""
    path = run_folder(spark, "token-store")
    write_token_store(read_table(spark, tables, "documents"), path, tokenizer_path())
    return read_token_store(spark, path)
