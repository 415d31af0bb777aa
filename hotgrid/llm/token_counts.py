"""Token counts of whole texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.batches import map_texts
from hotgrid.llm.encoding import tokenizer_path, unit_encoder
from hotgrid.session import read_table


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count each text's UTF-8 bytes and tokens, and tell whether it exceeds ``limit`` tokens.

    The counts are those of the tokenizers library for the byte-level BPE file
    ``vocabulary``, without added special tokens.  Arrow batches are balanced
    by bytes of text, long texts are cut where a token always starts, and only
    the lengths leave the Python workers.  Null and empty texts have 0 bytes
    and 0 tokens; repeated rows give repeated rows; other columns are ignored.
    """
    def make():
        encoder = unit_encoder(vocabulary)

        def count(ids, texts):
            return {"id": ids, "n_bytes": pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                    "n_tokens": pa.array([len(b) // 4 for b in encoder.encode(texts)], pa.int64())}

        return count

    counted = map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level BPE vocabulary."""
    return token_counts(read_table(spark, tables, "documents"), tokenizer_path())
