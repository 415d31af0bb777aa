"""Run Python over text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Bytes of text that a Python worker handles at a time.
BATCH_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``text``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, id_col: str, text_col: str, columns: str,
              make: Callable[[], Callable[[pa.Array, list[str | None]], dict]]) -> DataFrame:
    """Map (id, text) rows to rows of the id and ``columns`` (a DDL string).

    ``make`` runs once per task and returns the function for one batch of ids
    and texts, which returns the output columns by name, the id as "id".
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + T.StructType.fromDDL(columns).fields)

    def run(batches):
        each = make()
        for batch in text_slices(batches, "text"):
            out = each(batch.column("id"), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([out["id"], *(pa.array(out[f.name]) for f in schema.fields[1:])], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def text_column(text: Column | str, kind: str, make: Callable[[], Callable[[list[str | None]], list]]) -> Column:
    """A column of type ``kind`` computed from a text column, a bounded number of bytes at a time.

    ``make`` returns the function from texts to values, one for each text.
    """
    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        each = make()
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [pa.array(each(part.column(0).to_pylist())) for part in text_slices(iter([batch]), "text")]
        return pa.concat_arrays([part.cast(arrow_type) for part in parts]) if parts else pa.array([], arrow_type)

    arrow_type = to_arrow_type(T.DataType.fromDDL(kind))
    return run(text)
