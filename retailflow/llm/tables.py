"""What the corpus operators share: reading text columns and splitting words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.session import ensure_checkpoint_dir
from retailflow.sources.tables import read_table

#: Bytes of text that a task works on at a time, so long documents arriving
#: together stay within a worker's memory.
SLICE_BYTES = 8 << 20
#: Size up to which a table may be broadcast.
SMALL_BYTES = 16 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table."""
    return read_table(spark, folder, "documents")


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (string, null as empty) of the documents."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: 16 bytes for each value, and the text of strings."""
    size = F.lit(16 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, T.ArrayType):
            size += F.coalesce(F.greatest(F.size(field.name), F.lit(0)) * 16, F.lit(0))
            if isinstance(field.dataType.elementType, T.StringType):
                size += F.coalesce(F.octet_length(F.array_join(field.name, "")), F.lit(0))
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, most: int = SMALL_BYTES) -> DataFrame:
    """Mark a materialised table for broadcast if its rows take at most so many bytes.

    Beyond that the join exchanges both sides.
    """
    return F.broadcast(df) if (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= most else df


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset at which each row starts (one more at the end)."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts behind every space and line feed and number the distinct pieces.

    Returns the distinct pieces (each with the white space that ends it), the
    piece number at every position, and the position at which each text starts
    (one more at the end).  An empty text has no pieces.
    """
    raw, offsets = text_bytes(column)
    if not len(raw):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:] = (raw == 32) | (raw == 10)
    begins[offsets] = True
    starts = np.flatnonzero(begins)  # the last one is the end of the data
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw))]
    ).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)
