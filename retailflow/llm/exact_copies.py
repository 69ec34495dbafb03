"""Exact copies found by Grace hashing of whole contents.

Each scan task first folds its own copies, so a text that fills a third of the
corpus reaches the exchange once per task.  The folded texts are partitioned by
hash; a task that still holds more distinct content than its memory bound
partitions it again by the next bits of the hash into spill files, until every
bucket fits an open-addressing table.  The table compares complete contents,
never hashes alone.

Two texts are equal when they are identical after lower-casing A-Z.  Of equal
texts the row with the largest key stays.

Defined cases: a null text counts as empty, and empty texts equal one another.
Rows with a null key never replace a row with a key; a group without any key
is kept whole.  Rows that repeat a key stay or go together.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import keyed_text, read_documents, text_slices

#: Distinct content that a task keeps in memory, in bytes.
MEMORY_BYTES = 96 << 20
#: Bits of the hash that one level of spill files uses.
SPILL_BITS = 4
ENTRY_BYTES = 200


class ContentTable:
    """Open-addressing table from complete contents to their largest key and number of rows."""

    def __init__(self):
        self.slots, self.entries, self.size = [-1] * 1024, [], 0

    def add(self, entry: tuple[int, bytes, int | None, int]) -> None:
        code, content, key, rows = entry
        mask = len(self.slots) - 1
        at = code & mask
        while (e := self.slots[at]) >= 0:
            found = self.entries[e]
            if found[0] == code and found[1] == content:
                if key is not None and (found[2] is None or key > found[2]):
                    found[2] = key
                found[3] += rows
                return
            at = at + 1 & mask
        self.slots[at] = len(self.entries)
        self.entries.append([code, content, key, rows])
        self.size += len(content) + ENTRY_BYTES
        if 2 * len(self.entries) > len(self.slots):
            self.grow()

    def grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for i, (code, *_) in enumerate(self.entries):
            at = code & mask
            while self.slots[at] >= 0:
                at = at + 1 & mask
            self.slots[at] = i


def stored(file) -> Iterator[tuple]:
    """Entries of one spill file."""
    file.seek(0)
    while True:
        try:
            yield marshal.load(file)
        except EOFError:
            return


def grace(entries: Iterable[tuple], memory_bytes: int, level: int = 0) -> Iterator[list]:
    """Fold entries of equal content, spilling to files while they exceed the memory bound."""
    table, entries = ContentTable(), iter(entries)
    for entry in entries:
        table.add(entry)
        if table.size > memory_bytes and len(table.entries) > 1 and SPILL_BITS * (level + 1) < 40:
            break
    else:
        yield from table.entries
        return
    shift = 64 - SPILL_BITS * (level + 1)
    files = [tempfile.TemporaryFile() for _ in range(1 << SPILL_BITS)]
    try:
        for part in (table.entries, entries):
            for entry in part:
                marshal.dump(tuple(entry), files[entry[0] >> shift & (1 << SPILL_BITS) - 1])
            table = None
        for file in files:
            yield from grace(stored(file), memory_bytes, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    """Key and normalised content of each document; ``bytes.lower`` changes A-Z only."""
    for batch in text_slices(batches):
        yield from zip(batch.column("doc_id").to_pylist(), (t.lower() for t in batch.column("text").cast(pa.binary()).to_pylist()), strict=True)


def batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` bytes from rows whose first value may be long."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    held, total = [], 0
    for row in rows:
        held.append(row)
        total += ENTRY_BYTES + len(row[0])
        if total >= size:
            yield batch()
            held, total = [], 0
    if held:
        yield batch()


def copy_groups(docs: DataFrame, memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """One row per distinct content: ``text_sha256``, ``keep_id`` and ``group_size``.

    ``docs`` has ``doc_id`` and ``text`` as ``keyed_text`` gives them.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded():
            table = ContentTable()
            for key, content in contents(batches):
                table.add((xxhash.xxh3_64_intdigest(content), content, key, 1))
                if table.size > memory_bytes:
                    yield from table.entries
                    table = ContentTable()
            yield from table.entries

        schema = pa.schema([("content", pa.binary()), ("code", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
        yield from batched(((content, code - (1 << 63), *rest) for code, content, *rest in folded()), schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in text_slices(batches, column="content") for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        entries = ((code + (1 << 63), content, *rest) for content, code, *rest in rows)
        schema = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
        yield from batched(((hashlib.sha256(content).hexdigest(), key, n) for _, content, key, n in grace(entries, memory_bytes)), schema)

    folded = docs.mapInArrow(fold, "content binary, code long, keep_id long, group_size long")
    return folded.repartition("code").mapInArrow(finish, "text_sha256 string, keep_id long, group_size long")


def exact_copies(docs: DataFrame, *, memory_bytes: int = MEMORY_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for each document which row of its copies stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per row of ``docs``.
    """
    docs = keyed_text(docs, id_col, text_col)
    several = copy_groups(docs, memory_bytes).where("group_size > 1")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            digests = [hashlib.sha256(t.lower()).hexdigest() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())], names=["doc_id", "text_sha256"])

    return (
        docs.mapInArrow(digest, "doc_id long, text_sha256 string")
        .join(several, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
            "text_sha256",
        )
    )


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its exact copies."""
    return exact_copies(read_documents(spark, folder))
