"""Sentences and lines that repeat across a corpus, removed but for the first.

Texts are cut into units at line feeds and behind sentence ends.  A unit's
digest ignores case and spacing.  A short sentence says little by itself and is
compared together with its neighbours: it counts as repeated where it stands
behind or before the same words of its line again, or where the whole line is the
same.  So every line, however short, and every sentence of a copied passage has a
digest.  Digests are grouped over the whole corpus, the occurrence with the
smallest key and then the smallest offset stays, and all others are removed.  The result keeps the removed ranges in offsets of the
original text, so that a removal can be traced or undone.

Every occurrence is exchanged once.  A task remembers the digests it met last, and
an occurrence behind one of them is a repeat whatever the rest of the corpus holds:
it needs no comparison any more and goes with its document.  Only the others are
brought together by digest.  So a line that stands in a third of all documents is
no task's burden.

Defined cases: a null text counts as empty.  White space without words stays.  Rows that repeat key and text are one occurrence.  Rows with
a null key come first in rank and stay as they are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import keyed_text, read_documents, text_slices

#: Words from which on a sentence is compared by itself.
LEAST_WORDS = 5
#: Digests that a task remembers.  A more common one is compared with the other tasks' only once in so many.
COMMON = 100_000
UNIT = r"[^\n.!?]*(?:[.!?]+(?![\s])[^\n.!?]*)*[.!?]*\s*"


def compared(sizes: list[int], i: int, least_words: int) -> set[tuple[int, int]]:
    """The runs of a line's sentences that sentence ``i`` is compared with: itself, or if it is short, with those before and those behind it.

    A run that meets the end of the line grows on its other side.
    """
    if sizes[i] >= least_words:
        return {(i, i + 1)}
    runs = set()
    for back in (True, False):
        first, end, n = i, i + 1, sizes[i]
        while n < least_words and end - first < len(sizes):
            if first and (back or end == len(sizes)):
                first -= 1
                n += sizes[first]
            else:
                n += sizes[end]
                end += 1
        runs.add((first, end))
    return runs


def lines(text: str, unit: re.Pattern) -> Iterator[list[tuple[int, int, list[str]]]]:
    """The sentences of each line that has words: start, end and words."""
    line = []
    for found in unit.finditer(text):
        if words := found[0].split():
            line.append((*found.span(), words))
        if line and "\n" in found[0]:
            yield line
            line = []
    if line:
        yield line


def units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """What each sentence is compared by, one row or two for each.

    ``digest`` of a run of sentences that begins at code point ``at``; ``doc_id``,
    ``version`` (a hash of the text) and the code points ``start`` to ``end`` of
    the sentence itself.  Where the task has met the run at an earlier place, ``at``
    is null and ``digest`` holds the document's key.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = re.compile(UNIT)
        first = {}
        for batch in text_slices(batches):
            batch = batch.take(pc.array_sort_indices(batch.column("doc_id"), null_placement="at_start"))
            rows = []
            for doc_id, version, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text")), strict=True):
                for line in lines(text, unit):
                    sizes = [len(words) for *_, words in line]
                    for i, (start, end, _) in enumerate(line):
                        for a, b in compared(sizes, i, least_words):
                            run = " ".join([word for *_, words in line[a:b] for word in words])
                            digest, at = xxhash.xxh3_128_digest(run.lower()), line[a][0]
                            place = (-math.inf if doc_id is None else doc_id, at, version)
                            met = first.get(digest)
                            if met is None or place < met:
                                if len(first) >= COMMON:
                                    first.clear()
                                first[digest] = place
                            elif place > met:
                                if doc_id is None:
                                    continue
                                digest, at = doc_id.to_bytes(8, "big", signed=True), None
                            rows.append((digest, doc_id, version, at, start, end))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), *[pa.int64()] * 2, *[pa.int32()] * 3), strict=True)], names=["digest", "doc_id", "version", "at", "start", "end"])

    return docs.mapInArrow(cut, "digest binary, doc_id long, version long, at int, start int, end int")


def remove_repeated_lines(docs: DataFrame, *, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the units that stand earlier in the corpus.

    Returns ``doc_id``, ``text``, ``n_removed`` and ``removed``, the ranges of
    code points taken out of the original text.
    """
    docs = keyed_text(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    places = Window.partitionBy("digest").orderBy("doc_id", "at", "version")
    removed = (
        units(docs, least_words)
        .withColumn("place", F.rank().over(places))
        .where(F.col("at").isNull() | (F.col("place") > 1))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (
        docs.join(removed, ["doc_id", "version"], "left")
        .select("doc_id", "text", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", none).alias("removed"))
        .mapInArrow(take_out, "doc_id long, text string, n_removed int, removed array<struct<start:int,end:int>>")
    )


def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the ranges ``removed`` out of each ``text``, in one pass over it."""
    for batch in text_slices(batches):
        some = pc.greater(batch.column("n_removed"), 0)
        kept = []
        for text, removed in zip(batch.column("text").filter(some).to_pylist(), batch.column("removed").filter(some), strict=True):
            starts, ends = (removed.values.field(name).to_pylist() for name in ("start", "end"))
            kept.append("".join([text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)]))
        texts = pc.replace_with_mask(batch.column("text"), some, pa.array(kept, batch.column("text").type))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, batch.column("n_removed"), batch.column("removed")], names=batch.schema.names)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines and sentences that stand earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, folder))
