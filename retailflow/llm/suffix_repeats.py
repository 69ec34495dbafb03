"""Byte strings that repeat across documents, found by sorting suffixes.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller key.

The suffixes of a corpus do not fit one task, so they are dealt by content: each
string of ``LENGTH`` bytes belongs to the smallest hash among the short grams
inside it, which is the same wherever the string stands.  Neighbouring strings
mostly share that gram and travel as one stretch of text.  A task gets the
stretches of its grams, leaves out strings whose hash is alone and sorts the
suffixes that start at the others in two stages: those smaller than their
successors directly, the rest by a scan over the buckets of first bytes.
Neighbours with a common prefix of ``LENGTH`` bytes are equal, and the smallest
key among them keeps its copy.

Each scan task first settles the repeats among its own documents in the same
way and sends only first copies on, so a passage that stands in a third of all
documents reaches its task once per slice of the scan.

Defined cases: a null text counts as empty.  Rows with a null key lose nothing
and take nothing from others.  Rows that repeat a key are one document: they
take nothing from each other, and what one loses, all lose at that place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import keyed_text, read_documents, text_bytes, text_slices

LENGTH = 50
GRAM = 10
#: Tasks' shares of the grams, for each shuffle partition.
SHARES = 4
#: Bytes of text settled at a time.
SLICE = 2 << 20
#: Odd multipliers of the eight-byte words of a string.
ODD = [np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in range(1, 8)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[3]
    x ^= x >> np.uint64(29)
    return x


def string_hashes(raw: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``, read eight bytes at a time."""
    total = None
    for i, at in enumerate([*range(0, length - 8, 8), length - 8]):
        words = np.ndarray((len(raw) - length + 1,), "<u8", raw, at, (1,))[starts] * ODD[i]
        total = words if total is None else np.add(total, words, out=total)
    return mixed(total)


def smallest_grams(raw: np.ndarray) -> np.ndarray:
    """For every start of ``LENGTH`` bytes, the smallest hash of a gram inside them."""
    least, wide, all_wide = string_hashes(raw, slice(None), GRAM), 1, LENGTH - GRAM + 1
    while 2 * wide <= all_wide:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    return np.minimum(least[: len(least) - all_wide + wide], least[all_wide - wide :])


def falling(text: np.ndarray) -> np.ndarray:
    """Which suffixes are greater than their successors.

    Where ``LENGTH`` bytes are all the same, the suffix does not count as
    falling, so that chains of falling suffixes with one first byte stay short.
    """
    falls = np.append(text[:-1] > text[1:], False)
    same = np.flatnonzero(text[:-1] == text[1:])
    if len(same):
        # In a run of one byte, what follows the run decides for all of it.
        edges = np.append(np.flatnonzero(np.diff(same) != 1), len(same) - 1)
        last = np.repeat(same[edges], np.diff(np.append(-1, edges)))
        falls[same] = falls[last + 1] & (last - same + 2 < LENGTH)
    return falls


def sorted_suffixes(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The suffixes at ``wanted``, and those their order follows from, ordered by their first ``LENGTH`` bytes.

    Only suffixes smaller than their successors are sorted directly.  A falling
    suffix stands among those with its first byte as its successor stands among
    all, so one scan of the buckets of first bytes, from the smallest up, places
    each falling suffix when its successor has been passed.
    """
    text = np.append(raw, np.zeros(LENGTH, np.uint8))
    falls = falling(text)
    needed = np.zeros(len(text), bool)
    needed[wanted] = True
    ahead = wanted[falls[wanted]] + 1
    while len(ahead):
        ahead = ahead[~needed[ahead]]
        needed[ahead] = True
        ahead = ahead[falls[ahead]] + 1

    direct = np.flatnonzero(needed & ~falls)
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[direct].view(f"S{LENGTH}").ravel()
    direct = direct[np.argsort(strings, kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    induce = needed & falls

    def before(suffixes: np.ndarray) -> np.ndarray:
        suffixes = suffixes[suffixes > 0] - 1
        return suffixes[induce[suffixes]]

    order, waiting = [], [[] for _ in range(256)]
    for byte in range(256):
        bucket, level = [], np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(level):  # a byte followed by smaller ones, then two of it, then three
            bucket.append(level)
            level = before(level)
            level = level[text[level] == byte]
        bucket = np.concatenate([*bucket, direct[edges[byte] : edges[byte + 1]]])
        order.append(bucket)
        greater = before(bucket)
        greater = greater[text[greater] > byte]
        if len(greater):
            greater = greater[np.argsort(text[greater], kind="stable")]
            for part in np.split(greater, np.flatnonzero(np.diff(text[greater])) + 1):
                waiting[text[part[0]]].append(part)
    return np.concatenate(order)


def repeats_earlier(raw: np.ndarray, starts: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` also start in a document with a smaller key."""
    # The order of the hashes, found by sorting their upper bits together with the place.
    low = np.uint64((1 << max(1, len(starts).bit_length())) - 1)
    order = hashes & ~low
    order |= np.arange(len(starts), dtype=np.uint64)
    order.sort()
    equal = (order[1:] ^ order[:-1]) <= low
    several = (order[np.append(equal, False) | np.append(False, equal)] & low).astype(np.int64)
    found = np.zeros(len(starts), bool)
    if len(several):
        place = np.full(len(raw) + 1, -1, np.int64)
        place[starts[several]] = several
        several = place[sorted_suffixes(raw, starts[several])]
        several = several[several >= 0]
        at, alike = starts[several], np.ones(len(several) - 1, bool)
        for first in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            words = np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,))[at + first]
            alike &= words[1:] == words[:-1]
        groups = np.flatnonzero(np.append(True, ~alike))
        first = np.repeat(np.minimum.reduceat(docs[several], groups), np.diff(np.append(groups, len(several))))
        found[several] = docs[several] > first
    return found


def stretches(docs: np.ndarray, at: np.ndarray, other: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run in which positions follow one another in one document (and in ``other``)."""
    breaks = (np.diff(at) != 1) | (np.diff(docs) != 0)
    if other is not None:
        breaks |= other[1:] != other[:-1]
    edges = np.flatnonzero(breaks)
    return np.append(0, edges + 1), np.append(edges, len(at) - 1)


def spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches given by their first positions and sizes."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(firsts - before, sizes) + np.arange(sizes.sum())


def byte_planes(rows: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second bytes and so on, which compresses better."""
    return rows.astype("<i8").view(np.uint8).T.tobytes()


SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def deal(shares: int):
    """Settle each slice of the scan and pack its first copies for each share of the grams."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6)
        for batch in text_slices(batches, SLICE):
            raw, offsets = text_bytes(batch.column("text"))
            if len(raw) < LENGTH:
                continue
            grams = smallest_grams(raw)
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[: len(grams)]
            starts = np.flatnonzero(np.arange(LENGTH, len(raw) + 1) <= offsets[1:][row])
            if not len(starts):
                continue
            row = row[starts]
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
            gone = repeats_earlier(raw, starts, string_hashes(raw, slice(None), LENGTH)[starts], docs)
            rows = []
            if gone.any():
                a, b = stretches(docs[gone], starts[gone], row[gone])
                begin = starts[gone][a] - offsets[row[gone][a]]
                settled = np.column_stack([docs[gone][a], begin, begin + starts[gone][b] - starts[gone][a] + LENGTH])
                rows.append((int(docs[0] % shares), 0, packer.compress(settled.astype("<i8").tobytes())))
            starts, row, docs = starts[~gone], row[~gone], docs[~gone]
            if len(starts):
                a, b = stretches(row, starts, grams[starts])
                share = (mixed(grams[starts[a]]) % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                a, b, share = a[order], b[order], share[order]
                edges = np.flatnonzero(np.append(True, share[1:] != share[:-1]))
                for i, j in zip(edges, np.append(edges[1:], len(share)), strict=True):
                    first, size = starts[a[i:j]], b[i:j] - a[i:j] + 1
                    about = np.column_stack([np.diff(docs[a[i:j]], prepend=0), first - offsets[row[a[i:j]]], size])
                    rows.append((int(share[i]), j - i, packer.compress(byte_planes(about) + raw[spread(first, size + LENGTH - 1)].tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["share", "n", "packed"])

    return pack


def settle(group: pa.Table) -> pa.Table:
    """Ranges that documents lose, from all stretches of one share of the grams."""
    unpack = zstandard.ZstdDecompressor().decompress
    done, about, texts = [], [], []
    for n, packed in zip(group["n"].to_pylist(), group["packed"].to_pylist(), strict=True):
        data = np.frombuffer(unpack(packed), np.uint8)
        if n:
            own = data[: 24 * n].reshape(24, n).T.copy().view("<i8").T
            own[0] = np.cumsum(own[0])
            about.append(own)
            texts.append(data[24 * n :])
        else:
            done.append(data.view("<i8").reshape(-1, 3))
    if texts:
        raw, (docs, begins, sizes) = np.concatenate(texts), np.hstack(about)
        places = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
        starts = spread(places, sizes)
        docs, at = np.repeat(docs, sizes), spread(begins, sizes)
        gone = repeats_earlier(raw, starts, string_hashes(raw, starts, LENGTH), docs)
        if gone.any():
            docs, at = docs[gone], at[gone]
            a, b = stretches(docs, at)
            done.append(np.column_stack([docs[a], at[a], at[b] + LENGTH]))
    spans = np.concatenate(done) if done else np.zeros((0, 3), np.int64)
    return pa.table(list(spans.T.astype(np.int64)), schema=SPANS)


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the byte strings that start in an earlier one.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``
    (of the remaining bytes), ``removed`` (the ranges of bytes) and one row per row of ``docs``.
    """
    docs = keyed_text(docs, id_col, text_col)
    shares = SHARES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        docs.where("doc_id is not null")
        .mapInArrow(deal(shares), "share long, n long, packed binary")
        .groupBy("share")
        .applyInArrow(settle, "doc_id long, start long, end long")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "starts", "ends")), strict=True):
                raw, kept, at, removed = text.encode(), hashlib.sha256(), 0, []
                for start, end in sorted(zip(starts or (), ends or (), strict=True)):
                    end = min(end, len(raw))
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(end, removed[-1][1])
                    elif start < end:
                        removed.append([start, end])
                for start, end in removed:
                    kept.update(raw[at:start])
                    at = end
                kept.update(raw[at:])
                rows.append((doc_id, len(raw), sum(e - s for s, e in removed), len(removed), kept.hexdigest(), removed))
            types = (*[pa.int64()] * 4, pa.string(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    return docs.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the byte strings that start in earlier ones."""
    return remove_repeated_bytes(read_documents(spark, folder))
