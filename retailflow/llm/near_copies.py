"""Near copies: pairs of texts that share at least 80 % of their five-word sequences.

1. Every text gets MinHash values, and texts of the same words become one class
   that its smallest key represents; a class counts once from here on.
2. Representatives that agree on any band of values are linked to the smallest
   key of that band, and connected representatives form a cluster.  A similar
   pair misses all bands with a probability below 0.0001, at a similarity of
   exactly 0.8, and far below that above it.
3. Texts of a cluster that agree on a band are candidates.  Their values are
   compared a few at a time.  After each step the pairs go whose similarity
   reaches the threshold with a posterior probability below ``TOLERANCE``.  The
   rest is verified on the word sequences themselves.
4. Verified links connect the documents of a class of near copies.

A cluster of bounded size is one group of work.  A larger one falls apart into
the texts of each band value, so a text is sent at most once per band, however
large its cluster grows; a pair belongs to the first band on which it agrees.
Only a band value whose own texts exceed the bound is cut into blocks, and each
pair of blocks is a group.  So none has to fit one task beyond the bound; pairs
exist only inside a task and leave it as one row per document.

Defined cases: words are parted by spaces and line feeds and compared in lower
case.  A text of fewer than five words is one sequence.  A text without words
(null, empty or blank) is similar to nothing.  Rows with a null key come back
without class or links.  Rows that repeat a key are one document, with
the links of all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.components import components
from retailflow.llm.tables import cut_lineage, distinct_words, keyed_text, read_documents, text_slices

WORDS = 5
SIMILAR = 0.8
BANDS = 25
BAND_VALUES = 5
#: MinHash values compared before candidates are judged again.
STEP = 25
TOLERANCE = 1e-6
#: Text, and number of texts, that one block may hold.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1000


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and the first word of each text (one more at the end)."""
    pieces, codes, firsts = distinct_words(texts)
    if not len(codes):
        return np.zeros(0, np.uint64), firsts
    words = pc.utf8_lower(pc.utf8_trim_whitespace(pieces))
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    keep = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)[codes]
    before = np.concatenate(([0], np.cumsum(keep)))
    return hashes[codes[keep]], before[firsts]


def sequences(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``WORDS`` words, and the first run of each text (one more at the end)."""
    sizes = np.diff(firsts)
    runs = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    run_firsts = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(run_firsts[-1]) + np.repeat(firsts[:-1] - run_firsts[:-1], runs)
    ends = np.repeat(firsts[1:], runs)
    padded = np.append(hashes, np.zeros(WORDS, np.uint64))
    with np.errstate(over="ignore"):
        total = np.zeros(len(at), np.uint64)
        for i in range(WORDS):
            word = padded[at + i]
            word[at + i >= ends] = 0
            total = total * np.uint64(0x9E3779B97F4A7C15) + word
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        return total ^ (total >> np.uint64(32)), run_firsts


def signatures(runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """MinHash values of texts that all have runs, one row per text."""
    numbers = np.random.default_rng(5).integers(1, 1 << 32, (2, BANDS * BAND_VALUES), dtype=np.uint32)
    low, high = runs.astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(firsts) - 1, BANDS * BAND_VALUES), np.uint32)
    with np.errstate(over="ignore"):
        for i, (a, b) in enumerate(numbers.T):
            mixed = low * (a | np.uint32(1))
            mixed ^= high * (b | np.uint32(1))
            mixed *= np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            out[:, i] = np.minimum.reduceat(mixed, firsts[:-1])
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` (a digest of them; null without any), ``n_bytes`` and a hash for each band."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, firsts = word_hashes(batch.column("text"))
            runs, run_firsts = sequences(hashes, firsts)
            some = np.diff(firsts) > 0
            bands: list = [None] * batch.num_rows
            digests: list = [None] * batch.num_rows
            if some.any():
                values = signatures(runs, np.append(run_firsts[:-1][some], run_firsts[-1]))
                for i, row in zip(np.flatnonzero(some), values.reshape(-1, BANDS, BAND_VALUES), strict=True):
                    digests[i] = xxhash.xxh3_128_digest(hashes[firsts[i] : firsts[i + 1]].tobytes())
                    bands[i] = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=b) - (1 << 63) for b, band in enumerate(row)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "words", "n_bytes", "bands"],
            )

    return docs.mapInArrow(describe, "doc_id long, words binary, n_bytes long, bands array<long>")


@cache
def least_matches(compared: int, similar: float, tolerance: float) -> int:
    """Equal values, of so many compared, from which a pair may still reach the threshold.

    With a uniform prior, the similarity after m of k equal values follows
    Beta(m + 1, k - m + 1); its upper tail is a sum of binomial terms.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * similar**m * (1 - similar) ** (compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def band_numbers(values: np.ndarray) -> np.ndarray:
    """A number for each text and band; equal numbers mean equal values in the band."""
    values = values.reshape(len(values), BANDS, BAND_VALUES)
    total = np.zeros(values.shape[:2], np.uint64)
    with np.errstate(over="ignore"):
        for i in range(BAND_VALUES):
            total = (total ^ values[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
    return total


def band_mates(bands: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the later ones that agree with it on any band; ``bands`` has a row per text."""
    orders = np.argsort(bands, axis=0, kind="stable")
    places, ends = np.empty_like(orders), np.empty_like(orders)
    for b, order in enumerate(orders.T):
        ranked = bands[order, b]
        places[order, b] = np.arange(len(order))
        ends[order, b] = np.searchsorted(ranked, ranked, side="right")
    mates = np.zeros(len(bands), bool)
    for i in range(len(bands)):
        for b in np.flatnonzero(ends[i] - places[i] > 1):
            mates[orders[places[i, b] + 1 : ends[i, b], b]] = True
        found = np.flatnonzero(mates)
        mates[found] = False
        yield found


def similar_pairs(hashes: np.ndarray, firsts: np.ndarray, blocks: np.ndarray, across: bool, band: int, similar: float, tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text the later ones it is similar to.

    Only those of the other block if ``across``.  Candidates agree on any band, or
    if ``band`` is not negative, on that one first.
    """
    runs, run_firsts = sequences(hashes, firsts)
    values = signatures(runs, run_firsts)
    bands = band_numbers(values)
    sets = [np.unique(runs[a:b]) for a, b in zip(run_firsts[:-1], run_firsts[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    edges = np.concatenate(([0], np.cumsum(sizes)))
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(numbered), bool)
    for i, left in enumerate(band_mates(bands if band < 0 else bands[:, band : band + 1])):
        if across:
            left = left[blocks[left] != blocks[i]]
        if band > 0:
            left = left[(bands[left, :band] != bands[i, :band]).all(1)]
        matches = np.zeros(len(left), np.int64)
        for k in range(STEP, values.shape[1] + 1, STEP):
            matches += (values[left, k - STEP : k] == values[i, k - STEP : k]).sum(1)
            stay = matches >= least_matches(k, similar, tolerance)
            left, matches = left[stay], matches[stay]
            if not len(left):
                break
        if len(left):
            own[numbered[edges[i] : edges[i + 1]]] = True
            begins = np.cumsum(sizes[left]) - sizes[left]
            at = np.arange(sizes[left].sum()) + np.repeat(edges[left] - begins, sizes[left])
            shared = np.add.reduceat(own[numbered[at]], begins, dtype=np.int64)
            own[numbered[edges[i] : edges[i + 1]]] = False
            yield i, left[shared >= similar * (sizes[i] + sizes[left] - shared) - 1e-9]


def verify(similar: float, tolerance: float):
    """For the texts of one task: the documents each is linked to, and the smallest key it is connected to."""

    def links(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("node", "ascending"), ("words", "ascending")])
        hashes, firsts = word_hashes(group["text"].combine_chunks())
        # Where rows repeat a key, each text goes with the class of its own words, once.
        seen, digests = set(), (xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(firsts[:-1], firsts[1:], strict=True))
        own = [i for i, x in enumerate(zip(group["node"].to_pylist(), group["words"].to_pylist(), digests, strict=True)) if x[1] == x[2] and not (x in seen or seen.add(x))]
        if len(own) < len(group):
            group = group.take(own)
            hashes, firsts = word_hashes(group["text"].combine_chunks())
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        linked, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        across = key[2]["low"].as_py() != key[2]["high"].as_py()
        for i, partners in similar_pairs(hashes, firsts, group["block"].to_numpy(), across, key[1].as_py(), similar, tolerance):
            linked[i] += copies[partners].sum()
            linked[partners] += copies[i]
            met = np.unique(np.append(root[partners], root[i]))
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
        some = linked > 0
        return pa.table({"node": nodes[some], "linked": linked[some], "to": nodes[root[some]]})

    return links


def blocks_of() -> Column:
    """Blocks that a group of texts has to be cut into."""
    return F.ceil(F.greatest(F.sum("n_bytes") / BLOCK_BYTES, F.count(F.lit(1)) / BLOCK_TEXTS, F.lit(1.0)))


def near_copies(docs: DataFrame, *, similar: float = SIMILAR, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and links of every document: ``doc_id``, ``class_id``, ``n_links``.

    ``class_id`` is the smallest key among the documents connected by links, and
    ``n_links`` the number of other documents, copies included, at least
    ``similar`` to this one.
    """
    docs = keyed_text(docs, id_col, text_col)
    sketched = cut_lineage(sketch(docs))
    classes = (
        sketched.where("doc_id is not null and words is not null")
        .groupBy("words")
        .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands"))
    )
    classes = cut_lineage(classes)
    banded = classes.select("node", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    clusters = components(banded.join(first, "band").select(F.col("node").alias("a"), F.col("first").alias("b")).where("a != b").distinct())

    members = clusters.join(classes, "node").select("root", "node", "words", "copies", "n_bytes", "bands")
    whole = members.groupBy("root").agg(blocks_of().alias("blocks")).withColumn("band", F.when(F.col("blocks") == 1, -1))
    members = cut_lineage(members.join(whole.select("root", "band"), "root"))
    small = members.where("band is not null").select(F.col("root").alias("part"), "band", "node", "words", "copies", F.lit(1).cast("long").alias("blocks"))
    by_band = members.where("band is null").select("node", "words", "copies", "n_bytes", F.posexplode("bands").alias("band", "part"))
    shared = by_band.groupBy("part", "band").agg(blocks_of().alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    large = by_band.join(shared, ["part", "band"]).select(small.columns)
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    placed = small.union(large).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = docs.join(placed, F.col("doc_id") == F.col("node")).select("part", "band", "node", "words", "copies", "block", "text", F.explode(others).alias("pair"))
    found = cut_lineage(dealt.groupBy("part", "band", "pair").applyInArrow(verify(similar, tolerance), "node long, linked long, to long"))
    joined = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked")).join(joined, "node", "left")
    per_class = classes.drop("bands").join(linked, "node", "left").select("words", F.coalesce("root", "node").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "words").join(per_class, "words", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"), F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")
    )


def documents_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies(read_documents(spark, folder))
