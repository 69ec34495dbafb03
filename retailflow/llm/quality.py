"""Document quality from a linear-chain conditional random field over lines.

The field labels every line of a text good or bad.  A line is described by its
own characters and words and by those of the lines around it; the chain adds
how often labels follow one another.  Exact forward-backward marginals give the
probability that a line is good, and their mean, weighted by the lines' length,
is the document's score.

Only documents carry labels, so in training each line takes that of its
document.  The field is fitted on a bounded sample of labelled documents
(``EXAMPLES``, chosen by a hash of the key), of which a text of more than
``MOST_LINES`` lines gives a stretch of that many, chosen likewise.  So what the
driver gathers has a fixed bound of about 40 MB.  Scoring covers every document in
full.

Defined cases: a null or empty text is one line without characters and gets the
score the field gives such a line.  Documents whose label is null are no
examples.  Without examples of both labels every score is the share of good
examples (0.5 without any).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import distinct_words, keyed_text, read_documents, text_bytes, text_slices
from retailflow.sources.tables import read_table

EXAMPLES = 4000
MOST_LINES = 256
#: Training cuts long texts into chains of this many lines.
CHAIN = 64
STEPS = 250
RATE = 0.1
DECAY = 1e-3
#: A document is good from this score on.
GOOD_FROM = 0.7
#: Bytes of text whose lines are described at a time; more takes more memory and more time.
LINES_BYTES = 1 << 20
#: Of every four documents, those with this remainder are held out of training.
HELD_OUT = 2

SYMBOLS = b"#$%&*!<>{}[]\\^~_@+=/"
PUNCTUATION = b".,;:?'\"()-"


def byte_classes() -> np.ndarray:
    """Class of each byte: 1 upper case, 2 lower case, 3 digit, 4 symbol, 5 punctuation, 6 bar, 7 beyond ASCII, 0 other."""
    of = np.zeros(256, np.uint8)
    of[65:91], of[97:123], of[48:58], of[128:] = 1, 2, 3, 7
    of[list(SYMBOLS)], of[list(PUNCTUATION)], of[ord("|")] = 4, 5, 6
    return of


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, bytes of every line, and the first line of each text (one more at the end)."""
    raw, offsets = text_bytes(texts)
    breaks = np.flatnonzero(raw == 10) + 1
    # A text has one line more than it has line feeds, also where it is empty.
    before = np.searchsorted(breaks, offsets, side="right")
    firsts = before + np.arange(len(offsets))
    starts = np.empty(firsts[-1], np.int64)
    is_first = np.zeros(firsts[-1], bool)
    is_first[firsts[:-1]] = True
    starts[is_first] = offsets[:-1]
    starts[~is_first] = breaks
    sizes = np.diff(np.append(starts, len(raw)))
    classes = byte_classes()[raw]
    counts = np.empty((len(starts), 8))
    for c in range(1, 8):
        at = np.concatenate(([0], np.cumsum(classes == c, dtype=np.int64)))
        counts[:, c] = at[starts + sizes] - at[starts]
    _, codes, _ = distinct_words(texts)
    ends = np.flatnonzero(np.isin(raw, (10, 32)))  # most words end here, the others with their text
    begins = np.union1d(ends + 1, offsets)[: len(codes)]
    again = np.concatenate(([0], np.cumsum(np.concatenate(([False], codes[1:] == codes[:-1]))[: len(codes)])))
    span = np.searchsorted(begins, starts), np.searchsorted(begins, starts + sizes)
    words, repeats = np.maximum(span[1] - span[0], 1), again[span[1]] - again[span[0]]
    n = np.maximum(sizes, 1)
    letters = np.maximum(counts[:, 1] + counts[:, 2] + counts[:, 7], 1)
    own = np.column_stack(
        [counts[:, 1] / letters, counts[:, 3] / n, counts[:, 4] / n, counts[:, 5] / n, counts[:, 6] / n, counts[:, 7] / n, repeats / words, np.minimum(n / words, 40) / 10, np.log1p(sizes) / 10]
    )
    return own, sizes, firsts


def with_neighbours(own: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Add the features of the line before and behind, zero at a text's ends, and a constant."""
    before, behind = np.zeros_like(own), np.zeros_like(own)
    before[1:], behind[:-1] = own[:-1], own[1:]
    before[firsts[:-1]] = 0
    behind[firsts[1:] - 1] = 0
    return np.hstack([own, before, behind, np.ones((len(own), 1))])


def marginals(scores: np.ndarray, moves: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``scores`` are the log-odds that lines give by themselves, ``moves`` the
    2 x 2 log-weights from label to label.  Returns the probability that each
    line is good, and the expected number of each move.
    """
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = firsts[:-1][order], sizes[order]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    line = np.column_stack([1 - good, good])
    move = np.exp(moves)
    forward, backward = line.copy(), np.ones_like(line)
    forward /= forward.sum(1, keepdims=True)
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # chains with more than t lines
    for t in range(1, longest):
        at = starts[: active[t]] + t
        step = (forward[at - 1] @ move) * line[at]
        forward[at] = step / step.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = line[at] * backward[at]
        step = ahead @ move.T
        pair = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        backward[at - 1] = step / step.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def fit(own: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict:
    """Maximum-likelihood weights of the field by adaptive gradient steps.

    ``labels`` has 0 or 1 for each text.
    """
    share = float(labels.mean()) if len(labels) else 0.5
    if not len(labels) or not 0 < share < 1:
        return {"share": share}
    x = with_neighbours(own, firsts)
    middle, spread = x.mean(0), x.std(0)
    middle[-1], spread[spread < 1e-9] = 0, 1
    x = (x - middle) / spread
    y = np.repeat(labels, np.diff(firsts)).astype(float)
    within = np.arange(len(x)) - np.repeat(firsts[:-1], np.diff(firsts))
    chains = np.append(np.flatnonzero(within % CHAIN == 0), len(x))
    follows = np.ones(len(x), bool)
    follows[chains[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][follows[1:]].astype(int), y[1:][follows[1:]].astype(int)), 1)
    weights, first, second = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, expected = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), chains)
        slope = np.concatenate([x.T @ (y - p), (seen - expected).ravel()]) / len(x) - DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return {"weights": weights, "middle": middle, "spread": spread}


def document_scores(model: dict, own: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities to be good, for each text."""
    if "share" in model:
        return np.full(len(firsts) - 1, model["share"])
    x = (with_neighbours(own, firsts) - model["middle"]) / model["spread"]
    p, _ = marginals(x @ model["weights"][:-4], model["weights"][-4:].reshape(2, 2), firsts)
    n = np.maximum(sizes, 1)
    return np.clip(np.add.reduceat(p * n, firsts[:-1]) / np.add.reduceat(n, firsts[:-1]), 0, 1)


def scored(model: dict, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in parts of bounded text, with the score of each row."""
    for part in text_slices(batches, LINES_BYTES):
        yield part, document_scores(model, *line_features(part.column("text")))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its key as text, modulo four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def fit_on_sample(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> dict:
    """Fit the field on labelled documents outside the held-out part.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, LINES_BYTES):
            own, _, firsts = line_features(batch.column("text"))
            for i, label in enumerate(batch.column("quality").to_pylist()):
                start = firsts[i]
                if (spare := firsts[i + 1] - start - MOST_LINES) > 0:
                    start += zlib.crc32(str(batch.column("doc_id")[i]).encode()) % (spare + 1)
                part = own[start : min(start + MOST_LINES, firsts[i + 1])]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(i, 1), "quality": pa.array([label], pa.int32()), "lines": [part.astype("<f4").tobytes()]})

    rows = (
        docs.join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
        .mapInArrow(describe, "doc_id long, quality int, lines binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.lines))
    width = len(line_features(pa.array([""]))[0][0])
    lines = [np.frombuffer(r.lines, "<f4").reshape(-1, width).astype(float) for r in rows]
    firsts = np.cumsum([0, *map(len, lines)])
    return fit(np.vstack(lines) if lines else np.zeros((0, width)), firsts, np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, *, examples: int = EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = keyed_text(docs, id_col, text_col)
    model = fit_on_sample(docs, labels, examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(model, batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``GOOD_FROM``, filtered where they are read."""
    model = fit_on_sample(keyed_text(docs), labels, examples)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(model, batches):
            yield part.filter(pa.array(scores >= GOOD_FROM))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a field fitted on the ``labels`` table."""
    return score_quality(read_documents(spark, folder), read_table(spark, folder, "labels"))
