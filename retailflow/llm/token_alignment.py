"""How the tokens of two tokenizers lie over the same text.

Both tokenizers cut a text into runs of bytes.  A token of one covers or overlaps
tokens of the other; where tokens of both end at the same byte, a group closes.
Groups translate spans of one tokenizer into spans of the other; links, counted
over all documents, tell which id of the other an id usually meets, as needed to
carry embeddings or logits from one vocabulary to the other.

A task takes some texts at a time.  An as-of merge, keyed by document, finds for
each token's start the token of the other side that covers it.  Both directions
together give every overlap: of two overlapping tokens, the later start lies
within the other token.  Ends that both sides share part the groups.

Texts are tokenized in pieces that begin with a space behind something that is
no white space.  Both kinds of tokenizer always part there, so the tokens are
those of the whole text, and a piece seen before need not be tokenized again.

Defined cases: a space is put before each text.  A text that is null or empty, or
that a tokenizer does not give back byte for byte, has no tokens: all its
numbers are 0 and the digest of its groups is empty.  Texts of any length are
aligned whole.  Rows come back one for one, whatever their keys; other columns of
the input, whatever their names, are left out.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import broadcast_if_small, cut_lineage, keyed_text, read_documents, text_bytes, text_slices
from retailflow.llm.token_files import gather
from retailflow.session import scratch_path

#: Bytes of text aligned at a time; tables of tokens take some 100 times as much.
ALIGNED_BYTES = 2 << 20
#: Pieces whose tokens a process remembers at most.
REMEMBERED = 500_000
ENCODED_TOGETHER = 300
#: Size up to which the counts of distinct links are sent to all tasks; beyond, both sides are exchanged.
LINK_BYTES = 256 << 20
SPACE = 32
#: Where byte-level tokenizers part a text before they join bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level tokenizer, whose vocabulary spells every byte as one character and joins the lowest ids first."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            own = json.load(file)
        # Such vocabularies write printable Latin-1 bytes as themselves and the others, in order, as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in own["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, name)): i for name, i in own["model"]["vocab"].items() if name not in special}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for name, i in ranks.items():
            self.bytes_of[i] = name
        self.sizes = np.array([len(b) for b in self.bytes_of], np.int64)
        # Names of special tokens inside a text are text.
        self.encode = tiktoken.Encoding(os.path.basename(path), pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class SpacedPieces:
    """A tokenizer that puts a space before a text and marks spaces in its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        name = model.id_to_piece
        self.bytes_of = [bytes([int(name(i)[3:5], 16)]) if model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
        self.sizes = np.array([len(b) for b in self.bytes_of], np.int64)

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins with a space."""
        # The space put before a text is its only token here; an empty text would have none.
        return self.model.encode(text[1:]) if len(text) > 1 else [self.model.piece_to_id("▁")]


def encode_pieces(side: ByteLevel | SpacedPieces, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces and the number of each; a piece that the tokenizer does not give back has none.

    The pieces are encoded as one text, which is cut again where they end.  If
    that fails, each half is tried on its own.
    """
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = "".join(pieces)
    ids = side.encode(text)
    if b"".join(map(side.bytes_of.__getitem__, ids)) == text.encode():
        ids = np.array(ids, np.int64)
        ends, wanted = np.cumsum(side.sizes[ids]), np.cumsum([len(piece.encode()) for piece in pieces])
        last = np.searchsorted(ends, wanted)
        if (ends[last] == wanted).all():
            return ids, np.diff(last + 1, prepend=0)
    if len(pieces) == 1:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    half = len(pieces) // 2
    return tuple(map(np.concatenate, zip(encode_pieces(side, pieces[:half]), encode_pieces(side, pieces[half:]), strict=True)))


class PieceTokens:
    """Tokens of both sides for pieces of text, remembered while a process lives."""

    def __init__(self, *sides: ByteLevel | SpacedPieces):
        self.sides = sides
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32) for _ in self.sides]
        self.counts = [np.zeros(0, np.int32) for _ in self.sides]

    def places_of(self, pieces: list[str]) -> np.ndarray:
        """Where ``ids`` and ``counts`` of both sides hold each of the distinct pieces."""
        if len(self.places) > REMEMBERED:
            self.forget()
        new = [piece for piece in pieces if piece not in self.places]
        # White space at the end would join that of the piece behind.
        open_end = [piece[-1].isspace() for piece in new]
        new = [piece for piece, own in zip(new, open_end, strict=True) if not own] + [piece for piece, own in zip(new, open_end, strict=True) if own]
        joined = len(new) - sum(open_end)
        parts = [*(new[at : min(at + ENCODED_TOGETHER, joined)] for at in range(0, joined, ENCODED_TOGETHER)), *([piece] for piece in new[joined:])]
        for i, side in enumerate(self.sides):
            encoded = [encode_pieces(side, part) for part in parts]
            self.ids[i] = np.concatenate([self.ids[i], *(ids for ids, _ in encoded)], dtype=np.int32)
            self.counts[i] = np.concatenate([self.counts[i], *(counts for _, counts in encoded)], dtype=np.int32)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts, the piece at every place, and the place where each text begins (one more at the end).

    A piece begins at a space behind anything but white space.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before, second, space = np.roll(raw, 1), np.roll(raw, 2), raw == SPACE
    # White space beyond ASCII ends in one of few bytes, behind one of few others.
    wide = np.isin(before, np.array([0x85, 0xA0, 0x9F, *range(0x80, 0x8F), 0xA8, 0xA9, 0xAF], np.uint8)) & np.isin(second, np.array([0xC2, 0x9A, 0x80, 0x81, 0xA0], np.uint8))
    begins = np.append(space & (before > SPACE) & ~wide, True)
    begins[offsets] = True
    starts = np.flatnonzero(begins).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(raw))]).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens of two sides.

    Both tables hold ``document`` and ``start``, ascending over the whole table;
    tokens of a document leave no gaps.
    """
    places = [side.assign(place=np.arange(len(side))) for side in (first, second)]
    there = pd.merge_asof(first, places[1], on="start", by="document")["place"].to_numpy()
    back = pd.merge_asof(second, places[0], on="start", by="document")["place"].to_numpy()
    # Tokens that start together were found from both sides.
    later = first["start"].to_numpy()[back] != second["start"].to_numpy()
    return np.concatenate((np.arange(len(first)), back[later])), np.concatenate((there, np.flatnonzero(later)))


def written(ids: list[np.ndarray], groups: list[np.ndarray], names: pa.Array) -> pa.Array:
    """Tokens of both sides in the order of their groups, as text: each id behind the sign that parts it from the one before.

    ``names`` holds every id behind a comma, then behind a semicolon, then behind a bar.
    """
    size, n_groups = len(names) // 3, int(groups[0][-1]) + 1
    before = [np.cumsum(np.bincount(g, minlength=n_groups)) for g in groups]
    opens = [np.append(True, np.diff(g) > 0) for g in groups]
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    order[np.arange(len(ids[0])) + np.append(0, before[1])[groups[0]]] = ids[0] + size * opens[0]
    order[np.arange(len(ids[1])) + before[0][groups[1]]] = ids[1] + 2 * size * opens[1]
    return names.take(pa.array(order))


def aligned(texts: pa.Array, tokens: PieceTokens, names: pa.Array) -> dict[str, pa.Array]:
    """Numbers, groups' digest and distinct links of each text."""
    n = len(texts)
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " "))
    pieces, codes, firsts = cut(spaced)
    places = tokens.places_of(pieces.to_pylist())[codes]
    text_of = np.repeat(np.arange(n), np.diff(firsts))
    whole = np.ones(n, bool)
    whole[text_of[(tokens.counts[0][places] == 0) | (tokens.counts[1][places] == 0)]] = False
    places, text_of = places[whole[text_of]], text_of[whole[text_of]]

    ids, tables, ends = [], [], []
    for side, known, counts in zip(tokens.sides, tokens.ids, tokens.counts, strict=True):
        own, at = gather(known, counts.astype(np.int64), places)
        size = side.sizes[own]
        ids.append(own.astype(np.int64))
        ends.append(np.cumsum(size))
        tables.append(pd.DataFrame({"document": np.repeat(text_of, np.diff(at)), "start": ends[-1] - size}))
    per_text = lambda places: np.bincount(places, minlength=n)
    documents = [table["document"].to_numpy() for table in tables]
    if not len(places):
        none = np.zeros(n, np.int64)
        return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups_sha256": [""] * n, "links": [[]] * n, "times": [[]] * n}

    left, right = overlaps(*tables)
    shared = np.isin(ends[0], ends[1], assume_unique=True)
    groups = [np.searchsorted(ends[0][shared], end) for end in ends]
    signs = written(ids, groups, names)
    bounds = np.concatenate(([0], np.cumsum(per_text(documents[0]) + per_text(documents[1]))))
    line, at = text_bytes(signs)
    at = at[bounds]

    width = len(tokens.sides[1].sizes)
    span = len(tokens.sides[0].sizes) * width
    links, times = np.unique(documents[0][left] * span + ids[0][left] * width + ids[1][right], return_counts=True)
    parts = np.searchsorted(links, np.arange(n + 1) * span)
    return {
        "n_a": per_text(documents[0]),
        "n_b": per_text(documents[1]),
        "n_groups": per_text(documents[0][shared]),
        "n_links": per_text(documents[0][left]),
        "groups_sha256": [hashlib.sha256(line[a + 1 : b]).hexdigest() if a < b else "" for a, b in zip(at[:-1], at[1:], strict=True)],
        "links": pa.LargeListArray.from_arrays(parts, links % span).cast(pa.list_(pa.int64())),
        "times": pa.LargeListArray.from_arrays(parts, times.astype(np.int32)).cast(pa.list_(pa.int32())),
    }


@lru_cache(1)
def prepared(first: Callable, first_path: str, second: Callable, second_path: str) -> tuple[PieceTokens, pa.Array]:
    """Both tokenizers and the written ids, loaded once in a process."""
    tokens = PieceTokens(first(first_path), second(second_path))
    size = max(len(side.sizes) for side in tokens.sides)
    return tokens, pa.array([f"{sign}{i}" for sign in ",;|" for i in range(size)], pa.large_string())


def align_tokens(docs: DataFrame, first: tuple[Callable, str], second: tuple[Callable, str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each document.

    ``first`` and ``second`` are a kind (``ByteLevel`` or ``SpacedPieces``) and
    the path of its vocabulary.  Returns ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2,b3``, the ids of each group), and ``links``: every distinct
    pair of linked ids as ``a``, ``b`` and ``times``.
    """
    columns = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "links": "array<long>", "times": "array<int>"}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ALIGNED_BYTES):
            tokens, names = prepared(*first, *second)
            found = aligned(batch.column("text"), tokens, names)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{c: found[c] for c in columns}}, schema=schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([("doc_id", pa.int64()), *((c, kinds[k]) for c, k in columns.items())])
    width = len(second[0](second[1]).sizes)
    pair = lambda link, times: F.struct((F.floor(link / width)).cast("int").alias("a"), (link % width).cast("int").alias("b"), times.alias("times"))
    rows = keyed_text(docs, id_col, text_col).mapInArrow(align, f"doc_id long, {', '.join(f'{c} {k}' for c, k in columns.items())}")
    return rows.withColumn("links", F.zip_with("links", "times", pair)).drop("times")


def link_counts(aligned_docs: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` that hold the two ids linked, and ``best``: whether no other ``b`` has more for this ``a``."""
    counts = aligned_docs.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def score_links(aligned_docs: DataFrame) -> DataFrame:
    """Add to each aligned document how usual its links are over all documents.

    ``n_best`` links are the most frequent ones of their first id, and
    ``count_sum`` adds up the documents that hold each link.  ``aligned_docs``
    must be a written table, as it is read three times.
    """
    rows = aligned_docs.withColumn("row", F.monotonically_increasing_id())
    counts = broadcast_if_small(cut_lineage(link_counts(aligned_docs)), LINK_BYTES)
    each = rows.select("row", F.inline("links")).join(counts, ["a", "b"])
    scores = each.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = {"n_best": 0, "count_sum": 0}
    return rows.drop("links").join(scores, "row", "left").drop("row").fillna(none)


def documents_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under a byte-level and a spaced-piece vocabulary."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_documents(spark, folder), (ByteLevel, f"{tokenizers}/byte_bpe_50k.json"), (SpacedPieces, f"{tokenizers}/piece_bpe_32k.model"))
    path = scratch_path(spark, "token-alignment")
    found.write.parquet(path)
    scored = score_links(spark.read.parquet(path))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
