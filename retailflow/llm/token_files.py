"""Token ids of a corpus as binary files with constant-time access by key.

Documents are dealt by ranges of their key, encoded and written in key order,
one file for each range.  A file holds

* the ids of its documents one after another, little-endian, two bytes each
  where the vocabulary allows and four otherwise,
* the keys of the documents and where their ids end,
* a minimal perfect hash of the keys: a displacement for each bucket of keys,
  and for each slot the document's place and a fingerprint of its key,
* a footer with the sizes of these parts.

A key's slot takes two hashes to find, whatever the file's size, and the
fingerprint tells keys that the file does not hold.  The table of files
(``files``) names the file of each key range; it lists only files of tasks that
ended well, so what a lost executor left behind is never read.

Defined cases: a null text counts as empty and still gets its end id.  Rows
with a null key come first and are stored but not indexed.  Rows that repeat a
key lie next to one another, and the index leads to the first.  An empty table
gives no files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import distinct_words, keyed_text, read_documents, text_slices
from retailflow.session import scratch_path

END_ID = 1
MAGIC = b"TOKIDS01"
FOOTER = "<8sQQQQQ"  # magic, bytes of an id, ids, documents, null keys, buckets
KEYS_IN_BUCKET = 4
#: Seeds that a bucket tries at a time.
SEEDS_TOGETHER = 256
ENCODED_TOGETHER = 20_000
#: Words whose ids a process remembers at most.
REMEMBERED = 250_000
#: Bytes of text that are encoded at a time, which bounds a process's memory together with the words it remembers.
ENCODED_BYTES = 2 << 20
#: Words of these letters alone, in lower case, pass a tokenizer's clean-up unchanged.
PLAIN = "[a-zà-öø-ÿ]+"
#: The same letters in either case.  Others, such as the Turkish capital I with a dot, may change in ways of the tokenizer's own.
ANY_CASE = "[A-Za-zÀ-ÖØ-Þà-öø-ÿ]+"
#: ASCII signs but for the apostrophe, which may belong to a word.
SIGNS = r"[!-&(-/:-@\[-`{-~]*"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the words it has seen.

    For tokenizers that drop white space and never join across it.  Where the
    tokenizer also ignores case and parts letters from signs, words differ less:
    plain letters are encoded without the steps that only other characters need.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        # A byte-level model spells letters beyond ASCII in signs of its own.
        spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelt = {ord(c): spelling.pre_tokenize_str(c)[0][0] for c in "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"}
        self.parts_letters = all(
            b"".join(self.any_ids([stem + signs])) == b"".join(self.letter_ids([stem.lower()]) + self.any_ids([signs]))
            for stem, signs in (("Word", ".,"), ("état", "!?"), ("STRASSE", ")"), ("the", "***"), ("ÜBER", "-"))
        )

    def any_ids(self, words: list[str]) -> list[bytes]:
        """Ids of any words, four bytes each."""
        return [array("I", got.ids).tobytes() for got in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def letter_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of plain letters."""
        cut, spelt = self.tokenizer.model.tokenize, self.spelt
        return [array("I", [token.id for token in cut(w if w.isascii() else w.translate(spelt))]).tobytes() for w in words]

    def word_ids(self, words: pa.Array) -> list[bytes]:
        """Ids of each of the distinct words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        names = words.to_pylist()
        ids = list(map(self.known.get, names))
        new = [i for i, known in enumerate(ids) if known is None]
        plain = pc.match_substring_regex(words.take(pa.array(new, pa.int64())), f"^{PLAIN}$").to_pylist()
        for encode, kind in ((self.letter_ids, True), (self.any_ids, False)):
            own = [i for i, p in zip(new, plain, strict=True) if (p and self.parts_letters) == kind]
            for at in range(0, len(own), ENCODED_TOGETHER):
                part = own[at : at + ENCODED_TOGETHER]
                for i, got in zip(part, encode([names[i] for i in part]), strict=True):
                    ids[i] = self.known[names[i]] = got
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the number of ids of each text."""
        pieces, codes, firsts = distinct_words(texts)
        words = pc.utf8_rtrim(pieces, " \n")
        signs = pa.array([""] * len(words), pa.large_string())
        if self.parts_letters:
            parts = pc.extract_regex(words, f"^(?P<stem>{ANY_CASE})(?P<signs>{SIGNS})$")
            words = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "stem")), words)
            signs = pc.coalesce(pc.struct_field(parts, "signs"), signs)
        words, signs = words.dictionary_encode(), signs.dictionary_encode()
        each = self.word_ids(words.dictionary) + self.word_ids(signs.dictionary)
        parts = np.column_stack([words.indices.to_numpy(), signs.indices.to_numpy() + len(words.dictionary)]).ravel()
        ids, ends = gather(np.frombuffer(b"".join(each), "<u4"), np.array(list(map(len, each)), np.int64) // 4, parts)
        ids, ends = gather(ids, np.diff(ends[::2]), codes)
        return ids, np.diff(ends[firsts])


def gather(values: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` in the wanted order, and where each begins (one more at the end)."""
    n = sizes[wanted]
    before = np.concatenate(([0], np.cumsum(n)))
    shifts = ((np.cumsum(sizes) - sizes)[wanted] - before[:-1]).astype(np.int32 if max(len(values), before[-1]) < 1 << 31 else np.int64)
    where = np.repeat(shifts, n)
    where += np.arange(before[-1], dtype=where.dtype)
    return values[where], before


@lru_cache(1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process; tasks that follow one another share what it remembers."""
    return WordEncoder(tokenizer_json)


def mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64 mixed bits of every key under a seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of the buckets and the slot of each of the distinct keys, without gaps.

    The fullest buckets choose first.  A bucket of several keys gets the first
    seed that sends them all to free slots; a single key gets a free slot by
    number, stored as a negative displacement.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_IN_BUCKET))
    of = mix(keys, 0) % np.uint64(buckets)
    order = np.argsort(of, kind="stable")
    edges = np.searchsorted(of[order], np.arange(buckets + 1, dtype=np.uint64))
    moves, slots, taken = np.zeros(buckets, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    sizes = np.diff(edges)
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] < 2:
            break
        own = order[edges[b] : edges[b + 1]]
        seeds = np.arange(1, SEEDS_TOGETHER + 1)
        while True:
            got = (mix(keys[own], seeds[:, None]) % np.uint64(n)).astype(np.int64)
            fits = np.flatnonzero(~taken[got].any(1))
            fits = fits[(np.diff(np.sort(got[fits], 1), axis=1) > 0).all(1)]
            if len(fits):
                break
            seeds += SEEDS_TOGETHER
        seed, got = seeds[fits[0]], got[fits[0]]
        moves[b], slots[own] = seed, got
        taken[got] = True
    alone = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(~taken)
    moves[alone] = -1 - free
    slots[order[edges[:-1][alone]]] = free
    return moves, slots


def slots_of(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; keys that were never placed get some slot too."""
    move = moves[(mix(keys, 0) % np.uint64(len(moves))).astype(np.int64)]
    return np.where(move < 0, -1 - move, (mix(keys, np.maximum(move, 0)) % np.uint64(n)).astype(np.int64))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 40) & np.uint64(0xFFFFFFFF)).astype("<u4")


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


class TokenFile:
    """One file of token ids, opened for access by key."""

    def __init__(self, path: str):
        fs, name = file_system(path)
        self.file = fs.open_input_file(name)
        end = self.file.size() - struct.calcsize(FOOTER)
        magic, self.width, n_ids, n_docs, self.null_keys, buckets = struct.unpack(FOOTER, self.read(end, struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        self.at = self.width * n_ids
        self.keys, self.ends = self.section("<i8", n_docs), self.section("<i8", n_docs)
        own = self.keys[self.null_keys :]
        slots = 1 + np.count_nonzero(np.diff(own)) if len(own) else 0
        self.moves, self.places, self.marks = self.section("<i8", buckets), self.section("<i8", slots), self.section("<u4", slots)

    def section(self, kind: str, n: int) -> np.ndarray:
        """The next ``n`` values behind the ids."""
        raw = self.read(self.at, np.dtype(kind).itemsize * n)
        self.at += len(raw)
        return np.frombuffer(raw, kind)

    def read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, -1 for keys that the file lacks."""
        if not len(self.places):
            return np.full(len(keys), -1)
        slot = slots_of(keys, self.moves, len(self.places))
        return np.where(self.marks[slot] == fingerprints(keys), self.places[slot], -1)

    def ids(self, place: int) -> np.ndarray:
        """Ids of the document at a place, its end id included."""
        start = int(self.ends[place - 1]) if place else 0
        raw = self.read(start * self.width, (int(self.ends[place]) - start) * self.width)
        return np.frombuffer(raw, f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the document with this key, or None."""
        place = int(self.places_of(np.array([key], np.int64))[0])
        return None if place < 0 or self.keys[place] != key else self.ids(place)

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write them under ``folder``; returns the table of files.

    ``folder`` must be new and in a store that all executors reach.  The table
    has ``file``, ``first_key``, ``last_key``, ``n_docs`` and ``n_ids``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    fs, name = file_system(folder)
    fs.create_dir(name, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        path, out, keys, sizes = f"ids-{uuid.uuid4().hex}.bin", None, [], []
        fs, name = file_system(folder)
        for part in text_slices(batches, ENCODED_BYTES):
            out = out or fs.open_output_stream(f"{name}/{path}")
            ids, n = encoder.encode(part.column("text"))
            ids = np.insert(ids, np.cumsum(n), end_id)
            out.write(ids.astype(f"<u{width}").tobytes())
            keys += part.column("doc_id").to_pylist()
            sizes.append(n + 1)
        if out is None:
            return
        null_keys = sum(k is None for k in keys)
        keys = np.array([k or 0 for k in keys], "<i8")
        ends = np.cumsum(np.concatenate(sizes)).astype("<i8")
        own, firsts = np.unique(keys[null_keys:], return_index=True)
        moves, slots = perfect_hash(own)
        places, marks = np.zeros(len(own), "<i8"), np.zeros(len(own), "<u4")
        places[slots], marks[slots] = firsts + null_keys, fingerprints(own)
        for section in (keys, ends, moves.astype("<i8"), places, marks):
            out.write(section.tobytes())
        out.write(struct.pack(FOOTER, MAGIC, width, int(ends[-1]), len(keys), null_keys, len(moves)))
        out.close()
        bounds = [own[0], own[-1]] if len(own) else [None, None]
        yield pa.RecordBatch.from_pydict(
            {"file": [path], "first_key": [b if b is None else int(b) for b in bounds[:1]], "last_key": [b if b is None else int(b) for b in bounds[1:]], "null_keys": [null_keys], "n_docs": [len(keys)], "n_ids": [int(ends[-1])]},
            schema=pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("first_key", "last_key", "null_keys", "n_docs", "n_ids"))]),
        )

    ordered = keyed_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "file string, first_key long, last_key long, null_keys long, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every stored document, found by its key: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy(F.col("first_key").asc_nulls_first(), F.col("null_keys").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            stored = TokenFile(f"{folder}/{row['file']}")
            places = np.arange(len(stored.keys))
            own = stored.places_of(stored.keys[stored.null_keys :])
            follows = np.concatenate(([False], np.diff(stored.keys[stored.null_keys :]) == 0))[: len(own)]
            if (own[~follows] != places[stored.null_keys :][~follows]).any():
                raise ValueError(f"the index of {row['file']} does not lead to its documents")
            starts = np.concatenate(([0], stored.ends[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(stored.keys, mask=places < stored.null_keys),
                    pa.array(starts + row["before"]),
                    pa.array(stored.ends - starts),
                    pa.array([zlib.crc32(stored.ids(p).astype("<u4").tobytes()) for p in places], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )
            stored.close()

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read them back."""
    return token_ids_of(read_documents(spark, folder), tokenizer_dir)


def token_ids_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token-id files of ``docs`` in the shared scratch folder and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = scratch_path(docs.sparkSession, "token-ids")
    return read_token_files(write_token_files(docs, tokenizer, out), out)
