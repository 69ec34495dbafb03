"""Token counts of documents under a unigram model, shared over a trie of words.

A text is as many tokens as its words' best segmentations have pieces.  The
distinct words of a task form a trie.  Walking it in depth-first order, which is
the sorted order of the words, the score and length of the best segmentation of
each prefix are computed once and stay on a stack for every word below; a word's
own count is read off where it ends.  Texts are then sums over word numbers.

The pieces come from a public vocabulary file.  It lists pieces by rank, not by
probability, so piece ``r`` is given Zipf's share, in proportion to
``1 / (r + OFFSET)``.  A character outside the vocabulary costs one token for
each of its bytes.

Defined cases: words are parted by spaces and line feeds and start with the
vocabulary's word mark.  A null, empty or blank text has no tokens.  Rows come
back one for one, whatever their keys.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from retailflow.llm.tables import distinct_words, keyed_text, read_documents, text_slices

WORD_MARK = "▁"
OFFSET = 2.7
#: How much less likely than the rarest piece a single unknown byte is, as a logarithm.
UNKNOWN = 10.0
#: Words whose counts a task remembers at most.
REMEMBERED = 1_000_000


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file, by rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = log(sum(1 / (r + OFFSET) for r in range(len(pieces))))
    return {piece: -log(r + OFFSET) - total for r, piece in enumerate(pieces)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Pieces in the best segmentation of each distinct word; of equal scores the one with the longest last piece."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN
    counts, last = {}, ""
    best, pieces = [0.0], [0]
    for word in sorted(words):
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            own = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, n = best[end - 1] + unknown * own, pieces[end - 1] + own
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, n = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        counts[word] = pieces[-1]
        last = word
    return counts


def token_counts(docs: DataFrame, scores: dict[str, float], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document under the pieces' log-probabilities."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {WORD_MARK: 0}
        for batch in text_slices(batches):
            pieces, codes, firsts = distinct_words(batch.column("text"))
            words = [WORD_MARK + w for w in pc.utf8_trim_whitespace(pieces).to_pylist()]
            if len(known) > REMEMBERED:
                known = {WORD_MARK: 0}
            known.update(count_tokens({w for w in words if w not in known}, scores))
            before = np.concatenate(([0], np.cumsum(np.array([known[w] for w in words], np.int64)[codes])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(before[firsts]))], names=["doc_id", "n_tokens"])

    return keyed_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_documents(spark, folder), piece_scores(model))
