"""A ledger of quality rules: every rule judged once, policies applied later.

Each text is measured once.  Every rule of ``RULES`` is judged on these
measurements, and the rules that a document fails are kept as bits of one
number beside the measurements.  That ledger is the table to store.  A policy is
a version with two sets of rules, as bit masks: documents that fail any of the
first set go, and so do those that fail more than ``allowed`` of the second.
Applying another policy, or working out what each rule of a policy costs
(``ablations``), reads the bits alone and never the texts again.

A rule's bit is its place in ``RULES``.  Add rules at the end and never move
them, so that stored ledgers stay readable.

Defined cases: words are parted by ASCII white space alone, so a text without
any is one word.  A null, empty or blank text has no words and fails the rule on
few words only.  Texts of any length are measured whole.  Rows come back one for
one, whatever their keys; other columns of the input, whatever their names, are
left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import keyed_text, read_documents, text_bytes, text_slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words", "n_capitals")
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
#: Words of a window that counts as repeated when a text holds it twice.
WINDOW = 5

#: Name and condition of every rule, over the measurements; a rule's place is its bit.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("short_words", "word_chars < 3 * n_words"),
    ("long_words", "word_chars > 10 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("few_letter_words", "10 * n_letter_words < 8 * n_words"),
    ("capitals", "10 * n_capitals > 3 * word_chars"),
)


def mask(*rules: str) -> int:
    """The bits of these rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Which failures a document may have: none of ``never``, at most ``allowed`` of ``counted``."""

    version: str
    never: int
    counted: int = 0
    allowed: int = 0

    def keeps(self, failed: Column, without: Column | int = 0) -> Column:
        """Whether a document with these failures stays, the rules ``without`` left out."""
        left = failed.bitwiseAND(F.bitwise_not(F.lit(without).cast("long")))
        return (left.bitwiseAND(self.never) == 0) & (F.bit_count(left.bitwiseAND(self.counted)) <= self.allowed)


BASE = Policy("base", mask("few_words", "repeated_windows"))
#: The last one is in force.
POLICIES = (
    BASE,
    Policy(
        "lenient",
        mask("few_words", "repeated_windows", "symbols", "few_letter_words"),
        mask("short_words", "long_words", "repeated_lines", "capitals"),
        allowed=1,
    ),
    Policy("strict", mask(*(name for name, _ in RULES))),
)


def pieces(raw: np.ndarray, starts: np.ndarray, blanks: str) -> tuple[pa.Array, np.ndarray]:
    """Distinct pieces that begin at ``starts``, without the blanks that end them, and the number of each."""
    ends = np.append(starts, len(raw)).astype(np.int64)
    cut = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))]).dictionary_encode()
    bare = pc.utf8_rtrim(cut.dictionary, blanks).dictionary_encode()
    return bare.dictionary, bare.indices.to_numpy().astype(np.int64)[cut.indices.to_numpy()]


def repeated_windows(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which words lie in a window of five words that its text holds at least twice."""
    covered = np.zeros(len(words) + 1, np.int64)
    n = len(words) - WINDOW + 1
    if n < 2:
        return covered[:-1] > 0
    own = np.flatnonzero(text_of[:n] == text_of[WINDOW - 1 :])
    with np.errstate(over="ignore"):
        digest = text_of[own].astype(np.uint64)
        for i in range(WINDOW):
            digest = (digest ^ words[own + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            digest ^= digest >> np.uint64(29)
    order = np.argsort(digest, kind="stable")
    digest, own = digest[order], own[order]
    # The words themselves decide, not the digest that brought them together.
    same = digest[1:] == digest[:-1]
    left, right = own[:-1][same], own[1:][same]
    equal = text_of[left] == text_of[right]
    for i in range(WINDOW):
        equal &= words[left + i] == words[right + i]
    found = np.unique(np.concatenate((left[equal], right[equal])))
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The measurements of each text, in the order of ``MEASURES``."""
    raw, offsets = text_bytes(texts)
    within = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
    blank = np.isin(raw, np.frombuffer(BLANKS, np.uint8))
    fresh = np.append(True, blank)  # behind white space, or where a text begins
    fresh[offsets] = True
    starts = np.flatnonzero(~blank & fresh[:-1])
    names, words = pieces(raw, starts, BLANKS.decode())
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    per_text = lambda flags: np.bincount(text_of[flags], minlength=len(texts))

    line_begins = np.zeros(len(raw) + 1, bool)
    line_begins[1:] = raw == 10
    line_begins[offsets] = True
    line_starts = np.flatnonzero(line_begins[:-1])
    _, lines = pieces(raw, line_starts, "\n")
    full = np.diff(np.searchsorted(starts, np.append(line_starts, len(raw)))) > 0
    line_text = np.searchsorted(offsets, line_starts[full], side="right") - 1
    n_lines = np.bincount(line_text, minlength=len(texts))
    distinct = np.unique(line_text * (len(lines) + 1) + lines[full]) // (len(lines) + 1)

    lettered = pc.match_substring_regex(names, r"\p{L}").to_numpy(zero_copy_only=False)
    return [
        per_text(slice(None)),
        within(~blank & ((raw & 0xC0) != 0x80)),
        within(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))),
        n_lines - np.bincount(distinct, minlength=len(texts)),
        per_text(repeated_windows(words, text_of)),
        n_lines,
        per_text(lettered[words]) if len(words) else per_text(slice(None)),
        within((raw >= 65) & (raw <= 90)),
    ]


def rule_ledger(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the failed rules, for every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(m, pa.int64()) for m in measure(batch.column("text")))], names=["doc_id", *MEASURES]
            )

    measured = keyed_text(docs, id_col, text_col).mapInArrow(read, f"doc_id long, {', '.join(f'{m} long' for m in MEASURES)}")
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, (_, fails) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule costs under each policy.

    ``version``, ``rule``, ``failing`` (documents that fail the rule), ``kept``
    (by the whole policy) and ``regained`` (documents that would stay if only
    this rule were left out).  Documents are counted by their bits first, so all
    policies and rules work on at most one row for each set of failures.
    """
    sets = ledger.groupBy("failed").agg(F.count("*").alias("documents"))
    trials = []
    for policy in policies:
        for name, _ in RULES:
            if mask(name) & (policy.never | policy.counted):
                whole, part = policy.keeps(F.col("failed")), policy.keeps(F.col("failed"), mask(name))
                fails = F.col("failed").bitwiseAND(mask(name)) != 0
                trials.append(F.struct(F.lit(policy.version).alias("version"), F.lit(name).alias("rule"), fails.alias("fails"), whole.alias("whole"), part.alias("part")))
    count = lambda flag: F.coalesce(F.sum(F.when(flag, F.col("documents"))), F.lit(0))
    return (
        sets.select("documents", F.inline(F.array(*trials)))
        .groupBy("version", "rule")
        .agg(count(F.col("fails")).alias("failing"), count(F.col("whole")).alias("kept"), count(F.col("part") & ~F.col("whole")).alias("regained"))
    )


def judge(ledger: DataFrame, policy: Policy = POLICIES[-1]) -> DataFrame:
    """The ledger with ``base_failed``, ``kept`` under the policy, and the policy's ``version``."""
    base = BASE.keeps(F.col("failed"))
    return ledger.withColumns({"base_failed": ~base, "kept": base & policy.keeps(F.col("failed")), "version": F.lit(policy.version)})


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of all documents."""
    return judge(rule_ledger(read_documents(spark, folder)))
