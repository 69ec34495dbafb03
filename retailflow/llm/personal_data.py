"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Data in its usual form is found by a pattern and a check for each kind.  These
spans always count.  For data written in other ways, such as a phone number
without its plus sign or ``name [at] host [dot] org``, generators propose spans
generously; a span may be proposed as several kinds.  Boosted trees judge each
proposal by its format and by the words before it, and a threshold for each
kind, set on examples kept out of the fit, decides.

There are no labels to learn from.  Examples come from a bounded sample of the
documents (``EXAMPLES``, by a hash of the key): what the patterns find, rewritten
in other ways in its place, is personal data, and proposals in which the checks
fail are not.

Defined cases: a null text counts as empty.  Ends are exclusive, positions count
code points.  A span never overlaps one of the patterns' or a likelier one.
Rows come back one for one, whatever their keys.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.boosting import fit_trees, probabilities
from retailflow.llm.tables import keyed_text, read_documents, text_slices

KINDS = ("email", "ip", "card", "phone")
#: Documents that examples are taken from, at most, and examples of one document.
EXAMPLES = 3000
OF_DOCUMENT = 50
#: Share of true data among the spans that a kind's threshold lets through.
PRECISION = 0.99
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from all others.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: Proposals: groups of digits with any separators, and addresses with their signs spelt out.
NUMBERS = re.compile(r"[0-9](?:[ ().\[\]/-]{0,3}[0-9]){3,}")
#: Digits of a card and of a phone number.
CARD_DIGITS, PHONE_DIGITS = range(13, 20), range(7, 16)
SPELT = re.compile(r"[\[(](?:at|dot)[\])]| dot ")
ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?:@| at | ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63})+")
HINTS = tuple(re.compile(p, re.I) for p in (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|account", r"phone|tel|call|fax|mobile"))
BEFORE = 24
#: What examples are put between: nothing, or numbers that do not belong to them.
BESIDE = (("", ""), ("2024 ", " 17"))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = "0246813579"
    return sum(int(twice[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def small_parts(parts: list[str]) -> bool:
    return all(len(own := p.lstrip("0")) <= 3 and int(own or 0) <= 255 for p in parts)


class Taken:
    """Stretches of a text that are taken; finding out whether another is free takes few steps, however many there are."""

    def __init__(self, spans: Iterable[tuple[int, int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=itemgetter(1)):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        after = bisect_right(self.ends, start)
        return after == len(self.ends) or self.starts[after] >= end

    def take(self, start: int, end: int) -> None:
        """Take a free stretch."""
        after = bisect_right(self.ends, start)
        self.starts.insert(after, start)
        self.ends.insert(after, end)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right; each sign is looked at once, however long the words."""
    free = 0
    for found in DOMAIN.finditer(text):
        start = at = found.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            free = found.end()
            yield start, free


def usual(text: str) -> list[tuple[int, int, int]]:
    """Spans in their usual form: (kind, start, end), by kind and start."""
    spans = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text) if small_parts(m[0].split("."))]
        spans += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d)]
        if "+" in text:
            spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len("".join(DIGITS.findall(m[0]))) <= 15]
    return spans


def numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans of digit groups that may be an IP address, a card or a phone number.

    They begin at every group and end at every group that fits the kind, so they overlap.
    """
    for run in NUMBERS.finditer(text):
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            first = start - (text[max(0, start - 1) : start] in ("+", "("))
            digits, longest = 0, 0
            for n, (a, end) in enumerate(groups[i : i + CARD_DIGITS[-1]], 1):
                digits, longest = digits + end - a, max(longest, end - a)
                if digits > CARD_DIGITS[-1]:
                    break
                if n == 4 and longest <= 3:
                    yield 1, start, end
                if digits in CARD_DIGITS:
                    yield 2, start, end
                if digits in PHONE_DIGITS:
                    yield 3, first, end


def proposed(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal data: (kind, start, end)."""
    spans = list(numbers(text)) if DIGIT.search(text) else []
    return spans + ([(0, *m.span()) for m in ADDRESS.finditer(text)] if SPELT.search(text) else [])


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a proposal and hints in the words before it."""
    own, before = text[start:end], text[max(0, start - BEFORE) : start]
    groups = DIGITS.findall(own)
    sizes, digits = [len(g) for g in groups] or [0], "".join(groups)
    beside = before.rstrip(" ().[]/-+")  # ends with the number that stands before, if any
    return [
        *(kind == k for k in range(4)),
        len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1], len(own),
        own[0] == "+", "(" in own, own.count("."), own.count(" "), own.count("-"), own.count("["),
        13 <= len(digits) <= 19 and luhn(digits), len(groups) == 4 and small_parts(groups),
        bool(SPELT.search(own)), "@" in own,
        *(bool(hint.search(before)) for hint in HINTS),
        len(beside) - len(beside.rstrip("0123456789")), before[-1:].isalnum(), text[end : end + 1].isalnum(),
    ]


def rewritten(kind: int, own: str) -> list[str]:
    """Other ways to write personal data."""
    digits = "".join(DIGITS.findall(own))
    if kind == 0:
        name, host = own.split("@")
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}"]
    if kind == 1:
        # An address of short numbers is one as well, but texts hold few of them.
        return ["[.]".join(parts) for parts in (own.split("."), [own[:2].strip("."), *(part[0] for part in own.split(".")[1:])])]
    if kind == 2:
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in "./"]
    return [own.lstrip("+"), f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", "-".join((digits[-10:-7], digits[-7:-4], digits[-4:]))]


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Features and label of what a text can teach."""
    known = usual(text)
    for kind, start, end in known:
        for other in rewritten(kind, text[start:end]):
            for left, right in BESIDE:
                before = text[max(0, start - BEFORE) : start] + left
                changed, at = before + other + right + text[end : end + BEFORE], len(before)
                for k, a, b in proposed(changed):
                    if a < at + len(other) and b > at:
                        yield features(changed, k, a, b), int(k == kind and abs(a - at) <= 1 and abs(b - at - len(other)) <= 1)
    others = proposed(text)
    # Data whose usual form is hidden by the digits beside it is no counterexample.
    known += [c for c in others if (c[0], 0, c[2] - c[1]) in usual(text[c[1] : c[2]])]
    taken = Taken(known)
    for kind, start, end in others:
        if taken.free(start, end):
            yield features(text, kind, start, end), 0


def fit_on_sample(docs: DataFrame, most: int = EXAMPLES) -> dict:
    """Trees and the threshold of each kind; kinds without examples never pass."""
    chosen = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = [x for x, _ in zip(examples(text), range(OF_DOCUMENT), strict=False)]
                if found:
                    yield pa.RecordBatch.from_pydict({"doc_id": [doc_id] * len(found), "x": [list(map(float, x)) for x, _ in found], "y": [y for _, y in found]})

    rows = docs.join(F.broadcast(chosen), "doc_id").mapInArrow(describe, "doc_id long, x array<double>, y long").collect()
    rows.sort()
    x, y = np.array([r.x for r in rows]), np.array([r.y for r in rows])
    aside = np.array([r.doc_id % 3 == 0 for r in rows], bool)
    if not len(rows) or not 0 < y[~aside].sum() < (~aside).sum():
        return {"trees": [], "least": [2.0] * len(KINDS)}
    trees = fit_trees(x[~aside], y[~aside])
    return {"trees": trees, "least": [threshold(probabilities(trees, x[own]), y[own]) for own in (aside & (x[:, k] == 1) for k in range(len(KINDS)))]}


def threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on at least ``PRECISION`` of the examples are true; 2 if there is none.

    It lies halfway to the next example that must not pass, and never below a half.
    """
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last = np.append(p[order][1:] < p[order][:-1], True)[: len(y)]  # equal probabilities pass together
    good = np.flatnonzero((right >= PRECISION) & last)
    if not len(good):
        return 2.0
    below = np.append(p[order], 0.0)
    return max(0.5, float(below[good[-1]] + below[good[-1] + 1]) / 2)


def added(text: str, known: list[tuple[int, int, int]], model: dict) -> list[tuple[int, int, int]]:
    """Proposals that the model takes for personal data, the likeliest first where they overlap."""
    taken = Taken(known)
    free = [c for c in proposed(text) if model["trees"] and taken.free(*c[1:])]
    if not free:
        return []
    p = probabilities(model["trees"], np.array([features(text, *c) for c in free], float))
    found = []
    for i in np.argsort(-p, kind="stable"):
        kind, start, end = free[i]
        if p[i] >= model["least"][kind] and taken.free(start, end):
            taken.take(start, end)
            found.append(free[i])
    return found


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, *, sample: int = EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``, for each kind the number of the patterns' spans, ``base_sha256``
    (of these spans) and ``spans``, which also has the model's: all spans as
    ``kind:start:end`` by kind and start, joined by commas.
    """
    docs = keyed_text(docs, id_col, text_col)
    model = fit_on_sample(docs, sample)
    counted = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, digests, lists = [], [], []
            for text in batch.column("text").to_pylist():
                known = usual(text)
                counts.append([sum(kind == k for kind, *_ in known) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(listed(known).encode()).hexdigest())
                lists.append(listed(known + added(text, known, model)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)), pa.array(digests), pa.array(lists)],
                names=["doc_id", *counted, "base_sha256", "spans"],
            )

    return docs.mapInArrow(find, f"doc_id long, {', '.join(f'{n} long' for n in counted)}, base_sha256 string, spans string")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_documents(spark, folder))
