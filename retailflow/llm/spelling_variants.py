"""Words that are probably misspelt or variant forms of more frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  The form of a word is the near word that occurs most, if it occurs at
least twice as often; following forms leads to the root.

Comparing all words would not scale, so near words are found by pivotal grams.
The pairs of neighbouring letters (grams) of a word are put in order, the rarest
among all words first.  The first three, with ties, are its prefix, and two of
them that share no letter, chosen by dynamic programming to be as rare as
possible together, are its pivots.  One edit spoils one pivot at most.  The other
one is still there in the near word, and in that word's prefix unless it is the
near word's pivots that survive in this one's.

Position limits narrow the search.  The edit lies on one side of the surviving
pivot, so the gram keeps its place counted from the other end of the word, and the
text up to that end stays the same.  Words are exchanged by that text.  Among the
words that share it, the rest decides: two near rests are equal or become equal
when a letter is left out of one or both, so each word looks up its shortened
rests instead of being compared with all others.

Defined cases: only A to Z are lower-cased.  A null or empty text has no words.
Texts of any length are read whole, and repeated rows count again.  Of near words
that occur equally often the first in code-point order is the form.  An empty
table gives no rows; columns other than the text do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.tables import cut_lineage

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters and occurrences that a word needs at least.  Four letters are the fewest that have two pivots.
LETTERS, OCCURRENCES = 5, 3
#: Times that a form occurs more often than its variant, at least.
RATIO = 2
#: Grams in a prefix: one edit spoils two at most.
PREFIX = 3


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    # Distinct spellings are few, so only they are lower-cased.
    spellings = found.groupBy("word").agg(F.count("*").alias("n"))
    return spellings.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))


def gram_order(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Place in the order, rarest first, and frequency of every gram; an alphabet of 116 letters has 13,456 at most."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
    counts = sorted((r.n, r.gram) for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect())
    return {gram: (rank, n) for rank, (n, gram) in enumerate(counts)}


def pivotal(word: str, order: dict[str, tuple[int, int]]) -> tuple[int, list[int], tuple[int, int]]:
    """Rank that closes the prefix of a word, the places of its prefix grams, and those of its two pivots."""
    grams = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX - 1][0]
    places = [i for i, (rank, _) in enumerate(grams) if rank <= last]
    # From left to right: the cheapest first pivot that ends before each place, and the cheapest pair so far.
    cheapest, best, waiting = None, None, iter(places)
    ahead = next(waiting)
    for i in places:
        while ahead <= i - 2:
            if cheapest is None or grams[ahead][1] < cheapest[0]:
                cheapest = (grams[ahead][1], ahead)
            ahead = next(waiting)
        if cheapest and (best is None or cheapest[0] + grams[i][1] < best[0]):
            best = (cheapest[0] + grams[i][1], cheapest[1], i)
    return last, places, best[1:]


def kept_sides(word: str, place: int) -> tuple[tuple[str, str], tuple[str, str]]:
    """What stays the same and what may differ, if the edit lies behind the gram at this place, and if it lies before."""
    return (">" + word[: place + 2], word[place + 2 :]), ("<" + word[place:], word[:place])


def shortened(rest: str) -> set[str]:
    """The text itself and all texts with one letter left out."""
    return {rest, *(rest[:i] + rest[i + 1 :] for i in range(len(rest)))}


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter parts two texts."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def near_in_group(rows: list[tuple]) -> Iterator[tuple[str, int, str, int]]:
    """Near words, with their numbers, among those that share a gram and the text up to one end.

    Each pair comes up once over all groups: the word whose prefix closes first
    must bring the pivot, and an earlier key that the words share goes first.
    """
    pivots = defaultdict(list)
    for side, rest, word, n, last, pivot, *places in rows:
        if pivot:
            keys = [key for place in places for key, _ in kept_sides(word, place)]
            own = (last, word, n, rest, keys[: keys.index(side)])
            for short in shortened(rest):
                pivots[short].append(own)
    if not pivots:
        return
    for _, rest, word, n, last, *_ in rows:
        met = {other[1]: other for short in shortened(rest) for other in pivots.get(short, ()) if other[:2] < (last, word)}
        for _, other, other_n, other_rest, earlier in met.values():
            if one_edit(other_rest, rest) and not any(word.startswith(key[1:]) if key[0] == ">" else word.endswith(key[1:]) for key in earlier):
                yield other, other_n, word, n


def shared_sides(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch without the rows whose side no neighbour shares; the first and last row may have neighbours elsewhere."""
    side = batch.column("side")
    same = pc.equal(side[1:], side[:-1]).to_numpy(zero_copy_only=False)
    return batch.filter(pa.array(np.append(True, same) | np.append(same, True)))


def near_pairs(words: DataFrame) -> DataFrame:
    """Every two near words once: ``a``, ``a_n``, ``b``, ``b_n``.  ``words`` holds distinct words and their ``n``."""
    order = gram_order(words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                last, places, pivots = pivotal(word, order)
                rows += [(side, rest, word, n, last, place in pivots, *pivots) for place in places for side, rest in kept_sides(word, place)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["side", "rest", "word", "n", "last", "pivot", "first", "second"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.int32()]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        tuples = (row for batch in batches if batch.num_rows for row in zip(*(c.to_pylist() for c in shared_sides(batch).columns), strict=True))
        for _, group in groupby(tuples, itemgetter(0)):
            rows = list(group)
            if len(rows) > 1:
                found += near_in_group(rows)
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["a", "a_n", "b", "b_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["a", "a_n", "b", "b_n"])

    entries = words.select("word", "n").mapInArrow(describe, "side string, rest string, word string, n long, last int, pivot boolean, first int, second int")
    return entries.repartition("side").sortWithinPartitions("side").mapInArrow(match, "a string, a_n long, b string, b_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of all words in ``forms`` (``word``, ``form``), which must not lead in a circle.

    Every round doubles the steps taken, and only words that are not at their root take part.
    """
    onward = forms.select(F.col("word").alias("root"), F.lit(True).alias("more"))
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")).join(onward, "root", "left").select("word", "root", F.coalesce("more", F.lit(False)).alias("more")))
    while not reached.where("more").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("more").alias("further"))
        moved = reached.where("more").drop("more").join(ahead, "root").select("word", F.col("next").alias("root"), F.col("further").alias("more"))
        reached = cut_lineage(moved.unionByName(reached.where("not more")))
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame, *, text_col: str = "text", letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Words of all texts with their forms.

    Returns ``word``, ``form`` (null if none), ``root`` (the word itself if it has
    no form), ``n``, ``n_near`` and ``form_n``.
    """
    if letters < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and forms must occur at least twice as often")
    words = cut_lineage(word_counts(docs, text_col).where((F.length("word") >= letters) & (F.col("n") >= occurrences)))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("near")).alias("other")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("near")).alias("other")),
    )
    near = near_pairs(words).select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("first"))
    often = -F.col("first.less") >= ratio * F.col("n")
    judged = cut_lineage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("first.near")).alias("form"), F.when(often, -F.col("first.less")).alias("form_n")
        )
    )
    roots = follow(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
