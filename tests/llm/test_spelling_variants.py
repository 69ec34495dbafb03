"""Spelling variants against a comparison of all words, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from retailflow.llm.spelling_variants import near_pairs, one_edit, pivotal, spelling_variants


def edits(a: str, b: str) -> int:
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def made_up_words(seed: int, letters: str, n: int) -> list[str]:
    """Invented words, many of them one letter apart, some of one letter repeated."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 11))) for _ in range(n)]
    changed = []
    for stem in stems:
        i = rng.randrange(len(stem))
        changed += [stem[:i] + stem[i + 1 :], stem[:i] + rng.choice(letters) + stem[i:], stem[:i] + rng.choice(letters) + stem[i + 1 :]]
    return sorted({w for w in [*stems, *changed, *(letters[0] * k for k in range(5, 12))] if len(w) >= 5})


@pytest.mark.parametrize(("seed", "letters"), [(1, "ab"), (2, "abcdé"), (3, "etaoinshrdlu")])
def test_near_pairs_equal_all_pairs(spark, seed, letters):
    words = made_up_words(seed, letters, 60)
    got = near_pairs(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)).collect()
    found = sorted(tuple(sorted((r.a, r.b))) for r in got)
    assert found == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if edits(a, b) == 1]
    assert all(words[r.a_n] == r.a and words[r.b_n] == r.b for r in got)


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(4)
    grams = sorted({a + b for a in "abcd" for b in "abcd"})
    order = {g: (i, (i + 1) ** 2) for i, g in enumerate(rng.sample(grams, len(grams)))}
    for _ in range(300):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(4, 10)))
        last, places, (first, second) = pivotal(word, order)
        cost = lambda i: order[word[i : i + 2]][1]
        assert sorted(order[word[i : i + 2]][0] for i in range(len(word) - 1))[2] == last
        assert cost(first) + cost(second) == min(cost(i) + cost(j) for i in places for j in places if j >= i + 2)
        assert second >= first + 2 and {first, second} <= set(places)


def test_one_edit():
    words = ["", "a", "ab", "ba", "abc", "abd", "acb", "abcd", "xabc", "abxc"]
    assert all(one_edit(a, b) == (edits(a, b) == 1) for a in words for b in words)


def variants(texts: list[str | None]) -> list[tuple]:
    """All columns by comparing every two words."""
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-m, o) for o, m in words.items() if edits(w, o) == 1) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in words.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


def test_variants_equal_all_pairs(spark, tmp_path):
    rng = random.Random(6)
    pool = made_up_words(7, "abcé", 25)
    chain = ["kernels", "kernel", "kernal", "kernall", "kernalls"]
    texts = [" ".join(rng.choice(pool[: rng.randint(1, len(pool))]) for _ in range(200)) for _ in range(20)]
    texts += [" ".join(w for i, w in enumerate(chain) for _ in range(3 * 2**i)), None, "", "Ünder ünder ÜNDER under under-under, 12under", "x" * 50_000, "Alpha, ALPHA; alpha\nalphas " * 3000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(docs).collect())
    assert got == variants(texts)
    assert next(r[2] for r in got if r[0] == "kernels") == "kernalls"


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
