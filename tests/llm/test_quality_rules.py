"""The rule ledger against direct counts, on small made-up texts."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retailflow.llm.quality_rules import BASE, MEASURES, POLICIES, RULES, Policy, ablations, judge, mask, rule_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> dict[str, int]:
    """The measurements by plain loops."""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_letter_words": sum(any(c.isalpha() for c in w) for w in words),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        blank = lambda: rng.choice([" ", " ", " ", "\n", "  ", "\t", "\r\n", "\n\n"])
        texts.append("".join(rng.choice(["a", "no", "té", "12", "#", "OK", "ß|x", " ", "日本"]) + blank() for _ in range(rng.randint(0, 60))))
    long = "one two three four five six seven. " * 3 + "\n"
    return [*texts, None, "", " \n", "x", long * 5000, "same line\nsame line \nsame line", "a b c d e a b c d e", "a a a a a a", " lead", "z" * 100_000]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i // 2 if i else None, text, "x") for i, text in enumerate(made_up_texts())]
    return rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed string").repartition(3)).cache()


def test_measurements_equal_direct_counts(ledger):
    expected = sorted(((i // 2 if i else -1, *counted(text or "").values()) for i, text in enumerate(made_up_texts())))
    got = sorted((-1 if r.doc_id is None else r.doc_id, *(r[m] for m in MEASURES)) for r in ledger.collect())
    assert got == expected


def test_bits_and_verdict(ledger):
    for row in judge(ledger).collect():
        failed = {name for bit, (name, _) in enumerate(RULES) if row.failed >> bit & 1}
        assert ("few_words" in failed) == (row.n_words < 10)
        assert ("repeated_windows" in failed) == (100 * row.n_repeat_words > 20 * row.n_words)
        assert row.base_failed == bool(failed & {"few_words", "repeated_windows"})
        assert row.kept == (not failed)  # the policy in force forgives nothing
        assert row.version == POLICIES[-1].version


def test_policy_forgives_counted_failures(spark):
    rows = [(0,), (mask("capitals"),), (mask("capitals", "long_words"),), (mask("few_words"),)]
    mild = Policy("mild", mask("few_words"), mask("capitals", "long_words"), allowed=1)
    kept = spark.createDataFrame(rows, "failed long").select(mild.keeps(F.col("failed"))).collect()
    assert [r[0] for r in kept] == [True, True, False, False]


def test_ablations_equal_a_second_judgement(ledger):
    """Leaving a rule out by its bits gives what a policy without the rule gives."""
    found = {(r.version, r.rule): r for r in ablations(ledger).collect()}
    failures = [r.failed for r in ledger.collect()]
    for policy in POLICIES:
        for name, _ in RULES:
            bit = mask(name)
            if not bit & (policy.never | policy.counted):
                assert (policy.version, name) not in found
                continue
            keeps = lambda f: not f & policy.never and (f & policy.counted).bit_count() <= policy.allowed
            row = found[policy.version, name]
            assert row.failing == sum(bool(f & bit) for f in failures)
            assert row.kept == sum(map(keeps, failures))
            assert row.regained == sum(keeps(f & ~bit) and not keeps(f) for f in failures)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judge(rule_ledger(empty)).count() == 0
    assert ablations(rule_ledger(empty), (BASE,)).count() == 0
