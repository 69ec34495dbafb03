"""Personal data in odd and very long texts, against the patterns themselves. All data is made up for the test."""

import hashlib
import random
import re
import time

from retailflow.llm.personal_data import KINDS, Taken, added, find_personal_data, fit_on_sample, luhn, proposed, usual
from retailflow.llm.tables import keyed_text

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    r"[0-9](?:[\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def by_patterns(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    holds = (
        lambda m: True,
        lambda m: all(int(part) <= 255 for part in m[0].split(".")),
        lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)),
        lambda m: 9 <= len(digits(m)) <= 15,
    )
    return [(kind, *m.span()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if holds[kind](m)]


def test_usual_spans_equal_the_patterns():
    rng = random.Random(8)
    parts = ["a.b@c-d.org", "@", "x@y", ".", "1.2.3.4", "10.0.0.255", "256", "0001", "4111 1111 1111 1111", "-", " ", "+49 (30) 1234567", "+", "(", "é", "5500000000000004", "7"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert usual(text) == by_patterns(text), text


def test_counts_are_of_the_usual_form(spark):
    """Data in other forms is listed, and does not change the counts."""
    texts = {i: f"host 10.0.{i % 256}.7 called +49 30 {1234000 + i} or mail me{i}@mail.example" for i in range(300)}
    texts |= {300 + i: f"mail me{i} at mail dot example or host 10[.]0[.]{i}[.]7" for i in range(9)} | {400: None, 401: ""}
    rows = find_personal_data(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = by_patterns(texts[r.doc_id] or "")
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(k == own for k, *_ in spans) for own in range(len(KINDS))]
        usual_form = [f"{KINDS[k]}:{start}:{end}" for k, start, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(usual_form).encode()).hexdigest() and {*usual_form} <= {*r.spans.split(","), ""}
    assert any(r.doc_id >= 300 and r.spans for r in rows)


def test_long_runs_of_zeros():
    assert usual("0" * 5000 + "1.2.3.4") == [(1, 0, 5007)]
    assert usual("0" * 5000 + ".0.0.0") == [(1, 0, 5006)]


def test_time_grows_with_the_text(spark):
    """Log lines, signs without names and digit groups, 200 KB of each, take seconds."""
    lines = [(i, f"host 10.0.{i % 256}.7 called 555-123-{1000 + i} or mail me{i}@mail.example") for i in range(300)]
    model = fit_on_sample(keyed_text(spark.createDataFrame(lines, "doc_id long, text string")))
    assert model["trees"]
    for part in ("GET 10.1.2.3 from 10[.]4[.]5[.]6\n", " @b.c", "555-123-4567 ", "a@b.c ", "1"):
        text = part * (200_000 // len(part))
        began = time.process_time()
        known = usual(text)
        found = added(text, known, model)
        assert time.process_time() - began < 15
        taken = Taken(known)
        assert all(taken.free(start, end) for _, start, end in found)
        assert not part.startswith("555") or proposed(text)


def test_taken_equals_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        spans = [(0, s := rng.randrange(60), s + rng.randint(1, 6)) for _ in range(rng.randrange(8))]
        taken = Taken(spans)
        for _ in range(20):
            start = rng.randrange(60)
            end = start + rng.randint(1, 6)
            free = not any(start < e and end > s for _, s, e in spans)
            assert taken.free(start, end) == free
            if free:
                taken.take(start, end)
                spans.append((0, start, end))
