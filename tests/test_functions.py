import math
import random

from pyspark.sql import functions as F

from retailflow.functions import banner, mask_card, name_key, reward_points
from retailflow.functions.text import printer_line, trace_line
from tests import models

MASK_CASES = [
    ("0000-1111-2222-3333", "xxxx-xxxx-xxxx-3333"),
    ("0000111122223333", "xxxx"),
    ("0000-111111-22222", "xxxx"),
    ("1-2-3-", "xxxx"),
    ("1-2-3--5", "xxxx-xxxx-xxxx-"),
    ("-1-2-3", "xxxx-xxxx-xxxx-3"),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"),
    ("1-2-3-456789", "xxxx-xxxx-xxxx-456789"),
    ("xxxx-xxxx-xxxx-3333", "xxxx-xxxx-xxxx-3333"),
    ("", "xxxx"),
    ("----", "xxxx"),
    ("1234 5678 9012 3456", "xxxx"),
]


def test_mask_golden(spark):
    df = spark.createDataFrame(MASK_CASES, "card string, expected string")
    got = df.select("expected", mask_card("card").alias("m")).collect()
    assert all(r.m == r.expected for r in got), [(r.expected, r.m) for r in got if r.m != r.expected]


def test_mask_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "card string")
    assert df.select(mask_card("card").alias("m")).first().m is None


def test_mask_matches_model_and_is_idempotent(spark):
    rnd = random.Random(7)
    alphabet = "0123456789-- x"
    cards = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 24))) for _ in range(400)]
    df = spark.createDataFrame([(c,) for c in cards], "card string")
    got = df.select("card", mask_card("card").alias("m"), mask_card(mask_card("card")).alias("mm")).collect()
    for r in got:
        assert r.m == models.mask(r.card)
        if r.m.endswith("-"):
            # An empty fourth group masks to a trailing dash, which a second
            # masking drops: the one card shape where masking is not idempotent.
            assert r.mm == "xxxx"
        else:
            assert r.mm == r.m
        # No more than the fourth group survives.
        assert r.m == "xxxx" or r.m.startswith("xxxx-xxxx-xxxx-")


def test_points_golden(spark):
    rows = [(4.35, 100, 434), (-1.9, 1, -1), (3e9, 1, 2147483647), (float("nan"), 1, 0),
            (-3e9, 1, -2147483648), (24.99, 2, 49), (25.0, 2, 50), (16.67, 3, 50)]
    df = spark.createDataFrame(rows, "price double, quantity int, expected int")
    got = df.select("expected", reward_points().alias("p")).collect()
    assert [r.p for r in got] == [r.expected for r in got]


def test_name_key(spark):
    df = spark.createDataFrame([("Ada", "Lee"), (None, "Kim"), ("Bo", None), (None, None)],
                               "firstName string, lastName string")
    got = [r.k for r in df.select(name_key().alias("k")).collect()]
    assert got == ["Lee,Ada", "Kim,null", "null,Bo", "null,null"]


def test_banner_full_case_mapping(spark):
    # Made-up text records for the test.
    rows = [("hello",), ("straße",), ("",), ("ﬁx ı i",), ("tab\there\n",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.b for r in df.select(banner("v").alias("b")).collect()]
    assert got[0] == "********HELLO***********"
    assert got[1] == "********STRASSE***********"
    assert got[2] == "*" * 19
    assert got[3] == "********FIX I I***********"
    assert got[4] == "********TAB\tHERE\n***********"
    for (v,), b in zip(rows, got):
        assert b[8:-11] == v.upper()


def test_trace_lines(spark):
    df = spark.createDataFrame([("k1", "v"), (None, "w"), ("k2", None)], "key string, value string")
    got = df.select(trace_line("key", "value").alias("a"), printer_line("key", "value", "src-topic").alias("b")).collect()
    assert [r.a for r in got] == ["[Prinitng data]: k1, v", "[Prinitng data]: null, w", "[Prinitng data]: k2, null"]
    assert [r.b for r in got] == [
        "[src-topic] Key [k1] Value[v]",
        "[src-topic] Key [null] Value[w]",
        "[src-topic] Key [k2] Value[null]",
    ]


def test_mask_reads_a_final_line_feed_as_part_of_the_card(spark):
    # Made-up card number.
    assert spark.createDataFrame([("1-2-3-\n",)], "c string").select(mask_card("c")).first()[0] == "xxxx-xxxx-xxxx-\n"
