"""Generic routing, merging, repartitioning, audit and strict decoding."""

import pytest
from pyspark.sql import functions as F

from retailflow.operators.audit import with_printer_line, with_trace
from retailflow.operators.routing import branch, merge_streams, repartition_by_key
from retailflow.sources.decode import decode_purchases, fail_on_reject


def test_branch_takes_first_match_and_drops_the_rest(spark):
    df = spark.createDataFrame([(1, 60), (2, 50), (3, 10), (4, None)], "seq int, pts int")
    out = branch(df, [("high", F.col("pts") >= 50), ("mid", F.col("pts") >= 20), ("low", F.col("pts") < 20)])
    assert {r.seq: r.branch for r in out.collect()} == {1: "high", 2: "high", 3: "low"}


def test_merge_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "seq int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, seq int")
    assert merge_streams(a, b).count() == 3


def test_repartition_keeps_keys_together(spark):
    df = spark.createDataFrame([(i, f"k{i % 5}") for i in range(200)], "seq int, key string")
    out = repartition_by_key(df, "key", 4)
    placed = out.withColumn("p", F.spark_partition_id()).groupBy("key").agg(F.countDistinct("p").alias("n"))
    assert all(r.n == 1 for r in placed.collect())
    assert out.count() == 200


def test_trace_lines(spark):
    rows = spark.createDataFrame([("patterns", None, "{}", 1)], "topic string, key string, value string, seq long")
    assert with_trace(rows).first().line == "[patterns]: null, {}"
    assert with_printer_line(rows, "p").first().line == "[p] Key [null] Value[{}]"


def test_fail_on_reject_stops_without_payload(spark):
    # Made-up card number for the test.
    df = spark.createDataFrame([(1, '{"creditCardNumber":"1111-2222-3333-4444"}'), (2, "{bad")], "seq long, value string")
    with pytest.raises(Exception) as err:
        fail_on_reject(decode_purchases(df)).collect()
    assert "seq 2: malformed" in str(err.value)
    assert "1111-2222" not in str(err.value)
    ok = spark.createDataFrame([(1, '{"quantity":1}')], "seq long, value string")
    assert fail_on_reject(decode_purchases(ok)).count() == 1


def test_running_total_matches_brute_force(spark):
    import random
    from collections import defaultdict

    from retailflow.operators.running import running_total

    rnd = random.Random(11)
    rows = []
    for seq in range(1, 1501):
        # A third of the rows share one hot key; some keys and values are null.
        name = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", None, "c", ""])
        rows.append((seq * 7, name, rnd.choice([1, 2]), rnd.choice([None, 1, 5, -3, 10]), False))
    rows.append((None, "hot", 1, 100, True))
    rows.append((None, None, 2, 7, True))
    df = spark.createDataFrame(rows, "seq long, name string, grp int, v int, lead boolean").repartition(5)
    totals = defaultdict(int)
    expected = {}
    for seq, name, grp, v, lead in sorted(rows, key=lambda r: (not r[4], r[0] or 0)):
        totals[(name, grp)] += v or 0
        if seq is not None:
            expected[seq] = totals[(name, grp)]
    for slices in (1, 15, 200):
        out = running_total(df, ["name", "grp"], "seq", "v", "t", leading="lead", slices=slices)
        got = {r.seq: r.t for r in out.filter("seq IS NOT NULL").collect()}
        assert got == expected, slices


def test_running_total_spreads_only_keys_with_many_rows(spark):
    from retailflow.operators.running import running_total
    from retailflow.operators.slices import crowded

    # Every other row has no name, the rest have 500 names in turn.
    names = [None if seq % 2 else f"n{seq % 1000}" for seq in range(4000)]
    df = spark.createDataFrame(list(enumerate(names)), "seq long, name string").withColumn("v", F.lit(1))
    spread = {r.name for r in df.where(crowded(df, ["name"], 4)).select("name").distinct().collect()}
    assert None in spread and len(spread) < 50

    seen, expected = {}, []
    for name in names:
        seen[name] = seen.get(name, 0) + 1
        expected.append(seen[name])
    out = running_total(df, "name", "seq", "v", "t", slices=4)
    assert [r.t for r in out.orderBy("seq").collect()] == expected

    # Without a key to spread, the rows themselves are all that is exchanged.
    rare = running_total(df.withColumn("name", F.col("seq").cast("string")), "name", "seq", "v", "t", slices=4)
    assert rare._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize("nulls", [True, False])
def test_running_total_returns_rows_as_they_were(spark, nulls):
    from retailflow.operators.running import running_total

    # Null and empty names, a row that comes twice and a missing value.
    rows = [(1, "", 5), (2, "", 1), (2, "", 1), (3, "a", None), (4, "a", 2)] + [(5, None, 7), (6, None, 1)] * nulls
    totals = [5, 6, 7, 0, 2, 7, 8]
    df = spark.createDataFrame(rows, f"seq long, name string{'' if nulls else ' NOT NULL'}, v int")
    for slices in (1, 3):
        out = running_total(df, "name", "seq", "v", "t", slices=slices)
        assert out.columns == ["seq", "name", "v", "t"]
        assert sorted(out.collect(), key=lambda r: (r.seq, r.t)) == [(*r, t) for r, t in zip(rows, totals)]
    assert running_total(df.where("seq < 0"), "name", "seq", "v", "t").collect() == []
