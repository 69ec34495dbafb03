"""Store jobs and the card table's history against plain loops over the decoded records."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retailflow.operators.sequences import with_group_start, with_next_row
from retailflow.plans import purchases as P
from retailflow.plans import shares, stores, topics
from retailflow.sources.tables import read_table
from tests import models
from tests.test_customer_jobs import naive

PAUSE = dt.timedelta(minutes=18)


def once(spark, folder):
    """Decoded purchases, each with its lowest seq and the arrival of that delivery."""
    found = {}
    for r in sorted(read_table(spark, folder, "purchase_log").collect(), key=lambda r: r.seq):
        reason, rec = models.decode(r.value)
        if not reason:
            found.setdefault(tuple(rec[f] for f in models.FIELDS), (r.seq, naive(r.arrived_at), rec))
    return list(found.values())


def plain_visits(spark, folder):
    by_visitor = defaultdict(list)
    for seq, _, rec in once(spark, folder):
        who = tuple(rec[f] for f in ("customerId", "creditCardNumber", "storeId"))
        if None not in (*who, rec["purchaseDate"]):
            by_visitor[who].append((rec["purchaseDate"], seq, rec))
    out = []
    for own in by_visitor.values():
        own.sort(key=lambda x: x[:2])
        for i, row in enumerate(own):
            if i == 0 or row[0] - own[i - 1][0] > PAUSE:
                out.append([])
            out[-1].append(row)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_store_days_equal_plain_sums(spark, request, which):
    folder = request.getfixturevalue(which)
    days = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for _, arrived, rec in once(spark, folder):
        if at := rec["purchaseDate"]:
            late = arrived >= dt.datetime.combine(at.date(), dt.time()) + dt.timedelta(days=1, minutes=15)
            day = days[rec["storeId"], at.date()]
            day[2 * late] += 1
            day[2 * late + 1] += rec["price"] * rec["quantity"]
    got = {(r.storeId, r.day): list(r)[2:] for r in stores.store_day_close_job(spark, folder).collect()}
    assert got.keys() == days.keys() and all(got[k] == pytest.approx(v, nan_ok=True) for k, v in days.items())
    assert any(v[2] for v in days.values())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_visits_and_pairs_equal_plain_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    visits = plain_visits(spark, folder)
    want = {
        min(s for _, s, _ in v): (v[0][2]["customerId"], v[0][2]["storeId"], models.mask(v[0][2]["creditCardNumber"]), v[0][0], v[-1][0], len(v), sum(r["price"] * r["quantity"] for *_, r in v))
        for v in visits
    }
    got = {r.visitId: tuple(map(naive, r))[1:] for r in stores.store_visits_job(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k][:6] == v[:6] and got[k][6] == pytest.approx(v[6], nan_ok=True) for k, v in want.items())

    held = [sorted({r["itemPurchased"] for *_, r in v if r["itemPurchased"] is not None}, key=str.encode) for v in visits]
    alone, both = Counter(i for items in held for i in items), Counter(p for items in held for p in combinations(items, 2))
    pairs = {(a, b, n, alone[a], alone[b]) for (a, b), n in both.items()}
    assert {tuple(r) for r in stores.item_pairs_job(spark, folder).collect()} == pairs
    assert {tuple(r) for r in stores.item_pairs(stores.visit_purchases(stores.accepted_once(stores.decoded_arrivals(read_table(spark, folder, "purchase_log")))), 1).collect()} == pairs


@pytest.mark.parametrize("slices", [1, 2, 5, 50])
def test_groups_go_on_across_slices(spark, slices):
    """Made-up times: ties, pauses of exactly the limit, and one group over all slices."""
    minutes = {"a": [0, 0, 18, 36, 36, 55, 200, 201], "b": list(range(0, 400, 15)), "c": [7], "d": [0, 100, 101, 300, 318, 337]}
    start = dt.datetime(2026, 1, 5)
    rows = [(k, start + dt.timedelta(minutes=m)) for k, own in minutes.items() for m in own]
    want = []
    for k, own in minutes.items():
        for i, m in enumerate(own):
            begun = m if i == 0 or m - own[i - 1] > 18 else begun
            want.append((k, m, begun))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz").withColumn("t", F.col("t").cast("timestamp"))
    got = with_group_start(df, ["k"], "t", 18 * 60, "begun", slices).select("k", *[((F.unix_micros(c) - F.unix_micros(F.lit("2026-01-05").cast("timestamp"))) / 60e6).cast("int") for c in ("t", "begun")])
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("slices", [1, 3, 20])
def test_next_rows_do_not_depend_on_slices(spark, slices):
    rows = [("a", i) for i in (1, 2, 2, 5, 9, 40)] + [("b", 3)] + [("c", i) for i in range(0, 60, 20)]
    got = with_next_row(spark.createDataFrame(rows, "k string, n long"), "k", "n", F.col("n"), "next", slices)
    own = sorted(set(rows))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((k, n, min((m for j, m in own if j == k and m > n), default=None)) for k, n in own), key=str)


def test_last_boards_equal_the_overall_ones(spark, odd):
    boards = shares.leaderboard_daily_job(spark, odd)
    last = boards.where(F.col("day") == boards.agg(F.max("day")).first()[0]).select("industry", "rank", "symbol", "shares")
    assert sorted(map(tuple, last.collect()), key=str) == sorted(map(tuple, shares.share_leaderboard_job(spark, odd).collect()), key=str)


def test_history_holds_the_table_as_of_any_record(spark, odd):
    changelog = read_table(spark, odd, "joined_purchase_log")
    history, rejects = topics.card_history(changelog)
    history = history.cache()
    same = lambda a, b: a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    columns = ["key", "seq", *models.FIELDS]
    assert same(history.where("nextSeq is null").select(columns), P.restore_table(changelog)[0])
    middle = changelog.select(F.expr("percentile_disc(0.4) within group (order by seq)")).first()[0]
    then = history.where((F.col("seq") <= middle) & (F.col("nextSeq").isNull() | (F.col("nextSeq") > middle)))
    assert same(then.select(columns), P.restore_table(changelog.where(F.col("seq") <= middle))[0])
    assert rejects.columns == ["seq", "reason"] and rejects.where("reason = 'empty'").join(changelog.where("value is null"), "seq").isEmpty()
