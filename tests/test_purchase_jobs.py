"""Purchase jobs against hand-worked sequences and brute-force models."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retailflow.plans import purchases as P
from retailflow.schemas import PURCHASE_ROW
from retailflow.sources.tables import read_table
from tests import models

# Made-up purchases; dates decrease with seq so ordering by time would fail.
SEQUENCE = [
    (1, "Ada", "Lee", "C1", "0000-1111-2222-0001", "Tools", 2, 24.99),
    (2, "Ada", "Lee", "C1", "0000-1111-2222-0001", "BOOKS", 2, 25.00),
    (3, "Bo", "Kim", "C2", "9999-8888-7777-0001", "tools", 1, 4.00),
    (4, "Ada", "Lee", "C1", "0000-1111-2222-0002", "Coffee", 1, 3.50),
    (5, None, "Kim", "C3", "0000111122223333", "Books", 3, 16.67),
    (6, "Bo", "Kim", "C2", "9999-8888-7777-0001", "Books & Tools", 4, 295.00),
]


@pytest.fixture(scope="module")
def rows(spark):
    base = dt.datetime(2026, 3, 10, 12, 0, 0)
    data = [
        (s, f, l, c, card, "Item", dept, "7", q, p, base - dt.timedelta(minutes=s), "97001", "100001")
        for s, f, l, c, card, dept, q, p in SEQUENCE
    ]
    return spark.createDataFrame(data, PURCHASE_ROW)


@pytest.fixture(scope="module")
def log(spark, rows):
    """The same purchases as transactions-topic JSON records."""
    value = P.purchase_json()
    return rows.select(
        "seq", F.lit("transactions").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(None).cast("string").alias("key"), value.alias("value"), F.col("purchaseDate").alias("arrived_at"),
    )


def test_running_totals_follow_arrival(rows):
    got = {r.seq: (r.customerId, r.currentRewardPoints, r.totalRewardPoints)
           for r in P.running_rewards_of(rows).collect()}
    assert got == {
        1: ("Lee,Ada", 49, 49), 2: ("Lee,Ada", 50, 99), 3: ("Kim,Bo", 4, 4),
        4: ("Lee,Ada", 3, 102), 5: ("Kim,null", 50, 50), 6: ("Kim,Bo", 1180, 1184),
    }


def test_running_totals_split_hot_keys(rows):
    plain = sorted(P.running_rewards_of(rows).collect())
    split = sorted(P.running_rewards_of(rows, slices=3).collect())
    assert split == plain


def test_tiers_and_departments(rows):
    from retailflow.operators.projections import purchase_rewards, reward_tiers
    from retailflow.operators.routing import department_split
    tiers = {r.seq: r.tier for r in reward_tiers(purchase_rewards(rows)).collect()}
    assert tiers == {1: "low", 2: "high", 3: "low", 4: "low", 5: "high", 6: "high"}
    branches = {r.seq: r.branch for r in department_split(rows).collect()}
    assert branches == {1: "tools", 3: "tools", 2: "books", 5: "books"}


def test_latest_per_card_lets_other_customers_replace(rows):
    table = {r.key: r.seq for r in P.latest_purchase_table(rows).collect()}
    assert table == {"xxxx-xxxx-xxxx-0001": 3, "xxxx": 5}


def test_fanout_counts(log):
    out = P.accepted(P.fanout(log)).collect()
    assert len(out) == 18
    assert Counter(r.topic for r in out) == {"purchases": 6, "patterns": 6, "rewards": 6}


def test_routing_counts(log):
    out = P.accepted(P.reward_routing(log)).collect()
    assert len(out) == 24
    c = Counter(r.topic for r in out)
    assert c["high-points-topic"] == 3 and c["low-points-topic"] == 3
    assert all(r.key and r.key.startswith("xxxx") for r in out)


def test_loyalty_counts_and_totals(log):
    out = P.accepted(P.loyalty_totals(log)).collect()
    assert len(out) == 24
    rewards = [r for r in out if r.topic == "rewards"]
    assert len(rewards) == 12
    running = {r.seq: json.loads(r.value)["totalRewardPoints"] for r in rewards if r.key is not None}
    assert running == {1: 49, 2: 99, 3: 4, 4: 102, 5: 50, 6: 1184}


def test_department_changelog_rows(log):
    out = P.accepted(P.department_changelog(log)).collect()
    assert sorted(r.seq for r in out) == [1, 2, 3, 5]
    assert {r.topic for r in out} == {"joined_purchase"}


# --------------------------------------------------------------------------
# Brute-force models over a real table folder
# --------------------------------------------------------------------------


def _decoded(spark, folder):
    raw = read_table(spark, folder, "purchase_log").select("seq", "key", "value").collect()
    out = []
    for r in raw:
        reason, rec = models.decode(r.value)
        if reason is None and rec["creditCardNumber"] is None:
            reason = "null_card"
        out.append((r.seq, r.key, reason, rec))
    return out


def _reward(rec, total=None):
    pts = models.points(rec["price"], rec["quantity"])
    return {
        "customerId": models.name_key(rec["lastName"], rec["firstName"]),
        "purchaseTotal": rec["price"] * rec["quantity"],
        "totalRewardPoints": pts if total is None else total,
        "currentRewardPoints": pts,
        "daysFromLastPurchase": 0,
    }


def _pattern(rec):
    out = {"zipCode": rec["zipCode"], "item": rec["itemPurchased"],
           "date": models.format_date(rec["purchaseDate"]) if rec["purchaseDate"] else None,
           "amount": rec["price"] * rec["quantity"]}
    return {k: v for k, v in out.items() if v is not None}


def _check(got_rows, expected):
    got = defaultdict(list)
    for r in got_rows:
        got[(r.seq, r.topic)].append((r.key, json.loads(r.value)))
    assert got.keys() == expected.keys()
    for k, exp in expected.items():
        g = got[k]
        assert len(g) == len(exp), k
        for (gk, gv), (ek, ev) in zip(sorted(g, key=repr), sorted(exp, key=repr)):
            assert gk == ek, k
            assert models.same_json(gv, ev), (k, gv, ev)


def test_fanout_and_routing_match_model(spark, odd):
    dec = _decoded(spark, odd)
    fan, route = defaultdict(list), defaultdict(list)
    for seq, key, reason, rec in dec:
        if reason:
            continue
        m = models.mask(rec["creditCardNumber"])
        for k, store in ((key, fan), (m, route)):
            store[(seq, "purchases")].append((k, models.purchase_value(rec, m)))
            store[(seq, "patterns")].append((k, _pattern(rec)))
            store[(seq, "rewards")].append((k, _reward(rec)))
        tier = "high-points-topic" if models.points(rec["price"], rec["quantity"]) >= 50 else "low-points-topic"
        route[(seq, tier)].append((m, _reward(rec)))
    _check(P.purchase_fanout_job(spark, odd).collect(), fan)
    _check(P.reward_routing_job(spark, odd).collect(), route)
    rej = {r.seq: r.reason for r in P.rejects(P.fanout(P._log(spark, odd))).collect()}
    assert rej == {seq: reason for seq, _, reason, _ in dec if reason}


def test_loyalty_totals_match_model(spark, odd):
    dec = sorted(_decoded(spark, odd), key=lambda t: t[0])
    totals = Counter()
    exp = defaultdict(list)
    for seq, key, reason, rec in dec:
        if reason:
            continue
        name = models.name_key(rec["lastName"], rec["firstName"])
        totals[name] += models.points(rec["price"], rec["quantity"])
        m = models.mask(rec["creditCardNumber"])
        exp[(seq, "purchases")].append((key, models.purchase_value(rec, m)))
        exp[(seq, "patterns")].append((key, _pattern(rec)))
        exp[(seq, "rewards")].append((key, _reward(rec)))
        exp[(seq, "rewards")].append((m, _reward(rec, totals[name])))
    _check(P.loyalty_totals_job(spark, odd).collect(), exp)


def test_department_changelog_matches_model(spark, odd):
    exp = defaultdict(list)
    rejected = {}
    for seq, key, reason, rec in _decoded(spark, odd):
        if reason is None and rec["department"] is None:
            reason = "null_department"
        if reason:
            rejected[seq] = reason
            continue
        if rec["department"].lower() in ("tools", "books"):
            m = models.mask(rec["creditCardNumber"])
            exp[(seq, "joined_purchase")].append((m, models.purchase_value(rec, m)))
    _check(P.department_latest_job(spark, odd).collect(), exp)
    got_rej = {r.seq: r.reason for r in P.rejects(P.department_changelog(P._log(spark, odd))).collect()}
    assert got_rej == rejected


def test_export_matches_model(spark, odd):
    rows = read_table(spark, odd, "purchase_rows").collect()
    exp = {}
    for r in rows:
        rec = r.asDict()
        m = models.mask(rec["creditCardNumber"])
        exp[(r.seq, "purchases")] = [(m, models.purchase_value(rec, m))]
    _check(P.purchase_export_job(spark, odd).collect(), exp)
