"""Customer jobs against plain loops over the decoded records."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retailflow.operators.summaries import stop_points
from retailflow.plans import customers as C
from retailflow.schemas import PURCHASE_ROW
from retailflow.sources.tables import read_table
from tests import models


def naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def purchases(*rows):
    """Made-up purchases from (seq, account, card, department, minute of the day or None)."""
    day = dt.datetime(2026, 3, 10)
    return [
        (seq, "Ada", "Lee", account, card, f"{department} {seq}", department, "7", 1, 2.5, None if at is None else day + dt.timedelta(minutes=at), "97001", "S1")
        for seq, account, card, department, at in rows
    ]


def coffee_of(rows):
    """The coffee of each electronics purchase, by comparing all pairs."""
    found = {}
    for e in rows:
        fits = [
            (c[10], c[0]) for c in rows
            if c[6].lower() == "coffee" and None not in (e[3], e[4], e[10], c[10]) and c[3:5] == e[3:5] and dt.timedelta(0) <= e[10] - c[10] <= dt.timedelta(minutes=18)
        ]
        if e[6].lower() == "electronics" and fits:
            found[e[0]] = max(fits)[1]
    return found


def test_coffee_before_electronics(spark):
    rows = purchases(
        (1, "C1", "a", "Coffee", 0), (2, "C1", "a", "Electronics", 18), (3, "C1", "a", "ELECTRONICS", 18.01), (4, "C1", "b", "Electronics", 5),
        (5, "C1", "a", "coffee", 40), (6, "C1", "a", "Coffee", 40), (7, "C1", "a", "Electronics", 40), (8, "C1", "a", "Electronics", 39.9),
        (9, None, "a", "Coffee", 50), (10, None, "a", "Electronics", 51), (11, "C2", "a", "Coffee", None), (12, "C2", "a", "Electronics", None),
        (13, "C1", "a", "Electronics ", 41), (14, "C1", "a", "Electronics", 58),
    )
    got = {r.seq: r.coffeeSeq for r in C.coffee_pairs(spark.createDataFrame(rows, PURCHASE_ROW)).collect()}
    assert got == coffee_of(rows) == {2: 1, 7: 6, 14: 6}


def accepted(spark, folder, need_card=True):
    out = []
    for r in read_table(spark, folder, "purchase_log").collect():
        reason, rec = models.decode(r.value)
        if need_card and reason is None and rec["creditCardNumber"] is None:
            reason = "null_card"
        out.append((r, reason, rec))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coffee_job_equals_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.seq, *(rec[f] for f in models.FIELDS)) for r, reason, rec in accepted(spark, folder) if not reason]
    rows = [r for r in rows if r[6] and r[6].lower() in ("coffee", "electronics")]
    by_seq = {r[0]: r for r in rows}
    by_account = defaultdict(list)
    for r in rows:
        by_account[r[3]].append(r)
    expected = {seq: coffee for own in by_account.values() for seq, coffee in coffee_of(own).items()}
    got = C.coffee_electronics_job(spark, folder).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        own, coffee = by_seq[r.seq], by_seq[expected[r.seq]]
        assert (r.customerId, r.storeId, r.itemPurchased, naive(r.purchaseDate)) == (own[3], own[12], own[5], own[10])
        assert (r.coffeeSeq, r.coffeeItem, naive(r.coffeeDate)) == (coffee[0], coffee[5], coffee[10])


def test_dedup_equals_plain_grouping(spark, odd):
    groups = defaultdict(list)
    for r, reason, rec in accepted(spark, odd, need_card=False):
        if not reason:
            groups[tuple(rec[f] for f in models.FIELDS)].append(r.seq)
    got = C.purchase_dedup_job(spark, odd).collect()
    assert sorted(((min(s), *k, len(s)) for k, s in groups.items()), key=repr) == sorted((tuple(map(naive, r)) for r in got), key=repr)
    assert any(r.deliveries > 1 for r in got)


def test_delivering_all_again_doubles_deliveries(spark, odd):
    rows = C.split_rejects(C.decode_purchases(read_table(spark, odd, "purchase_log")))[0]
    once = C.unique_purchases(rows)
    again = C.unique_purchases(rows.unionByName(rows.withColumn("seq", F.col("seq") + 10**9)))
    same = once.withColumn("deliveries", F.col("deliveries") * 2)
    assert same.exceptAll(again).count() == again.exceptAll(same).count() == 0


def plain_report(rows, block=None):
    """Stop points by walking through each partition; rows are (topic, partition, offset, seq, reason)."""
    parts = defaultdict(list)
    for r in rows:
        parts[r[:2]].append(r[2:])
    out = []
    for key, own in parts.items():
        offsets = {o for o, _, _ in own}
        bad = sorted(r for r in own if r[2])
        stop = bad[0] if bad else (None, None, None)
        waiting = sum(o >= stop[0] for o, _, _ in own) if bad else 0
        out.append((*key, len(own), min(offsets), max(offsets), max(offsets) - min(offsets) + 1 - len(offsets), len(bad), stop[0], stop[2], waiting))
    return sorted(out)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_stop_points(spark, block):
    rows = [("t", 0, o, 100 - o, None) for o in (2, 3, 3, 5, 9, 11)] + [("t", 0, 5, 7, "late"), ("t", 0, 5, 6, "early"), ("t", 0, 10, 1, "empty")]
    rows += [("t", 1, o, o, None) for o in range(4)] + [("u", 0, 7, 1, "malformed")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, seq long, reason string")
    got = stop_points(df, ["topic", "partition"], "offset", "seq", "reason", block)
    assert sorted(map(tuple, got.collect())) == plain_report(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_topic_check_equals_plain_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.topic, r.partition, r.offset, r.seq, reason) for r, reason, _ in accepted(spark, folder)]
    assert sorted(map(tuple, C.topic_check_job(spark, folder).collect())) == plain_report(rows)


def test_stopping_names_place_and_reason(spark):
    log = "seq long, topic string, partition int, offset long, key string, value string"
    value = '{"creditCardNumber": "0000-1111-2222-3333", "quantity": "x"}'  # a made-up card
    with pytest.raises(Exception, match="bad record in transactions partition 3 at offset 8: bad_quantity") as failed:
        C.stop_at_bad_records(C.topic_report(spark.createDataFrame([(1, "transactions", 3, 8, None, value)], log))).collect()
    assert "1111" not in str(failed.value)
    good = spark.createDataFrame([(1, "transactions", 3, 8, None, value.replace('"x"', "1"))], log)
    assert C.stop_at_bad_records(C.topic_report(good)).count() == 1


@pytest.mark.parametrize("slices", [1, 2, 7])
def test_recency_does_not_depend_on_slices(spark, odd, slices):
    rows = read_table(spark, odd, "purchase_rows")
    base = C.reward_recency(spark, odd)
    assert C.rewards_with_recency(rows, slices).exceptAll(base).count() == 0
    days = [r[0] for r in base.select("daysFromLastPurchase").collect() if r[0] is not None]
    assert min(days) >= 0 and not math.isnan(sum(days)) and len(Counter(days)) > 1
