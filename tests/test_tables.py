"""Latest-value tables, restore from a changelog, resumed balances."""

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retailflow.operators.tables import latest_by_key, shared_keys
from retailflow.plans import purchases as P
from retailflow.sources.tables import read_table
from tests import models


def test_latest_by_key_deletes_after_aggregating(spark):
    rows = [("a", 1, "v1"), ("a", 2, None), ("b", 1, "w1"), ("b", 3, "w3"), (None, 9, "x"), ("c", 2, None), ("c", 1, "c1")]
    df = spark.createDataFrame(rows, "key string, seq bigint, value string")
    got = {r.key: (r.seq, r.value) for r in latest_by_key(df, "key", "seq", deleted=F.col("value").isNull()).collect()}
    assert got == {"b": (3, "w3")}


def test_restore_matches_model(spark, odd):
    log = read_table(spark, odd, "joined_purchase_log")
    latest = {}
    for r in log.collect():
        if r.key is None:
            continue
        if r.key not in latest or r.seq > latest[r.key][0]:
            latest[r.key] = (r.seq, r.value)
    exp_rows, exp_rej = {}, {}
    for key, (seq, value) in latest.items():
        if value is None:
            continue
        reason, rec = models.decode(value)
        if reason:
            exp_rej[seq] = reason
        else:
            exp_rows[key] = (seq, rec)
    table, rej = P.restore_table(log)
    got = {r.key: r for r in table.collect()}
    assert got.keys() == exp_rows.keys()
    for k, (seq, rec) in exp_rows.items():
        assert got[k].seq == seq
        for f in models.FIELDS:
            assert got[k][f] == rec[f], (k, f)
    assert {r.seq: r.reason for r in rej.collect()} == exp_rej
    # Replaying the same changelog twice gives the same table.
    twice, _ = P.restore_table(log.unionByName(log))
    assert sorted(twice.collect()) == sorted(table.collect())


def test_replaying_the_changelog_gives_the_table(spark, odd):
    """The department changelog, restored, equals the table built directly."""
    log = P._log(spark, odd)
    changes = P.accepted(P.department_changelog(log))
    restored, rejects = P.restore_table(changes.select("key", "seq", "value"))
    assert rejects.count() == 0
    direct = P.department_table(log)
    cols = ["key", "seq"] + models.FIELDS
    assert sorted(restored.select(cols).collect()) == sorted(direct.select(cols).collect())


def test_resume_matches_model(spark, odd):
    rows = read_table(spark, odd, "purchase_rows").collect()
    bal = {r.customerId: r.totalRewardPoints for r in read_table(spark, odd, "reward_balances").collect()}
    totals = defaultdict(int)
    exp = {}
    for r in sorted(rows, key=lambda r: r.seq):
        if r.customerId is None:
            continue
        if r.customerId not in totals:
            totals[r.customerId] = bal.get(r.customerId, 0)
        pts = models.points(r.price, r.quantity)
        totals[r.customerId] += pts
        exp[r.seq] = (r.customerId, pts, totals[r.customerId])
    out, new_bal = P.resume_loyalty(read_table(spark, odd, "purchase_rows"), read_table(spark, odd, "reward_balances"))
    got = {r.seq: (r.customerId, r.currentRewardPoints, r.totalRewardPoints) for r in out.collect()}
    assert got == exp
    nb = {r.customerId: r.totalRewardPoints for r in new_bal.collect()}
    for cid, v in bal.items():
        assert nb[cid] == totals.get(cid, v)
    # Law: last total minus balance is the sum of the account's points.
    for cid, total in totals.items():
        assert nb[cid] == total
    # The hot-key path gives the same answer.
    split, _ = P.resume_loyalty(read_table(spark, odd, "purchase_rows"), read_table(spark, odd, "reward_balances"),
                                slices=7)
    assert {r.seq: (r.customerId, r.currentRewardPoints, r.totalRewardPoints) for r in split.collect()} == exp


def test_running_totals_split_equals_plain(spark, medium):
    rows = read_table(spark, medium, "purchase_rows")
    plain = sorted(P.running_rewards_of(rows).collect())
    split = sorted(P.running_rewards_of(rows, slices=16).collect())
    assert split == plain
    by_acct = sorted(P.running_rewards_by_account_of(rows).collect())
    by_acct_split = sorted(P.running_rewards_by_account_of(rows, slices=64).collect())
    assert by_acct == by_acct_split


def test_shared_keys(spark):
    rows = [("k1", "a"), ("k1", "b"), ("k1", None), ("k1", "a"), ("k2", "a"), ("k2", "a"), ("k3", None)]
    df = spark.createDataFrame(rows, "key string, owner string")
    got = {r.key: (r.accounts, r.purchases) for r in shared_keys(df, "key", "owner").collect()}
    assert got == {"k1": (2, 4)}


def test_key_by_customer_date(spark, odd):
    rows = {r.seq: r for r in read_table(spark, odd, "purchase_rows").collect()}
    for r in P.key_by_customer_date(spark, odd).collect():
        src = rows[r.seq]
        assert r.customerId == src.customerId and r.transactionDate == src.purchaseDate
        exp = {}
        if src.customerId is not None:
            exp["customerId"] = src.customerId
        if src.purchaseDate is not None:
            exp["transactionDate"] = models.format_date(src.purchaseDate)
        assert json.loads(r.key) == exp


def test_changelog_latest_per_batch(spark, odd):
    out = P.table_changelog_latest(spark, odd)
    rows = out.collect()
    keys = Counter((r.batch_start, r.key) for r in rows)
    assert max(keys.values()) == 1
    every = {r.seq for r in P.department_latest_job(spark, odd).collect()}
    assert {r.seq for r in rows} <= every
