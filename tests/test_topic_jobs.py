"""Merged topics, compacted changelogs and audit lines."""

import pytest
from pyspark.sql import functions as F

from retailflow.operators.numbering import number_rows
from retailflow.plans import purchases as P
from retailflow.plans import topics as T
from retailflow.sources.tables import read_table
from tests import models
from tests.test_customer_jobs import naive


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_places_have_no_gaps(spark, slices):
    """Ties, one outlier and repeated rows."""
    rows = [(t, k) for t in (5, 5, 5, 1, 10**12, 7, 7, 3) for k in ("b", "a")] * 2
    got = number_rows(spark.createDataFrame(rows, "t long, k string").repartition(4), ["t", "k"], "place", slices).collect()
    assert sorted(map(tuple, got)) == [(i, *row) for i, row in enumerate(sorted(rows), 1)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_equals_sorting_all_records(spark, request, which):
    folder = request.getfixturevalue(which)
    rows, rejected = [], []
    for topic, table in (("transactions", "purchase_log"), ("joined_purchase", "joined_purchase_log")):
        for r in read_table(spark, folder, table).collect():
            reason, rec = models.decode(r.value)
            reason = reason or ("null_card" if rec["creditCardNumber"] is None else None)
            if reason:
                rejected.append((topic, r.seq, reason))
                continue
            place = (r.partition, r.offset) if topic == "transactions" else (0, 0)
            rec["creditCardNumber"] = models.mask(rec["creditCardNumber"])
            rows.append(((r.arrived_at, topic, *place, r.seq), (topic, r.seq, *(rec[f] for f in models.FIELDS))))
    expected = [(i, *row) for i, (_, row) in enumerate(sorted(rows, key=lambda r: r[0]), 1)]
    got = sorted(tuple(map(naive, r)) for r in T.purchase_merge_job(spark, folder).collect())
    assert got == expected
    decoded = T.decoded_topics(transactions=read_table(spark, folder, "purchase_log"), joined_purchase=read_table(spark, folder, "joined_purchase_log"))
    assert sorted(map(tuple, T.merge_rejects(decoded).collect())) == sorted(rejected)


def test_compacted_changelog_restores_the_same_table(spark, odd):
    changelog = read_table(spark, odd, "joined_purchase_log")
    compact = T.compact_changelog(changelog)
    assert compact.count() < changelog.distinct().count()
    same = lambda a, b: a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    assert same(T.compact_changelog(compact), compact)
    assert same(P.restore_table(compact)[0], P.restore_table(changelog)[0])
    # A run a day later reads the last result and what arrived since.
    last = changelog.agg(F.max("arrived_at")).first()[0]
    later = changelog.where(F.col("arrived_at") > F.lit(last) - F.expr("INTERVAL 40 HOURS"))
    earlier = T.compact_changelog(changelog.where(F.col("arrived_at") <= F.lit(last) - F.expr("INTERVAL 40 HOURS")))
    assert same(T.compact_changelog(earlier.drop("part").unionByName(later)), compact)


def test_audit_lines_follow_the_routed_records(spark, odd):
    records = {(r.seq, r.topic): f"[{r.topic}]: {r.key}, {r.value}" for r in P.reward_routing_job(spark, odd).collect()}
    lines = T.routing_audit_job(spark, odd).collect()
    assert len(lines) == len(records) and {(r.seq, r.topic): r.line for r in lines} == records
