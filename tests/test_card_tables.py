"""Tables kept by streams: restarts, repeated deliveries, and folding of old batches."""

import os

import pytest
from pyspark.sql import functions as F

from retailflow.plans import customers as C
from retailflow.plans import purchases as P
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.sources.tables import read_table, table_path
from retailflow.sources.versions import append_batch, fold_batches, live_batches, read_batches, read_latest_version, write_version
from retailflow.streaming import tables as ST
from tests import models
from tests.test_customer_jobs import naive
from tests.test_streaming import _feed, _rows, _two_step_dirs


def resumed(spark, folder):
    """The card table by applying one record after another."""
    table, last = {}, {}
    for r in read_table(spark, folder, "joined_purchase_log").collect():
        if r.key is not None and r.seq >= last.get(r.key, (r.seq,))[0]:
            last[r.key] = (r.seq, r.value)
    for key, (_, value) in last.items():
        reason, rec = models.decode(value)
        if value is not None and not reason:
            table[key] = ("changelog", *(rec[f] for f in models.FIELDS))
    log = read_table(spark, folder, "purchase_log").collect()
    for r in sorted(log, key=lambda r: (r.arrived_at, r.partition, r.offset, r.seq)):
        reason, rec = models.decode(r.value)
        if not reason and rec["creditCardNumber"] is not None and (rec["department"] or "").lower() in ("tools", "books"):
            card = models.mask(rec["creditCardNumber"])
            table[card] = ("purchases", *({**rec, "creditCardNumber": card}[f] for f in models.FIELDS))
    return sorted(((key, *row) for key, row in table.items()), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resume_equals_applying_each_record(spark, request, which):
    folder = request.getfixturevalue(which)
    got = P.department_resume_job(spark, folder)
    assert got.columns == ["key", "origin", *PURCHASE_FIELDS]
    rows = sorted((tuple(map(naive, r)) for r in got.collect()), key=repr)
    assert rows == resumed(spark, folder)
    assert {r[1] for r in rows} == {"changelog", "purchases"}


def test_merging_the_same_changes_again_changes_nothing(spark, odd):
    table, _ = P.restore_table(read_table(spark, odd, "joined_purchase_log"))
    changes = P.card_changes(read_table(spark, odd, "purchase_log")).where("reason is null")
    once, twice = P.merge_changes(table, changes), P.merge_changes(table, changes.unionByName(changes))
    assert _rows(once, once.columns) == _rows(twice, once.columns)


def test_department_table_survives_restart_and_folding(spark, scratch, odd):
    base, src, files = _two_step_dirs(scratch, table_path(odd, "purchase_log"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    changelog = read_table(spark, odd, "joined_purchase_log")
    run = lambda: ST.run_department_table(spark, src, out, ckpt, max_files_per_trigger=1, changelog=changelog).awaitTermination()
    _feed(files, src, 3)
    run()
    ST.fold_department_table(spark, out)
    assert len(live_batches(spark, os.path.join(out, "table"))) == 2
    _feed(files, src, 4, 3)
    run()
    expected = P.department_resume_job(spark, odd)
    cols = expected.columns
    assert _rows(ST.read_department_table(spark, out), cols) == _rows(expected, cols)
    every = P.accepted(P.department_changelog(read_table(spark, odd, "purchase_log")))
    assert _rows(read_batches(spark, os.path.join(out, P.JOINED)), every.columns) == _rows(every, every.columns)
    rejects = read_batches(spark, os.path.join(out, "rejects"))
    _, bad = P.restore_table(changelog)
    assert rejects.where("table = 'joined_purchase'").count() == bad.count()
    assert rejects.columns == ["table", "seq", "reason", "batch_id"]


def test_deliveries_are_recognised_after_a_restart(spark, scratch, odd):
    base, src, files = _two_step_dirs(scratch, table_path(odd, "purchase_log"), parts=3)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    run = lambda: ST.run_purchase_dedup(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(files, src, 3)
    run()
    once = C.purchase_dedup_job(spark, odd)
    assert _rows(ST.read_unique_purchases(spark, out), once.columns) == _rows(once, once.columns)
    ST.fold_unique_purchases(spark, out)
    for path in files:  # the whole input once more
        os.link(path, os.path.join(src, "again-" + os.path.basename(path)))
    run()
    twice = once.withColumn("deliveries", F.col("deliveries") * 2)
    assert _rows(ST.read_unique_purchases(spark, out), once.columns) == _rows(twice, once.columns)


def test_folded_batches_are_not_read_again(spark, scratch):
    path = os.path.join(scratch, "folding")
    for batch in range(5):
        append_batch(spark.range(batch, batch + 2), path, batch)
    before = sorted(r.id for r in read_batches(spark, path).collect())
    fold_batches(spark, path, lambda rows: rows)
    assert sorted(live_batches(spark, path)) == [3, 4]
    assert sorted(r.id for r in read_batches(spark, path).collect()) == before
    assert not any("batch_id=1" in f for f in read_batches(spark, path).inputFiles())
    append_batch(spark.range(9, 10), path, 4)  # a stream may write its newest batch again
    assert sorted(r.id for r in read_batches(spark, path).collect()) == [0, 1, 1, 2, 2, 3, 3, 4, 9]


def test_versions_replace_one_another(spark, scratch):
    path = os.path.join(scratch, "versions")
    for n in (3, 2):
        write_version(spark.range(n), path)
    assert read_latest_version(spark, path).count() == 2
