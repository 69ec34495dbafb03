"""Streams equal batches, also across a stop and restart."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest

from retailflow.plans import purchases as P
from retailflow.plans import text as X
from retailflow.sources.tables import read_table, table_path
from retailflow.sources.topics import read_output
from retailflow.streaming import jobs as J


def _split(src_file, dest, parts, order="seq"):
    """Write a table as ``parts`` files in ``order``, oldest file first."""
    table = pq.read_table(src_file).sort_by(order)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        t = time.time() - 1000 + i * 10
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def _stage(scratch, name):
    d = os.path.join(scratch, f"{name}-{time.time_ns()}")
    os.makedirs(d)
    return d


def _run_in_two_steps(scratch, table_file, runner, spark, parts=4):
    """Run a job over the first files, stop, add the rest, run again."""
    base = _stage(scratch, "stream")
    staging = os.path.join(base, "staging")
    src = os.path.join(base, "src")
    out = os.path.join(base, "out")
    ckpt = os.path.join(base, "ckpt")
    os.makedirs(src)
    files = _split(table_file, staging, parts)
    for f in files[: parts // 2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    runner(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for f in files[parts // 2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    runner(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A third run with nothing new adds nothing.
    runner(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    return out


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_ingest_stream_equals_batch(spark, scratch, odd):
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_log"), J.run_purchase_ingest, spark)
    streamed = read_output(spark, out)
    batch = P.ingest(read_table(spark, odd, "purchase_log"))
    cols = batch.columns
    assert _rows(streamed.select(cols), cols) == _rows(batch, cols)


def test_fanout_stream_equals_batch(spark, scratch, odd):
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_log"), J.run_purchase_fanout, spark)
    cols = ["topic", "key", "value", "seq", "reason"]
    assert _rows(read_output(spark, out).select(cols), cols) == _rows(P.fanout(read_table(spark, odd, "purchase_log")), cols)


def test_text_stream_equals_batch(spark, scratch, odd):
    out = _run_in_two_steps(scratch, table_path(odd, "text_log"), J.run_text_banner, spark)
    cols = ["topic", "key", "value", "seq", "reason"]
    streamed = read_output(spark, out).select(cols)
    text = read_table(spark, odd, "text_log")
    assert _rows(streamed, cols) == _rows(X.banner_rows(text, audit=True), cols)
    audit = _rows(read_output(spark, out, "audit").selectExpr("seq", "value AS line"), ["seq", "line"])
    assert audit == _rows(X.audit_lines(text), ["seq", "line"])


def test_export_and_routing_streams(spark, scratch, odd):
    cols = ["topic", "key", "value", "seq"]
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_rows"), J.run_purchase_export, spark)
    assert _rows(read_output(spark, out).select(cols), cols) == _rows(P.export(read_table(spark, odd, "purchase_rows")), cols)
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_log"), J.run_reward_routing, spark)
    cols = cols + ["reason"]
    assert _rows(read_output(spark, out).select(cols), cols) == _rows(P.reward_routing(read_table(spark, odd, "purchase_log")), cols)


def test_loyalty_stream_equals_batch_across_restart(spark, scratch, odd):
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_log"), J.run_loyalty_totals, spark)
    cols = ["topic", "key", "value", "seq", "reason"]
    streamed = _rows(read_output(spark, out).select(cols), cols)
    batch = _rows(P.loyalty_totals(read_table(spark, odd, "purchase_log")), cols)
    assert len(streamed) == len(batch)
    assert streamed == batch


def test_department_stream_restores_table(spark, scratch, odd):
    out = _run_in_two_steps(scratch, table_path(odd, "purchase_log"), J.run_department_latest, spark)
    changes = read_output(spark, out, "joined_purchase")
    table, rejects = P.restore_table(changes.select("key", "seq", "value"))
    assert rejects.count() == 0
    direct = P.department_table(read_table(spark, odd, "purchase_log"))
    cols = table.columns
    assert _rows(table, cols) == _rows(direct.select(cols), cols)


from retailflow.operators import rankings as R
from retailflow.plans import shares as S
from retailflow.sources.versions import append_batch, read_batches, read_latest_version
from retailflow.streaming import tables as ST


def _two_step_dirs(scratch, table_file, parts=4):
    base = _stage(scratch, "table-stream")
    staging, src = os.path.join(base, "staging"), os.path.join(base, "src")
    os.makedirs(src)
    files = _split(table_file, staging, parts)
    return base, src, files


def _feed(files, src, upto, start=0):
    for f in files[start:upto]:
        os.link(f, os.path.join(src, os.path.basename(f)))


@pytest.mark.parametrize("withdrawals", [False, True])
def test_leaderboard_stream_equals_batch(spark, scratch, odd, withdrawals):
    base, src, files = _two_step_dirs(scratch, table_path(odd, "share_ticks"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _feed(files, src, 2)
    ST.run_share_leaderboard(spark, src, out, ckpt, max_files_per_trigger=1, withdrawals=withdrawals).awaitTermination()
    _feed(files, src, 4, 2)
    ST.run_share_leaderboard(spark, src, out, ckpt, max_files_per_trigger=1, withdrawals=withdrawals).awaitTermination()
    cols = ["industry", "rank", "symbol", "shares"]
    got = _rows(read_latest_version(spark, os.path.join(out, "ranking")), cols)
    batch = S.top_k_updates(spark, odd) if withdrawals else S.share_leaderboard_job(spark, odd)
    assert got == _rows(batch, cols)
    snaps = _rows(read_latest_version(spark, os.path.join(out, "snapshots")), ["industry", "ranking"])
    exp = _rows(R.snapshot_json(batch), ["industry", "ranking"])
    assert snaps == exp


def test_latest_table_stream_equals_batch(spark, scratch, odd):
    base, src, files = _two_step_dirs(scratch, table_path(odd, "purchase_rows"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _feed(files, src, 2)
    ST.run_latest_purchase_table(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(files, src, 4, 2)
    ST.run_latest_purchase_table(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = ST.read_latest_table(spark, out)
    exp = P.latest_purchase_per_card(spark, odd)
    assert _rows(got, exp.columns) == _rows(exp, exp.columns)


def test_changelog_latest_stream(spark, scratch, odd):
    base, src, files = _two_step_dirs(scratch, table_path(odd, "purchase_log"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _feed(files, src, 4)
    ST.run_changelog_latest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    changes = read_batches(spark, os.path.join(out, "changes"))
    rows = changes.collect()
    from collections import Counter
    assert max(Counter((r.batch_id, r.key) for r in rows).values()) == 1
    assert len({r.batch_id for r in rows}) == 4
    every = P.accepted(P.department_changelog(read_table(spark, odd, "purchase_log")))
    newest = every.groupBy("key").agg({"seq": "max"}).collect()
    got_seqs = {r.seq for r in rows}
    # The last change of every key is always published.
    assert {r["max(seq)"] for r in newest} <= got_seqs


def test_loyalty_resume_stream_equals_batch(spark, scratch, odd):
    balances = read_table(spark, odd, "reward_balances")
    base, src, files = _two_step_dirs(scratch, table_path(odd, "purchase_rows"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _feed(files, src, 2)
    J.run_loyalty_resume(spark, src, balances, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(files, src, 4, 2)
    J.run_loyalty_resume(spark, src, balances, out, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["seq", "customerId", "currentRewardPoints", "totalRewardPoints"]
    streamed = _rows(spark.read.parquet(out).select(cols), cols)
    batch_rows, batch_bal = P.resume_loyalty(read_table(spark, odd, "purchase_rows"), balances)
    assert streamed == _rows(batch_rows, cols)
    bal_cols = ["customerId", "totalRewardPoints"]
    assert _rows(J.read_new_balances(spark, out, balances), bal_cols) == _rows(batch_bal, bal_cols)


def test_runner_checkpoints_under_the_session_folder(spark, scratch, small):
    base = _stage(scratch, "default-ckpt")
    src, out = os.path.join(base, "src"), os.path.join(base, "out")
    _split(table_path(small, "text_log"), src, 1)
    J.run_text_banner(spark, src, out).awaitTermination()
    root = spark.conf.get("spark.checkpoint.dir")
    assert any(n.startswith("text_banner-") for n in os.listdir(root))
    assert read_output(spark, out, "out-topic").count() == read_table(spark, small, "text_log").filter("value IS NOT NULL").count()


def test_a_second_output_gets_its_own_checkpoint(spark, scratch, small):
    base = _stage(scratch, "two-outputs")
    for name in ("a", "b"):
        src, out = os.path.join(base, name, "src"), os.path.join(base, name, "out")
        _split(table_path(small, "text_log"), src, 1)
        J.run_text_banner(spark, src, out).awaitTermination()
        assert read_output(spark, out, "out-topic").count() > 0


def test_retried_batches_and_empty_versions(spark, scratch):
    out = os.path.join(_stage(scratch, "retries"), "board")
    one, none = spark.range(3), spark.range(0)
    for batch, rows in ((0, one), (1, one), (1, one)):
        append_batch(rows, out, batch)
    assert read_batches(spark, out).count() == 6 and read_latest_version(spark, out).count() == 3
    append_batch(none, out, 2)
    assert read_latest_version(spark, out).count() == 0
