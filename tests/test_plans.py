"""Physical plans: built-in expressions only, one scan for fan-outs, pushdown."""

from itertools import pairwise

import pytest

from retailflow.plans import purchases as P
from retailflow.plans import shares as S
from retailflow.plans import text as X
from retailflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_QUERIES = [
    P.purchase_ingest_job, P.purchase_export_job, P.purchase_fanout_job, P.reward_routing_job,
    P.loyalty_totals_job, P.department_latest_job, P.latest_table_restore_job, P.loyalty_resume_job,
    P.mask_cards, P.purchase_patterns, P.purchase_rewards, P.reward_tiers, P.running_rewards,
    P.running_rewards_by_account, P.department_split, P.latest_purchase_per_card, P.key_by_customer_date,
    P.loyalty_balances_final, P.repartition_by_key, P.masked_key_collisions, P.table_changelog_latest,
    S.share_volume, S.share_leaderboard_job, S.top_k_keep_ties, S.top_k_shares_overall, S.top_k_updates,
    S.top_k_snapshot_export, S.snapshot_import_job, X.text_banner_job, X.trace_records, X.trace_lines_named,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_batch_plans(spark, small, query):
    plan = _plan(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fanout_scans_once_without_exchange(spark, small):
    raw = read_table(spark, small, "purchase_log")
    plan = _plan(P.accepted(P.reward_routing(raw)))
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan


def test_department_filter_reaches_no_payload_copies(spark, small):
    plan = _plan(P.department_latest_job(spark, small))
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("query", [P.running_rewards, P.running_rewards_by_account], ids=lambda q: q.__name__)
def test_running_totals_exchange_no_row_twice_in_a_row(spark, small, query):
    steps = _plan(query(spark, small)).splitlines()
    assert any("Exchange hashpartitioning" in step for step in steps)
    assert not any("Exchange" in above and "Exchange" in below for above, below in pairwise(steps))


def test_projection_pruned_at_scan(spark, small):
    plan = _plan(P.purchase_patterns(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "creditCardNumber" not in scan and "firstName" not in scan


def test_trade_filter_pushed_to_scan(spark, small):
    plan = _plan(S.share_volume(spark, small))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,trade)]" in plan
