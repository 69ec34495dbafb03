"""Laws that hold whatever the data: masking, tiers, totals, partitioning."""

import json

from pyspark.sql import functions as F

from retailflow.plans import purchases as P
from retailflow.sources.tables import read_table


def test_no_output_holds_a_full_card(spark, odd):
    cards = {r.creditCardNumber for r in read_table(spark, odd, "purchase_rows").collect()}
    log = read_table(spark, odd, "purchase_log")
    for r in log.select("value").collect():
        if r.value and '"creditCardNumber":"' in r.value:
            cards.add(r.value.split('"creditCardNumber":"', 1)[1].split('"', 1)[0])
    full = {c for c in cards if c and c.count("-") >= 3 and not c.startswith("xxxx")}
    outputs = [
        P.accepted(P.fanout(log)), P.accepted(P.reward_routing(log)), P.accepted(P.loyalty_totals(log)),
        P.accepted(P.department_changelog(log)), P.export(read_table(spark, odd, "purchase_rows")),
    ]
    for out in outputs:
        for r in out.collect():
            for text in (r.key, r.value):
                if text:
                    assert not any(c in text for c in full)
    assert P.rejects(P.fanout(log)).columns == ["seq", "reason"]


def test_tiers_partition_the_purchases(spark, odd):
    tiers = P.reward_tiers(spark, odd)
    assert tiers.count() == read_table(spark, odd, "purchase_rows").count()
    assert tiers.select("seq").distinct().count() == tiers.count()
    assert {r.tier for r in tiers.select("tier").distinct().collect()} <= {"high", "low"}
    assert tiers.filter((F.col("totalRewardPoints") >= 50) != (F.col("tier") == "high")).count() == 0


def test_last_running_total_is_the_balance(spark, odd):
    running = P.running_rewards(spark, odd)
    last = running.groupBy("customerId").agg(F.max_by("totalRewardPoints", "seq").alias("last"))
    final = P.loyalty_balances_final(spark, odd)
    joined = last.join(final, "customerId", "full")
    assert joined.filter(F.col("last").isNull() | (F.col("last") != F.col("totalRewardPoints"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    rows = read_table(spark, odd, "purchase_rows")
    base = sorted(P.running_rewards_of(rows).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(P.running_rewards_of(rows.repartition(7)).collect()) == base
        assert sorted(P.running_rewards_of(rows.coalesce(1), slices=5).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_masked_export_is_stable_under_remasking(spark, odd):
    out = P.purchase_export_job(spark, odd).collect()
    for r in out:
        v = json.loads(r.value)
        assert v["creditCardNumber"] == r.key
