"""Writing the jobs' result tables, with their rejects beside them.

Every run publishes a whole new version of each table (see
``sources.versions``): readers see the old one until the new one is complete, and
running a job again over the same input leaves its tables as they were.  Where
results and rejects come from the same decoded records, these are decoded once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailflow.plans import customers, purchases, shares, stores, topics
from retailflow.session import materialised, use_utc
from retailflow.sources.decode import split_rejects
from retailflow.sources.tables import read_table
from retailflow.sources.topics import REJECTS
from retailflow.sources.versions import live_batches, read_latest_version, write_version


def write_tables(out: str, **tables: DataFrame) -> None:
    """Publish each table as the next version of the folder of its name."""
    for name, table in tables.items():
        write_version(table, os.path.join(out, name))


def write_restored_cards(spark: SparkSession, folder: str, out: str) -> None:
    """The card table restored from its changelog: ``cards`` and ``rejects``."""
    use_utc(spark)
    cards, rejects = purchases.restore_table(read_table(spark, folder, "joined_purchase_log"))
    write_tables(out, cards=cards, **{REJECTS: rejects})


def write_imported_rankings(spark: SparkSession, folder: str, out: str) -> None:
    """Exported leader boards, ranked again: ``rankings``."""
    write_tables(out, rankings=shares.snapshot_import_job(spark, folder))


def write_balances(spark: SparkSession, folder: str, out: str) -> None:
    """Reward balances by customer name, and by account resumed from saved ones: ``balances`` and ``accounts``."""
    write_tables(out, balances=purchases.loyalty_balances_final(spark, folder), accounts=purchases.loyalty_resume_balances(spark, folder))


def write_coffee_pairs(spark: SparkSession, folder: str, out: str) -> None:
    """Coffee bought before electronics: ``pairs`` and ``rejects``."""
    use_utc(spark)
    good, rejects = split_rejects(materialised(purchases.decode_for_topics(read_table(spark, folder, "purchase_log"))))
    write_tables(out, pairs=customers.coffee_pairs(good), **{REJECTS: rejects})


def write_merged_topics(spark: SparkSession, folder: str, out: str) -> None:
    """The purchases of both topics in arrival order: ``purchases`` and ``rejects``."""
    use_utc(spark)
    logs = {topics.TRANSACTIONS: "purchase_log", purchases.JOINED: "joined_purchase_log"}
    decoded = materialised(topics.decoded_topics(**{topic: read_table(spark, folder, table) for topic, table in logs.items()}))
    write_tables(out, purchases=topics.merged_purchases(decoded), **{REJECTS: topics.merge_rejects(decoded)})


def write_compacted_changelog(changelog: DataFrame, out: str) -> None:
    """Fold new changelog records into ``changelog``, reading the last result instead of older records."""
    spark, path = changelog.sparkSession, os.path.join(out, "changelog")
    records = changelog.select("seq", "key", "value", "arrived_at")
    if live_batches(spark, path):
        records = records.unionByName(read_latest_version(spark, path).drop("part"))
    write_tables(out, changelog=topics.compact_changelog(records))


def write_store_days(log: DataFrame, out: str) -> None:
    """Daily sales after new arrivals: ``days``, ``purchases`` and ``rejects``.

    ``purchases`` holds every purchase seen so far at its first delivery, so one
    delivered again in a later run counts once.  It holds card numbers, as the
    topic does.
    """
    spark, path = log.sparkSession, os.path.join(out, "purchases")
    use_utc(spark)
    decoded = materialised(stores.decoded_arrivals(log))
    seen, rejects = stores.accepted_once(decoded), stores.undated(decoded)
    if live_batches(spark, path):
        seen = stores.first_deliveries(seen.unionByName(read_latest_version(spark, path)))
    if live_batches(spark, os.path.join(out, REJECTS)):
        rejects = rejects.union(read_latest_version(spark, os.path.join(out, REJECTS))).distinct()
    write_tables(out, purchases=seen, **{REJECTS: rejects})
    write_tables(out, days=stores.store_days(read_latest_version(spark, path)))


def write_visits(spark: SparkSession, folder: str, out: str) -> None:
    """Store visits and the items bought together on them: ``visits``, ``pairs`` and ``rejects``."""
    use_utc(spark)
    decoded = materialised(stores.decoded_arrivals(read_table(spark, folder, "purchase_log")))
    bought = materialised(stores.visit_purchases(stores.accepted_once(decoded)))
    write_tables(out, visits=stores.visits(bought), pairs=stores.item_pairs(bought), **{REJECTS: split_rejects(decoded)[1]})


def write_daily_boards(spark: SparkSession, folder: str, out: str) -> None:
    """Leader boards of every day: ``boards``."""
    write_tables(out, boards=shares.leaderboard_daily_job(spark, folder))


def write_card_history(spark: SparkSession, folder: str, out: str) -> None:
    """The card table's history: ``history`` and ``rejects``."""
    use_utc(spark)
    history, rejects = topics.card_history(read_table(spark, folder, "joined_purchase_log"))
    write_tables(out, history=history, **{REJECTS: rejects})
