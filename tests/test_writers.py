"""Written tables hold what the jobs return, and a second run changes nothing."""

import os

from pyspark.sql import functions as F

from retailflow.plans import customers, purchases, shares, stores, topics, writers
from retailflow.sources.tables import read_table
from retailflow.sources.versions import read_latest_version


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_written_tables_equal_the_jobs(spark, scratch, odd):
    out = os.path.join(scratch, "written")
    jobs = {
        writers.write_restored_cards: {"cards": purchases.latest_table_restore_job},
        writers.write_imported_rankings: {"rankings": shares.snapshot_import_job},
        writers.write_balances: {"balances": purchases.loyalty_balances_final, "accounts": purchases.loyalty_resume_balances},
        writers.write_coffee_pairs: {"pairs": customers.coffee_electronics_job},
        writers.write_merged_topics: {"purchases": topics.purchase_merge_job},
        writers.write_visits: {"pairs": stores.item_pairs_job},
        writers.write_daily_boards: {"boards": shares.leaderboard_daily_job},
        writers.write_card_history: {"history": topics.department_history_job},
    }
    for write, tables in jobs.items():
        folder = os.path.join(out, write.__name__)
        for _ in range(2):
            write(spark, odd, folder)
        for name, job in tables.items():
            assert same(read_latest_version(spark, os.path.join(folder, name)), job(spark, odd)), name
        if "rejects" in os.listdir(folder):
            assert set(read_latest_version(spark, os.path.join(folder, "rejects")).columns) <= {"topic", "seq", "reason"}


def test_compaction_goes_on_from_the_last_result(spark, scratch, odd):
    out = os.path.join(scratch, "compacted")
    changelog = read_table(spark, odd, "joined_purchase_log")
    half = changelog.select(F.expr("percentile(unix_micros(arrived_at), 0.5)")).first()[0]
    older = F.unix_micros("arrived_at") <= half
    for part in (changelog.where(older), changelog.where(~older), changelog.where(~older)):
        writers.write_compacted_changelog(part, out)
    assert same(read_latest_version(spark, os.path.join(out, "changelog")), topics.compact_changelog(changelog))


def test_store_days_grow_without_counting_twice(spark, scratch, odd):
    out = os.path.join(scratch, "days")
    log = read_table(spark, odd, "purchase_log")
    later = F.pmod(F.xxhash64("seq"), F.lit(3)) == 0
    again = log.withColumn("seq", F.col("seq") + 10**9).withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 9 DAYS"))
    for part in (log.where(~later), log.where(later), again):
        writers.write_store_days(part, out)
    rounded = lambda df: df.withColumns({c: F.round(c, 4) for c in ("amount", "lateAmount")})
    assert same(rounded(read_latest_version(spark, os.path.join(out, "days"))), rounded(stores.store_day_close_job(spark, odd)))
