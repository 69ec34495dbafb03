"""Share-volume leader boards: volumes, rankings, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import rankings as R
from retailflow.session import use_utc
from retailflow.sources.tables import read_table


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "share_ticks")


def share_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume per symbol with the industry of its first trade."""
    return R.share_volume(_ticks(spark, folder))


def top_k_shares_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest volumes overall, one symbol per volume."""
    ranked = R.top_k(R.share_volume(_ticks(spark, folder)), None, R.TOP_K, "first")
    return ranked.select("rank", "symbol", "shares", "industry")


def top_k_keep_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Top five symbols per industry, equal volumes ranked by symbol."""
    return R.leaderboard(R.share_volume(_ticks(spark, folder)), R.TOP_K, "keep")


def share_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top five per industry, one symbol per volume."""
    return R.leaderboard(R.share_volume(_ticks(spark, folder)), R.TOP_K, "first")


def share_leaderboard_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON snapshot of the leader board per industry."""
    return R.snapshot_json(share_leaderboard_job(spark, folder))


def top_k_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per-industry top-five snapshots as JSON arrays of JSON strings."""
    return share_leaderboard_snapshots(spark, folder)


def top_k_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Current top five per industry after trades and withdrawals."""
    return R.leaderboard(R.current_volume(_ticks(spark, folder)), R.TOP_K, "first")


def snapshot_import_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported snapshots re-ranked, five best entries each."""
    use_utc(spark)
    imported = R.import_snapshots(read_table(spark, folder, "ranking_snapshots"))
    # The job's table has 32-bit shares; a larger volume stops it, as it must not go missing.
    fits = F.col("shares").between(-(1 << 31), (1 << 31) - 1)
    too_large = F.raise_error(F.concat(F.lit("shares beyond 32 bits in snapshot "), F.col("snapshot_id").cast("string")))
    return imported.withColumn("shares", F.when(fits, F.col("shares").cast("int")).otherwise(too_large.cast("int")))


def approx_share_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per-industry top five for readers who accept an error of 0.001 of the industry's volume.

    Exact volumes keep that bound: one number per symbol is all that adding up
    ticks needs, so a summary with errors would save nothing.
    """
    return top_k_keep_ties(spark, folder)


def leaderboard_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top five per industry at the end of every day, one symbol per volume."""
    return R.daily_leaderboards(_ticks(spark, folder))
