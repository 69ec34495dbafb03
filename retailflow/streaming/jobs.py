"""Streaming runners of the purchase, text and share jobs.

Every runner takes the input topic folder, an output folder and a
checkpoint folder.  Without an explicit checkpoint folder the runner uses
one of its own for each job and output under ``spark.checkpoint.dir``, the shared
folder the cluster names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.cards import mask_card
from retailflow.functions.rewards import name_key, reward_points
from retailflow.plans import purchases as P
from retailflow.plans.text import banner_rows
from retailflow.schemas import PURCHASE_ROW, TABLES
from retailflow.session import checkpoint_for, use_utc
from retailflow.sources.decode import REASON
from retailflow.sources.encode import reward_json
from retailflow.sources.topics import read_topic_stream, write_stream
from retailflow.streaming.state import running_total_stream


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    use_utc(spark)
    return read_topic_stream(spark, path, TABLES[table], max_files)


def run_purchase_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Typed purchases and rejects, partitioned by ``table``."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(P.ingest(raw), out, checkpoint_for(spark, checkpoint, "purchase_ingest", out), "table", available_now)


def run_purchase_export(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Masked JSON purchase records appended to a purchases topic folder."""
    use_utc(spark)
    rows = read_topic_stream(spark, source, PURCHASE_ROW, max_files_per_trigger)
    return write_stream(P.export(rows), out, checkpoint_for(spark, checkpoint, "purchase_export", out), "topic", available_now)


def run_text_banner(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, audit: bool = True,
) -> StreamingQuery:
    """Banners to out-topic, their print lines to ``audit``, null values to rejects."""
    text = _source(spark, source, "text_log", max_files_per_trigger)
    return write_stream(
        banner_rows(text, audit=audit), out, checkpoint_for(spark, checkpoint, "text_banner", out), "topic", available_now
    )


def run_purchase_fanout(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Purchases, patterns and rewards topics plus rejects, one scan."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(P.fanout(raw), out, checkpoint_for(spark, checkpoint, "purchase_fanout", out), "topic", available_now)


def run_reward_routing(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """The five routed topics plus rejects."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        P.reward_routing(raw), out, checkpoint_for(spark, checkpoint, "reward_routing", out), "topic", available_now
    )


def run_department_latest(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Every change of the latest Tools/Books purchase per card, to joined_purchase.

    The changelog is the table's durable form: ``plans.purchases.restore_table``
    over the output rebuilds the table after a stop.
    """
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        P.department_changelog(raw), out, checkpoint_for(spark, checkpoint, "department_latest", out), "topic", available_now
    )


def loyalty_stream(raw: DataFrame, running_topic: str = P.REWARDS) -> DataFrame:
    """Streaming form of the loyalty job: fan-out plus stateful running totals."""
    decoded = P.decode_for_topics(raw)
    stateless = P.fanout_from_decoded(decoded)
    # Only what the reward record needs goes through the state, with the card masked.
    good = decoded.filter(F.col(REASON).isNull()).select(
        "seq", mask_card("creditCardNumber").alias("key"), "firstName", "lastName", "price", "quantity",
        name_key().alias("name"), reward_points().cast("long").alias("points"),
    )
    totals = running_total_stream(good, "name", "seq", "points", "total")
    running = totals.select(
        F.lit(running_topic).alias("topic"),
        "key",
        reward_json(F.col("total")).alias("value"),
        F.col("seq"),
        F.lit(None).cast("string").alias(REASON),
    )
    return stateless.unionByName(running)


def run_loyalty_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Fan-out plus running totals per customer name kept as streaming state."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        loyalty_stream(raw), out, checkpoint_for(spark, checkpoint, "loyalty_totals", out), "topic", available_now
    )


def run_loyalty_resume(
    spark: SparkSession, source: str, balances: DataFrame, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per-account running totals over typed purchases, opened from saved balances.

    The saved balances are the stream's initial state; the state store keeps the
    running totals from then on, so a restart never counts a balance or a
    purchase twice.  Output rows: seq, customerId, currentRewardPoints,
    totalRewardPoints.
    """
    use_utc(spark)
    rows = read_topic_stream(spark, source, PURCHASE_ROW, max_files_per_trigger)
    return write_stream(P.export(rows), out, checkpoint_for(spark, checkpoint, "purchase_export", out), "topic", available_now)


def run_text_banner(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True, audit: bool = True,
) -> StreamingQuery:
    """Banners to out-topic, their print lines to ``audit``, null values to rejects."""
    text = _source(spark, source, "text_log", max_files_per_trigger)
    return write_stream(
        banner_rows(text, audit=audit), out, checkpoint_for(spark, checkpoint, "text_banner", out), "topic", available_now
    )


def run_purchase_fanout(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Purchases, patterns and rewards topics plus rejects, one scan."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(P.fanout(raw), out, checkpoint_for(spark, checkpoint, "purchase_fanout", out), "topic", available_now)


def run_reward_routing(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """The five routed topics plus rejects."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        P.reward_routing(raw), out, checkpoint_for(spark, checkpoint, "reward_routing", out), "topic", available_now
    )


def run_department_latest(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Every change of the latest Tools/Books purchase per card, to joined_purchase.

    The changelog is the table's durable form: ``plans.purchases.restore_table``
    over the output rebuilds the table after a stop.
    """
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        P.department_changelog(raw), out, checkpoint_for(spark, checkpoint, "department_latest", out), "topic", available_now
    )


def loyalty_stream(raw: DataFrame, running_topic: str = P.REWARDS) -> DataFrame:
    """Streaming form of the loyalty job: fan-out plus stateful running totals."""
    decoded = P.decode_for_topics(raw)
    stateless = P.fanout_from_decoded(decoded)
    # Only what the reward record needs goes through the state, with the card masked.
    good = decoded.filter(F.col(REASON).isNull()).select(
        "seq", mask_card("creditCardNumber").alias("key"), "firstName", "lastName", "price", "quantity",
        name_key().alias("name"), reward_points().cast("long").alias("points"),
    )
    totals = running_total_stream(good, "name", "seq", "points", "total")
    running = totals.select(
        F.lit(running_topic).alias("topic"),
        "key",
        reward_json(F.col("total")).alias("value"),
        F.col("seq"),
        F.lit(None).cast("string").alias(REASON),
    )
    return stateless.unionByName(running)


def run_loyalty_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Fan-out plus running totals per customer name kept as streaming state."""
    raw = _source(spark, source, "purchase_log", max_files_per_trigger)
    return write_stream(
        loyalty_stream(raw), out, checkpoint_for(spark, checkpoint, "loyalty_totals", out), "topic", available_now
    )


def run_loyalty_resume(
    spark: SparkSession, source: str, balances: DataFrame, out: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per-account running totals over typed purchases, opened from saved balances.

    Each purchase meets its account's saved balance in a stream-static join;
    the state store keeps the running total from then on, so a restart never
    counts a balance or a purchase twice.  Output rows: seq, customerId,
    currentRewardPoints, totalRewardPoints.
    """
    use_utc(spark)
    rows = read_topic_stream(spark, source, PURCHASE_ROW, max_files_per_trigger)
    purchases = rows.filter(F.col("customerId").isNotNull()).select(
        "seq", "customerId", reward_points().alias("currentRewardPoints")
    )
    opening = balances.select("customerId", F.col("totalRewardPoints").alias("total"))
    totals = running_total_stream(purchases, "customerId", "seq", "currentRewardPoints", "totalRewardPoints", opening)
    result = totals.select("seq", "customerId", "currentRewardPoints", "totalRewardPoints")
    return write_stream(result, out, checkpoint_for(spark, checkpoint, "loyalty_resume", out), None, available_now)


def read_new_balances(spark: SparkSession, out: str, balances: DataFrame) -> DataFrame:
    """The balance table after a resume run: last total per account.

    Accounts without purchases keep their saved balance.
    """
    from retailflow.operators.tables import latest_by_key

    last = latest_by_key(
        spark.read.parquet(out).select("customerId", "seq", "totalRewardPoints"), "customerId", "seq"
    )
    saved = balances.select("customerId", F.col("totalRewardPoints").alias("_saved"))
    return last.join(saved, "customerId", "full").select(
        "customerId", F.coalesce(F.col("totalRewardPoints"), F.col("_saved")).alias("totalRewardPoints")
    )
