"""Streaming tables: leader boards, latest purchase per card, per-batch changelog.

These outputs are tables that change as records arrive, so each micro-batch
writes its version through ``foreachBatch`` (see ``sources.versions``), and a
retry never changes what readers see.

Tick copies are folded with ``dropDuplicates`` on ``(seq, symbol)``, whose
state grows with distinct records; pass ``dedupe_within`` (a watermark delay
on ``traded_at``) to bound it when copies are known to arrive close together.
Per-symbol state gathers one symbol's rows of one micro-batch in one task;
bound micro-batches with ``max_files_per_trigger``.
"""

from __future__ import annotations

import sys

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark import cloudpickle

from retailflow.operators import rankings as R
from retailflow.operators.summaries import distinct_deliveries
from retailflow.operators.tables import latest_by_key, latest_per_batch
from retailflow.plans import purchases as P
from retailflow.plans.customers import unique_purchases
from retailflow.schemas import PURCHASE_FIELDS, PURCHASE_ROW, TABLES
from retailflow.session import checkpoint_for, use_utc
from retailflow.operators.projections import mask_cards
from retailflow.operators.routing import department_split
from retailflow.sources.decode import REASON, decode_purchases, split_rejects
from retailflow.sources.encode import purchase_json
from retailflow.sources.topics import REJECTS, read_topic_stream
from retailflow.sources.versions import BATCH, append_batch, fold_batches, live_batches, read_batches

# Python workers receive this module's pandas functions by value, so they run
# without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tick actions, kept here so the per-symbol function pickles on its own.
_TRADE, _WITHDRAW = R.TRADE, R.WITHDRAW


def _start(df: DataFrame, publish, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _dedupe(ticks: DataFrame, dedupe_within: str | None) -> DataFrame:
    if dedupe_within:
        return ticks.withWatermark("traded_at", dedupe_within).dropDuplicatesWithinWatermark(["seq", "symbol"])
    return ticks.dropDuplicates(["seq", "symbol"])


_SYMBOL_STATE = T.StructType(
    [
        T.StructField("industry", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)
_SYMBOL_OUT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField("version", T.LongType()),
    ]
)


def _symbol_update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Advance one symbol's current volume over a micro-batch, in seq order."""
    pdf = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        industry, first_seq, shares, withdrawn = state.get
    else:
        industry, first_seq, shares, withdrawn = None, None, 0, False
    head = pdf.iloc[0]
    if first_seq is None or int(head["seq"]) < first_seq:
        industry, first_seq = head["industry"], int(head["seq"])
    is_withdraw = (pdf["action"] == _WITHDRAW).to_numpy()
    trade_shares = pdf["shares"].where(pdf["action"] == _TRADE, 0).fillna(0).astype("int64").to_numpy()
    if is_withdraw.any():
        last = int(is_withdraw.nonzero()[0][-1])
        shares = int(trade_shares[last + 1:].sum())
    else:
        shares = int(shares) + int(trade_shares.sum())
    withdrawn = bool(is_withdraw[-1])
    industry = None if pd.isna(industry) else industry
    state.update((industry, int(first_seq), shares, withdrawn))
    yield pd.DataFrame(
        {"symbol": [key[0]], "industry": [industry], "shares": [shares], "withdrawn": [withdrawn],
         "version": [int(pdf["seq"].iloc[-1])]}
    )


def current_volume_stream(ticks: DataFrame) -> DataFrame:
    """Versions of each symbol's current volume (trades since its last
    withdraw), one row per symbol and industry; ``_current_volumes`` picks the
    newest.  Assumes micro-batches arrive in seq order, as a topic delivers
    them.
    """
    updates = ticks.groupBy("symbol").applyInPandasWithState(
        _symbol_update, _SYMBOL_OUT, _SYMBOL_STATE, "append", GroupStateTimeout.NoTimeout
    )
    # Keep only fixed-width aggregate buffers (the industry is a grouping key),
    # so the state store aggregation stays a hash aggregate over the Python
    # output; a symbol whose industry changed keeps its newest version below.
    latest = updates.groupBy("symbol", "industry").agg(
        F.max("version").alias("version"),
        F.max_by("shares", "version").alias("shares"),
        F.max_by("withdrawn", "version").alias("withdrawn"),
    )
    return latest


def _current_volumes(versions: DataFrame) -> DataFrame:
    """Newest version per symbol, withdrawn symbols removed (batch frame)."""
    newest = versions.groupBy("symbol").agg(
        F.max_by(F.struct("industry", "shares", "withdrawn"), "version").alias("_v")
    )
    return newest.filter(~F.col("_v.withdrawn")).select(
        "symbol", F.col("_v.shares").alias("shares"), F.col("_v.industry").alias("industry")
    )


def volume_stream(ticks: DataFrame) -> DataFrame:
    """Per-symbol traded volume and first-trade industry as a streaming table."""
    return (
        ticks.filter(F.col("action") == R.TRADE)
        .groupBy("symbol")
        .agg(F.sum(F.col("shares").cast("long")).alias("shares"), F.min_by("industry", "seq").alias("industry"))
        .select("symbol", F.coalesce("shares", F.lit(0).cast("long")).alias("shares"), "industry")
    )


def run_share_leaderboard(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    withdrawals: bool = False,
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Keep the per-industry top five current as ticks arrive.

    Each micro-batch appends the whole ranking (``out/ranking``) and one JSON
    snapshot per industry (``out/snapshots``) under its ``batch_id``;
    ``read_latest_version`` returns the current one.  With ``withdrawals``
    the volumes count only trades since a symbol's last withdraw and
    withdrawn symbols leave the board.
    """
    use_utc(spark)
    ticks = _dedupe(read_topic_stream(spark, source, TABLES["share_ticks"], max_files_per_trigger), dedupe_within)
    volumes = current_volume_stream(ticks) if withdrawals else volume_stream(ticks)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch holds one row per symbol, so ranking it twice is cheap.
        board = R.leaderboard(_current_volumes(batch) if withdrawals else batch)
        append_batch(board, os.path.join(out, "ranking"), batch_id)
        append_batch(R.snapshot_json(board), os.path.join(out, "snapshots"), batch_id)

    job = "top_k_updates" if withdrawals else "share_leaderboard"
    return _start(volumes, publish, checkpoint_for(spark, checkpoint, job, out), "complete", available_now)


def run_latest_purchase_table(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest Tools/Books purchase per masked card current.

    Reads typed purchase files; every micro-batch appends the keys it
    changed.  ``read_latest_table`` folds the updates into the table.
    """
    use_utc(spark)
    rows = read_topic_stream(spark, source, PURCHASE_ROW, max_files_per_trigger)
    kept = department_split(rows).drop("branch")
    keyed = mask_cards(kept).withColumn("key", F.col("creditCardNumber"))
    table = latest_by_key(keyed.select("key", "seq", *PURCHASE_FIELDS), "key", "seq")

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, out, batch_id)

    return _start(table, publish, checkpoint_for(spark, checkpoint, "latest_purchase_table", out), "update", available_now)


def _latest_rows(updates: DataFrame) -> DataFrame:
    return latest_by_key(updates, "key", "seq").select("key", "seq", *PURCHASE_FIELDS)


def read_latest_table(spark: SparkSession, out: str) -> DataFrame:
    """The card table from the updates a latest-purchase stream appended."""
    return _latest_rows(read_batches(spark, out).drop(BATCH))


def fold_latest_table(spark: SparkSession, out: str) -> None:
    """Fold the card table's older updates, so that readers no longer open every update ever written."""
    fold_batches(spark, out, _latest_rows)


def run_purchase_dedup(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table that holds each purchase once, however often it is delivered.

    A micro-batch appends its own distinct purchases to ``out/purchases``, and
    rejects to ``out/rejects``; ``read_unique_purchases`` folds them.  What was
    delivered before is recognised in the table itself, so no state is kept in
    memory and a restart forgets nothing.
    """
    use_utc(spark)
    raw = read_topic_stream(spark, source, TABLES["purchase_log"], max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_rejects(batch)
        append_batch(unique_purchases(good), os.path.join(out, "purchases"), batch_id)
        append_batch(bad, os.path.join(out, REJECTS), batch_id)
        batch.unpersist()

    return _start(decode_purchases(raw), publish, checkpoint_for(spark, checkpoint, "purchase_dedup", out), "append", available_now)


def _folded_deliveries(parts: DataFrame) -> DataFrame:
    return distinct_deliveries(parts, PURCHASE_FIELDS, deliveries=F.col("deliveries"))


def read_unique_purchases(spark: SparkSession, out: str) -> DataFrame:
    """Each purchase that ``run_purchase_dedup`` has seen, with its number of deliveries."""
    return _folded_deliveries(read_batches(spark, os.path.join(out, "purchases")).drop(BATCH))


def fold_unique_purchases(spark: SparkSession, out: str) -> None:
    """Fold the older batches of the purchase table into one."""
    fold_batches(spark, os.path.join(out, "purchases"), _folded_deliveries)


def run_department_table(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    changelog: DataFrame | None = None,
) -> StreamingQuery:
    """Keep the Tools and Books table itself, and publish its changes.

    With a ``changelog`` the table starts from what it restores, once.  Every
    micro-batch appends the last purchase of each key to ``out/table``, all
    changes as topic records to ``out/joined_purchase`` and rejects (table, seq,
    reason) to ``out/rejects``.  ``read_department_table`` folds the table.
    """
    use_utc(spark)
    table, rejected = os.path.join(out, "table"), os.path.join(out, REJECTS)
    raw = read_topic_stream(spark, source, TABLES["purchase_log"], max_files_per_trigger)
    changes = P.card_changes(raw)
    if changelog is not None and not live_batches(spark, table):
        restored, bad = P.restore_table(changelog)
        append_batch(bad.select(F.lit(P.JOINED).alias("table"), "seq", REASON), rejected, -1)
        none = spark.createDataFrame([], changes.schema)
        append_batch(P.merge_changes(restored, none), table, -1)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(F.col(REASON).isNull())
        append_batch(good.select(F.lit(P.JOINED).alias("topic"), "key", purchase_json().alias("value"), "seq"), os.path.join(out, P.JOINED), batch_id)
        append_batch(batch.filter(F.col(REASON).isNotNull()).select(F.lit("transactions").alias("table"), "seq", REASON), rejected, batch_id)
        append_batch(P.latest_card_rows(good.withColumn("origin", F.lit("purchases"))), table, batch_id)
        batch.unpersist()

    return _start(changes, publish, checkpoint_for(spark, checkpoint, "department_table", out), "append", available_now)


def read_department_table(spark: SparkSession, out: str) -> DataFrame:
    """The card table that ``run_department_table`` keeps."""
    return P.latest_card_rows(read_batches(spark, os.path.join(out, "table")).drop(BATCH)).drop("arrival")


def fold_department_table(spark: SparkSession, out: str) -> None:
    """Fold the card table's older batches into one."""
    fold_batches(spark, os.path.join(out, "table"), P.latest_card_rows)


def run_changelog_latest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish only the newest change per masked card of each micro-batch."""
    use_utc(spark)
    raw = read_topic_stream(spark, source, TABLES["purchase_log"], max_files_per_trigger)
    changes = P.department_changelog(raw)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Decode the micro-batch once for both outputs.
        batch = batch.persist()
        kept = P.accepted(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        append_batch(latest_per_batch(kept, "key", "seq", BATCH).drop(BATCH), os.path.join(out, "changes"), batch_id)
        append_batch(P.rejects(batch), os.path.join(out, REJECTS), batch_id)
        batch.unpersist()

    return _start(changes, publish, checkpoint_for(spark, checkpoint, "changelog_latest", out), "append", available_now)
