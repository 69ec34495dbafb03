"""Jobs over whole topics: merging them, compacting a changelog or reading it as a history, auditing routed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.cards import mask_card
from retailflow.operators.audit import with_trace
from retailflow.operators.numbering import number_rows
from retailflow.operators.routing import merge_streams
from retailflow.operators.sequences import with_next_row
from retailflow.operators.tables import latest_by_key
from retailflow.plans.purchases import JOINED, accepted, decode_for_topics, reward_routing
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.session import materialised, use_utc
from retailflow.sources.decode import REASON, decode_purchases, split_rejects
from retailflow.sources.tables import read_table

TRANSACTIONS = "transactions"
#: How long a changelog keeps every record.
RECENT = "24 hours"


def decoded_topics(**topics: DataFrame) -> DataFrame:
    """Masked purchases and rejects of several topics in one table, nothing deduplicated.

    Each topic is given by its name.  Topics without partitions or offsets are
    ordered by time and ``seq`` alone.
    """
    frames = []
    for name, raw in topics.items():
        place = {c: (F.col(c) if c in raw.columns else F.lit(None)).cast(t) for c, t in (("partition", "int"), ("offset", "long"))}
        decoded = decode_for_topics(raw.withColumns(place), keep=("partition", "offset"))
        frames.append(decoded.drop("key").withColumns({"topic": F.lit(name), "creditCardNumber": mask_card("creditCardNumber")}))
    return merge_streams(*frames)


def merged_purchases(decoded: DataFrame, slices: int | None = None) -> DataFrame:
    """Accepted purchases of all topics, numbered in the order in which they arrived."""
    good = decoded.where(F.col(REASON).isNull())
    numbered = number_rows(good, ["arrived_at", "topic", "partition", "offset", "seq"], "position", slices)
    return numbered.select(F.col("position").cast("long").alias("position"), "topic", "seq", *PURCHASE_FIELDS)


def merge_rejects(decoded: DataFrame) -> DataFrame:
    """Topic, position and reason of records that could not be merged."""
    return decoded.where(F.col(REASON).isNotNull()).select("topic", "seq", REASON)


def compact_changelog(changelog: DataFrame, recent: str = RECENT) -> DataFrame:
    """The records that still matter: all recent ones, and the last older one of each key.

    ``part`` is ``recent`` or ``base``.  The table restored from them is that of
    the whole changelog, also as of any moment in the recent time.  Compacting the
    result together with newer records gives what compacting everything would, so
    a later run reads only the last result and what arrived since.
    """
    records = changelog.where(F.col("key").isNotNull()).select("seq", "key", "value", "arrived_at")
    since = records.agg(F.max("arrived_at").alias("last")).select((F.col("last") - F.expr(f"INTERVAL {recent}")).alias("since"))
    placed = records.join(F.broadcast(since))  # a single row
    fresh = placed.where(F.col("arrived_at") > F.col("since")).drop("since").distinct()
    older = latest_by_key(placed.where(F.col("arrived_at") <= F.col("since")).drop("since"), "key", "seq")
    columns = ["seq", "key", "value", "arrived_at"]
    return older.select(*columns, F.lit("base").alias("part")).unionByName(fresh.select(*columns, F.lit("recent").alias("part")))


def card_history(changelog: DataFrame, slices: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every state the card table had, and rejects as ``seq, reason``.

    A row holds from ``validFrom`` until the key's next record at ``validTo``, or
    still does if that is null.  Records without a value, and rejects, only end
    the row before.
    """
    records = changelog.where(F.col("key").isNotNull()).select("key", "seq", "value", "arrived_at")
    upcoming = with_next_row(records, "key", "seq", F.struct("seq", "arrived_at"), "next", slices)
    decoded = decode_purchases(upcoming.where(F.col("value").isNotNull()), keep=("key", "seq", "arrived_at", "next"))
    good, rejects = split_rejects(decoded)
    history = good.select("key", "seq", F.col("arrived_at").alias("validFrom"), F.col("next.seq").alias("nextSeq"), F.col("next.arrived_at").alias("validTo"), *PURCHASE_FIELDS)
    return history, rejects


def audit_lines(topic_rows: DataFrame) -> DataFrame:
    """One labelled line per topic record; rejects have none."""
    return with_trace(accepted(topic_rows)).select("seq", "topic", "line")


def purchase_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The purchases of both topics as one masked stream in arrival order."""
    use_utc(spark)
    topics = {TRANSACTIONS: read_table(spark, folder, "purchase_log"), JOINED: read_table(spark, folder, "joined_purchase_log")}
    return merged_purchases(materialised(decoded_topics(**topics)))


def changelog_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The card table's changelog without records that no restore needs."""
    use_utc(spark)
    return compact_changelog(read_table(spark, folder, "joined_purchase_log"))


def routing_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """A line for every record that the reward routing job writes."""
    use_utc(spark)
    return audit_lines(reward_routing(read_table(spark, folder, "purchase_log")))


def department_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The card table as of any moment, from its changelog."""
    use_utc(spark)
    return card_history(read_table(spark, folder, "joined_purchase_log"))[0]
