"""Purchase jobs: ingest, export, fan-out, routing, loyalty and card tables.

Each job is a function from input DataFrames to output DataFrames that runs
on batch tables and on streams.  Topic jobs produce one frame of
``topic, key, value, seq, reason`` rows: records of every output topic plus
rejected inputs (topic ``rejects``, with a reason and no payload), so a
single scan and a single exactly-once sink serve all outputs.

The functions at the bottom take a Spark session and a
folder of tables and return the job's primary output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.cards import mask_card
from retailflow.functions.rewards import name_key, reward_points
from retailflow.operators.projections import (
    HIGH_POINTS,
    key_by_customer_date as _key_by_customer_date,
    mask_cards as _mask_cards,
    purchase_patterns as _purchase_patterns,
    purchase_rewards as _purchase_rewards,
    reward_tier,
    reward_tiers as _reward_tiers,
)
from retailflow.operators.routing import (
    branch_of,
    department_predicates,
    department_split as _department_split,
    repartition_by_key as _repartition_by_key,
)
from retailflow.operators.running import running_total
from retailflow.operators.tables import latest_by_key, latest_per_batch, shared_keys
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.session import materialised, use_utc
from retailflow.sources.decode import REASON, decode_purchases
from retailflow.sources.encode import pattern_json, purchase_json, reward_json
from retailflow.sources.tables import read_table
from retailflow.sources.topics import REJECTS

# Output topics of the purchase jobs.
PURCHASES = "purchases"
PATTERNS = "patterns"
REWARDS = "rewards"
HIGH_TOPIC = "high-points-topic"
LOW_TOPIC = "low-points-topic"
JOINED = "joined_purchase"

TOPIC_COLUMNS = ["topic", "key", "value", "seq"]
_RECORDS_TYPE = "array<struct<topic:string,key:string,value:string>>"


# --------------------------------------------------------------------------
# Decoding with the jobs' extra checks
# --------------------------------------------------------------------------


def decode_for_topics(raw: DataFrame, require_department: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded purchases of a transactions topic, with ``key`` and the columns ``keep`` kept.

    Adds the reasons ``null_card`` (a card is needed to mask and key a
    record) and, for the department table, ``null_department``.
    """
    keep = tuple(c for c in ("seq", "key", "arrived_at") if c in raw.columns) + keep
    d = decode_purchases(raw, keep=keep)
    reason = F.col(REASON)
    extra = F.when(F.col("creditCardNumber").isNull(), F.lit("null_card"))
    if require_department:
        extra = extra.when(F.col("department").isNull(), F.lit("null_department"))
    return d.withColumn(REASON, F.coalesce(reason, extra))


def _records(entries: list[tuple[Column, Column, Column]]) -> Column:
    return F.array(*[F.struct(t.alias("topic"), k.alias("key"), v.alias("value")) for t, k, v in entries])


def topic_rows(
    decoded: DataFrame, entries: list[tuple[Column, Column, Column]], when: Column | None = None
) -> DataFrame:
    """Expand each accepted row into one record per entry; rejects stay one row.

    One generator over one scan: no union, so the input is read once.
    Accepted rows failing ``when`` produce no record.
    """
    reject = F.array(
        F.struct(
            F.lit(REJECTS).alias("topic"),
            F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    records = _records(entries)
    if when is not None:
        records = F.when(when, records).otherwise(F.array().cast(_RECORDS_TYPE))
    generated = F.when(F.col(REASON).isNull(), records).otherwise(reject)
    return decoded.select("seq", REASON, F.inline(generated)).select(*TOPIC_COLUMNS, REASON)


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Rejected inputs of a decoded frame as ``rejects`` topic rows."""
    return decoded.filter(F.col(REASON).isNotNull()).select(
        F.lit(REJECTS).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
        "seq",
        REASON,
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Topic records only (rejects removed)."""
    return rows.filter(F.col("topic") != REJECTS).select(*TOPIC_COLUMNS)


def rejects(rows: DataFrame) -> DataFrame:
    """Rejected positions and reasons."""
    return rows.filter(F.col("topic") == REJECTS).select("seq", REASON)


def with_shared_values(decoded: DataFrame) -> DataFrame:
    """Add what several output records of a purchase share, worked out once: its masked card and its reward as JSON."""
    return decoded.withColumns({"_card": mask_card("creditCardNumber"), "_reward": reward_json()})


def _fanout_entries(key: Column) -> list[tuple[Column, Column, Column]]:
    return [
        (F.lit(PURCHASES), key, purchase_json(F.col("_card"))),
        (F.lit(PATTERNS), key, pattern_json()),
        (F.lit(REWARDS), key, F.col("_reward")),
    ]


# --------------------------------------------------------------------------
# Jobs over the transactions topic
# --------------------------------------------------------------------------


def ingest(raw: DataFrame) -> DataFrame:
    """Typed purchases plus rejects in one frame, tagged by ``table``."""
    d = decode_purchases(raw, keep=("seq",))
    return d.withColumn("table", F.when(F.col(REASON).isNull(), F.lit(PURCHASES)).otherwise(F.lit(REJECTS)))


def export(rows: DataFrame) -> DataFrame:
    """Typed purchases as masked JSON records keyed by masked card."""
    masked = mask_card("creditCardNumber")
    return rows.select(
        F.lit(PURCHASES).alias("topic"),
        masked.alias("key"),
        purchase_json(masked).alias("value"),
        F.col("seq"),
    )


def fanout(raw: DataFrame) -> DataFrame:
    """Masked purchase, pattern and reward per purchase, with the input key."""
    return fanout_from_decoded(decode_for_topics(raw))


def fanout_from_decoded(decoded: DataFrame) -> DataFrame:
    """The fan-out records (and rejects) of an already decoded frame."""
    return topic_rows(with_shared_values(decoded), _fanout_entries(F.col("key")))


def reward_routing(raw: DataFrame, threshold: int = HIGH_POINTS) -> DataFrame:
    """Fan-out keyed by masked card plus one tier record per purchase."""
    tier_topic = F.when(reward_tier(reward_points(), threshold) == "high", F.lit(HIGH_TOPIC)).otherwise(
        F.lit(LOW_TOPIC)
    )
    entries = _fanout_entries(F.col("_card")) + [(tier_topic, F.col("_card"), F.col("_reward"))]
    return topic_rows(with_shared_values(decode_for_topics(raw)), entries)


def loyalty_totals(raw: DataFrame, running_topic: str = REWARDS, **split) -> DataFrame:
    """Fan-out plus a running reward total per customer name (batch form).

    The running-total record goes to ``running_topic`` (by default the
    rewards topic, which so receives two records per purchase), keyed by
    masked card.  Totals are summed in arrival order (``seq``).
    """
    d = decode_for_topics(raw)
    # Rejected rows ride through the same window pass (under a null name)
    # so the input is decoded once, into a scratch table, for both outputs.
    ok = F.col(REASON).isNull()
    staged = materialised(d.withColumns({"_name": F.when(ok, name_key()), "_points": F.when(ok, reward_points()).otherwise(F.lit(0))}))
    totals = running_total(staged, ["_name"], "seq", "_points", "_total", **split)
    entries = _fanout_entries(F.col("key")) + [
        (F.lit(running_topic), F.col("_card"), reward_json(F.col("_total")))
    ]
    return topic_rows(with_shared_values(totals), entries)


def department_changelog(raw: DataFrame) -> DataFrame:
    """Every kept Tools or Books purchase as a change of the card table."""
    d = decode_for_topics(raw, require_department=True)
    masked = mask_card("creditCardNumber")
    kept = branch_of(department_predicates()).isNotNull()
    return topic_rows(d, [(F.lit(JOINED), masked, purchase_json(masked))], when=kept)


def department_table(raw: DataFrame) -> DataFrame:
    """The latest kept purchase per masked card (batch form of the table)."""
    d = decode_for_topics(raw, require_department=True)
    good = d.filter(F.col(REASON).isNull()).drop(REASON)
    return latest_purchase_table(good)


def latest_purchase_table(purchases: DataFrame) -> DataFrame:
    """key + seq + 12 fields of the highest-seq Tools/Books purchase per key."""
    kept = _department_split(purchases).drop("branch")
    keyed = _mask_cards(kept).withColumn("key", F.col("creditCardNumber"))
    table = latest_by_key(keyed.select("key", "seq", *PURCHASE_FIELDS), "key", "seq")
    return table.select("key", "seq", *PURCHASE_FIELDS)


#: What orders purchases from several topic partitions, which share no offset, by arrival.
ARRIVAL = ("arrived_at", "partition", "offset", "seq")


def card_changes(raw: DataFrame) -> DataFrame:
    """Kept Tools and Books purchases as changes of the card table, and rejects.

    ``key`` is the masked card, ``arrival`` orders the changes of a key and
    ``reason`` is null but for rejects.
    """
    d = decode_for_topics(raw, require_department=True, keep=ARRIVAL[1:3])
    kept = d.filter(F.col(REASON).isNotNull() | branch_of(department_predicates()).isNotNull())
    masked = _mask_cards(kept)
    return masked.select(
        F.col("creditCardNumber").alias("key"), "seq", F.struct(*ARRIVAL).alias("arrival"), *PURCHASE_FIELDS, REASON
    )


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The card table after ``changes``, all of which count as later than its rows.

    Both bring ``key`` and the 12 fields, changes also ``arrival``.  A key's last
    change replaces its row or adds one; merging the same changes again changes
    nothing.
    """
    restored = table.select("key", F.lit("changelog").alias("origin"), F.lit(None).cast(changes.schema["arrival"].dataType).alias("arrival"), *PURCHASE_FIELDS)
    arrived = changes.select("key", F.lit("purchases").alias("origin"), "arrival", *PURCHASE_FIELDS)
    return latest_card_rows(restored.unionByName(arrived))


def latest_card_rows(rows: DataFrame) -> DataFrame:
    """The last row of each key; rows of the changelog, without an arrival, come first."""
    ordered = rows.withColumn("_order", F.struct(F.col("arrival").isNotNull().alias("arrived"), "arrival"))
    return latest_by_key(ordered, "key", "_order").select("key", "origin", "arrival", *PURCHASE_FIELDS)


def resume_department(changelog: DataFrame, raw: DataFrame) -> DataFrame:
    """The card table restored from its changelog, with the purchases that arrived since merged in."""
    table, _ = restore_table(changelog)
    changes = card_changes(raw)
    return merge_changes(table, changes.filter(F.col(REASON).isNull())).drop("arrival")


def changelog_latest(raw: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Only the newest change per masked card per micro-batch.

    A micro-batch is the trigger interval in which records arrived
    (``arrived_at``); within it, the change with the highest seq wins.
    """
    d = decode_for_topics(raw, require_department=True)
    kept = branch_of(department_predicates())
    good = d.filter(F.col(REASON).isNull() & kept.isNotNull())
    masked = mask_card("creditCardNumber")
    changes = good.select(
        F.window("arrived_at", interval).start.alias("batch_start"),
        F.lit(JOINED).alias("topic"),
        masked.alias("key"),
        purchase_json(masked).alias("value"),
        "seq",
    )
    return latest_per_batch(changes, "key", "seq", "batch_start").select(
        "batch_start", "topic", "key", "value", "seq"
    )


def restore_table(changelog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, rejects) rebuilt from a joined_purchase changelog.

    Copies share a seq; the highest seq per key wins; a null value deletes
    the key.  Only winning values are decoded.
    """
    winners = latest_by_key(
        changelog.select("key", "seq", "value"), "key", "seq", deleted=F.col("value").isNull()
    )
    d = decode_purchases(winners, keep=("key", "seq"))
    table = d.filter(F.col(REASON).isNull()).select("key", "seq", *PURCHASE_FIELDS)
    bad = d.filter(F.col(REASON).isNotNull()).select("seq", REASON)
    return table, bad


def resume_loyalty(rows: DataFrame, balances: DataFrame, **split) -> tuple[DataFrame, DataFrame]:
    """(running totals per account, new balances) resumed from saved balances.

    Saved balances enter as one leading row per account, so the running sum
    starts from them without a join; accounts match exactly on customerId.
    """
    purchases = rows.filter(F.col("customerId").isNotNull()).select(
        "seq",
        "customerId",
        reward_points().cast("long").alias("_points"),
        F.lit(False).alias("_saved"),
    )
    saved = balances.select(
        F.lit(None).cast("long").alias("seq"),
        "customerId",
        F.col("totalRewardPoints").cast("long").alias("_points"),
        F.lit(True).alias("_saved"),
    )
    both = purchases.unionByName(saved)
    totals = running_total(both, ["customerId"], "seq", "_points", "totalRewardPoints", leading="_saved", **split)
    out = totals.filter(~F.col("_saved")).select(
        "seq", "customerId", F.col("_points").cast("int").alias("currentRewardPoints"), "totalRewardPoints"
    )
    new_balances = both.groupBy("customerId").agg(F.sum("_points").alias("totalRewardPoints"))
    return out, new_balances


# --------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "purchase_rows")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "purchase_log")


def purchase_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchase table decoded from the transactions topic."""
    out = ingest(_log(spark, folder))
    return out.filter(F.col(REASON).isNull()).select("seq", *PURCHASE_FIELDS)


def purchase_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and reasons of undecodable transactions."""
    out = ingest(_log(spark, folder))
    return out.filter(F.col(REASON).isNotNull()).select("seq", REASON)


def purchase_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases as masked JSON records for the purchases topic."""
    return export(_rows(spark, folder))


def purchase_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, patterns and rewards records per transaction."""
    return accepted(fanout(_log(spark, folder)))


def reward_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out keyed by masked card plus high/low tier records."""
    return accepted(reward_routing(_log(spark, folder)))


def loyalty_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out plus running reward totals per customer name."""
    return accepted(loyalty_totals(_log(spark, folder)))


def department_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the latest Tools/Books purchase per masked card."""
    return accepted(department_changelog(_log(spark, folder)))


def table_changelog_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest change per masked card per one-minute micro-batch."""
    return changelog_latest(_log(spark, folder))


def latest_table_restore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-purchase-per-card table restored from its changelog."""
    use_utc(spark)
    table, _ = restore_table(read_table(spark, folder, "joined_purchase_log"))
    return table


def department_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """The Tools and Books table after a stop: its changelog, then the purchases since."""
    return resume_department(read_table(spark, folder, "joined_purchase_log"), _log(spark, folder))


def loyalty_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-account totals resumed from saved balances."""
    out, _ = resume_loyalty(_rows(spark, folder), read_table(spark, folder, "reward_balances"))
    return out


def mask_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The typed purchase table with card numbers masked."""
    return _mask_cards(_rows(spark, folder)).select("seq", *PURCHASE_FIELDS)


def purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """One buying pattern per purchase."""
    return _purchase_patterns(_rows(spark, folder))


def purchase_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """One reward record per purchase."""
    return _purchase_rewards(_rows(spark, folder))


def reward_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """High or low tier of each purchase's reward."""
    return _reward_tiers(_purchase_rewards(_rows(spark, folder))).select(
        "seq", "customerId", "totalRewardPoints", "tier"
    )


def running_rewards_of(rows: DataFrame, **split) -> DataFrame:
    """Running reward total per customer name, in arrival order."""
    rewards = _purchase_rewards(rows).drop("totalRewardPoints")
    totals = running_total(rewards, ["customerId"], "seq", "currentRewardPoints", "totalRewardPoints", **split)
    return totals.select(
        "seq", "customerId", "purchaseTotal", "totalRewardPoints", "currentRewardPoints", "daysFromLastPurchase"
    )


def running_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Reward points each customer name holds after each purchase."""
    return running_rewards_of(_rows(spark, folder))


def running_rewards_by_account_of(rows: DataFrame, **split) -> DataFrame:
    """Running reward total per customer account, in arrival order."""
    pts = rows.filter(F.col("customerId").isNotNull()).select(
        "seq", "customerId", reward_points().alias("currentRewardPoints")
    )
    return running_total(pts, ["customerId"], "seq", "currentRewardPoints", "totalRewardPoints", **split)


def running_rewards_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Reward points each account holds after each purchase."""
    return running_rewards_by_account_of(_rows(spark, folder))


def department_split(spark: SparkSession, folder: str) -> DataFrame:
    """Tools and Books purchases with their branch."""
    return _department_split(_rows(spark, folder)).select("seq", "department", "branch")


def latest_purchase_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Latest Tools or Books purchase per masked card."""
    return latest_purchase_table(_rows(spark, folder))


def key_by_customer_date(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases keyed by (account, purchase time), with the key as JSON."""
    return _key_by_customer_date(_rows(spark, folder))


def loyalty_balances_final(spark: SparkSession, folder: str) -> DataFrame:
    """Final reward balance and purchase count per customer name."""
    rewards = _purchase_rewards(_rows(spark, folder))
    return rewards.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("currentRewardPoints").cast("long")).alias("totalRewardPoints"),
    )


def repartition_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases keyed by masked card, placed so equal keys share a partition."""
    keyed = _rows(spark, folder).select("seq", mask_card("creditCardNumber").alias("key"))
    return _repartition_by_key(keyed, "key")


def masked_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Masked card keys shared by several customer accounts."""
    keyed = _rows(spark, folder).select(mask_card("creditCardNumber").alias("key"), "customerId")
    return shared_keys(keyed, "key", "customerId")


def loyalty_resume_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The balance table after resuming: saved balance plus all points, per account."""
    _, balances = resume_loyalty(_rows(spark, folder), read_table(spark, folder, "reward_balances"))
    return balances.select("customerId", F.col("totalRewardPoints").cast("long").alias("totalRewardPoints"))
