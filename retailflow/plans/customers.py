"""What customers buy: coffee before electronics, purchases delivered again, days between purchases, patterns by place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.rewards import purchase_amount, reward_points
from retailflow.operators.projections import purchase_patterns as _purchase_patterns
from retailflow.operators.sequences import latest_within, with_previous_time
from retailflow.operators.summaries import distinct_deliveries, most_frequent, stop_points
from retailflow.plans.purchases import decode_for_topics
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.session import use_utc
from retailflow.sources.decode import REASON, decode_purchases, split_rejects
from retailflow.sources.tables import read_table

#: How long before an electronics purchase a coffee still belongs to it.
COFFEE_SECONDS = 18 * 60
DAY_MICROS = 86_400_000_000


def coffee_pairs(purchases: DataFrame) -> DataFrame:
    """Each electronics purchase with the latest coffee that its customer bought with the same card up to 18 minutes earlier."""
    department = F.lower("department")
    coffee = F.struct(F.col("seq").alias("coffeeSeq"), F.col("itemPurchased").alias("coffeeItem"), F.col("purchaseDate").alias("coffeeDate"))
    narrow = purchases.select("seq", "customerId", "creditCardNumber", "department", "storeId", "itemPurchased", "purchaseDate")
    pairs = latest_within(
        narrow, ["customerId", "creditCardNumber"], "purchaseDate", "seq", department == "electronics", department == "coffee", COFFEE_SECONDS, coffee
    )
    return pairs.select("seq", "customerId", "storeId", "itemPurchased", "purchaseDate", "found.*")


def unique_purchases(purchases: DataFrame) -> DataFrame:
    """Each purchase once, with its lowest ``seq`` and how often it was delivered."""
    return distinct_deliveries(purchases, PURCHASE_FIELDS)


def rewards_with_recency(rows: DataFrame, slices: int | None = None) -> DataFrame:
    """Each purchase's reward with the whole days since the account's previous purchase, by purchase time."""
    known = rows.where(F.col("customerId").isNotNull()).select(
        "seq", "customerId", purchase_amount().alias("purchaseTotal"), reward_points().alias("currentRewardPoints"), "purchaseDate"
    )
    timed = with_previous_time(known, "customerId", "purchaseDate", "seq", "previous", slices)
    days = F.floor((F.unix_micros("purchaseDate") - F.unix_micros("previous")) / DAY_MICROS).cast("int")
    return timed.select("seq", "customerId", "purchaseTotal", "currentRewardPoints", days.alias("daysFromLastPurchase"))


def daily_patterns(rows: DataFrame) -> DataFrame:
    """Purchases, amount and most frequent item of each ZIP code and UTC day."""
    patterns = _purchase_patterns(rows).withColumn("day", F.to_date("date"))
    found = most_frequent(patterns, ["zipCode", "day"], "item", "amount")
    return found.select("zipCode", "day", F.col("rows").alias("purchases"), "amount", F.col("top").alias("topItem"), F.col("top_rows").alias("topItemPurchases"))


def topic_report(raw: DataFrame) -> DataFrame:
    """How far a consumer that stops at its first bad record gets in each topic partition."""
    decoded = decode_for_topics(raw, keep=("topic", "partition", "offset"))
    return stop_points(decoded, ["topic", "partition"], "offset", "seq", REASON)


def stop_at_bad_records(report: DataFrame) -> DataFrame:
    """The report, or an error that names the partition, offset and reason of a first bad record, never its payload."""
    place = F.concat_ws(" ", F.lit("bad record in"), F.col("topic"), F.lit("partition"), F.col("partition"), F.lit("at offset"), F.col("stopOffset"))
    stop = F.raise_error(F.concat(place, F.lit(": "), F.col("stopReason"))).cast("boolean")
    return report.where(F.when(F.col("stopOffset").isNotNull(), stop).otherwise(F.lit(True)))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "purchase_log")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "purchase_rows")


def coffee_electronics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Electronics purchases with the coffee bought shortly before."""
    return coffee_pairs(split_rejects(decode_for_topics(_log(spark, folder)))[0])


def purchase_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase table with each purchase once, however often it was delivered."""
    return unique_purchases(split_rejects(decode_purchases(_log(spark, folder)))[0])


def reward_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards with the days since the account's previous purchase."""
    return rewards_with_recency(_rows(spark, folder))


def zip_daily_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Buying patterns by ZIP code and day."""
    return daily_patterns(_rows(spark, folder))


def topic_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where a consumer of the transactions topic would stop, and what waits behind."""
    return topic_report(_log(spark, folder))
