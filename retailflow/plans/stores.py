"""What stores sell: daily sales with late arrivals, visits, and items bought together.

All three start from purchases that count once, however often they were
delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.cards import mask_card
from retailflow.functions.rewards import purchase_amount
from retailflow.operators.sequences import with_group_start
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.session import materialised, use_utc
from retailflow.sources.decode import REASON, decode_purchases
from retailflow.sources.tables import read_table

#: How long after a day's end its purchases may still arrive in time.
CLOSES_AFTER = "15 minutes"
#: The longest pause within a visit.
PAUSE_SECONDS = 18 * 60
#: Items of a visit that one task pairs with the visit's others.
PAIRED_ITEMS = 1000

VISITOR = ["customerId", "creditCardNumber", "storeId"]
VISIT = [*VISITOR, "startedAt"]


def decoded_arrivals(raw: DataFrame) -> DataFrame:
    """Purchases of a transactions topic with ``arrived_at`` and ``reason``, which is null but for rejects."""
    return decode_purchases(raw, keep=("seq", "arrived_at"))


def first_deliveries(purchases: DataFrame) -> DataFrame:
    """Each purchase once, with the ``seq`` and ``arrived_at`` of its first delivery.

    The result may be folded again with later deliveries.
    """
    return purchases.groupBy(*PURCHASE_FIELDS).agg(F.min("seq").alias("seq"), F.min_by("arrived_at", "seq").alias("arrived_at"))


def accepted_once(decoded: DataFrame) -> DataFrame:
    """Accepted purchases, each at its first delivery."""
    return first_deliveries(decoded.where(F.col(REASON).isNull()))


def undated(decoded: DataFrame) -> DataFrame:
    """``seq`` and ``reason`` of records that count for no day: rejects and purchases without a date."""
    reason = F.coalesce(REASON, F.when(F.col("purchaseDate").isNull(), "null_date"))
    return decoded.select("seq", reason.alias(REASON)).where(F.col(REASON).isNotNull())


def store_days(purchases: DataFrame) -> DataFrame:
    """Sales of each store and UTC day as known when the day closed, and what arrived later.

    Late purchases never change the columns of those in time.
    """
    day = F.to_date("purchaseDate")
    closes = F.date_add(day, 1).cast("timestamp") + F.expr(f"INTERVAL {CLOSES_AFTER}")
    dated = purchases.where(F.col("purchaseDate").isNotNull()).select("storeId", day.alias("day"), purchase_amount().alias("amount"), (F.col("arrived_at") >= closes).alias("late"))

    def totals(which: Column, number: str, amount: str) -> list[Column]:
        return [F.count_if(which).alias(number), F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0.0)).alias(amount)]

    return dated.groupBy("storeId", "day").agg(*totals(~F.col("late"), "purchases", "amount"), *totals(F.col("late"), "latePurchases", "lateAmount"))


def visit_purchases(purchases: DataFrame, slices: int | None = None) -> DataFrame:
    """Purchases whose customer, card, store and time are known, with ``startedAt``, the begin of their visit."""
    known = purchases.select("seq", *VISITOR, "purchaseDate", "itemPurchased", purchase_amount().alias("amount")).dropna(subset=[*VISITOR, "purchaseDate"])
    return with_group_start(materialised(known), VISITOR, "purchaseDate", PAUSE_SECONDS, "startedAt", slices)


def visits(bought: DataFrame) -> DataFrame:
    """One row per visit, named by its lowest ``seq``, with the card masked."""
    summed = bought.groupBy(*VISIT).agg(F.min("seq").alias("visitId"), F.max("purchaseDate").alias("endedAt"), F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    return summed.select("visitId", "customerId", "storeId", mask_card("creditCardNumber").alias("card"), "startedAt", "endedAt", "purchases", "amount")


def item_pairs(bought: DataFrame, paired_items: int = PAIRED_ITEMS) -> DataFrame:
    """How many visits hold both of two items, and each of them.

    Items are paired within their visit alone.  A visit with very many different
    items is dealt to several tasks, each of which pairs a part of its items with all.
    """
    held = materialised(bought.where(F.col("itemPurchased").isNotNull()).select(*VISIT, F.col("itemPurchased").alias("item")).distinct())
    counts = held.groupBy("item").agg(F.count("*").alias("n"))
    several = held.withColumn("items", F.count("*").over(Window.partitionBy(*VISIT))).where("items > 1")
    several = several.withColumn("parts", F.ceil(F.col("items") / paired_items))
    left = several.select(*VISIT, F.col("item").alias("itemA"), F.pmod(F.xxhash64("item"), "parts").alias("part"))
    right = several.select(*VISIT, F.col("item").alias("itemB"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, [*VISIT, "part"]).where("itemA < itemB").groupBy("itemA", "itemB").agg(F.count("*").alias("visits"))
    with_a = pairs.join(counts.toDF("itemA", "visitsA"), "itemA")
    return with_a.join(counts.toDF("itemB", "visitsB"), "itemB").select("itemA", "itemB", "visits", "visitsA", "visitsB")


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return decoded_arrivals(read_table(spark, folder, "purchase_log"))


def store_day_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of each store, late arrivals apart."""
    return store_days(accepted_once(_decoded(spark, folder)))


def store_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """What customers bought at a store within a short time."""
    return visits(visit_purchases(accepted_once(_decoded(spark, folder))))


def item_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items that customers buy on the same visit."""
    return item_pairs(visit_purchases(accepted_once(_decoded(spark, folder))))
