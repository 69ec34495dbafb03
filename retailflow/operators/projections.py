"""Per-record projections: masking, patterns, rewards, tiers and keys.

All are narrow transforms (no shuffle) and work on batch and streaming
frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.cards import mask_card
from retailflow.functions.rewards import name_key, purchase_amount, reward_points
from retailflow.functions.wire import encode_json

# Points at or above which a purchase's reward goes to the high tier.
HIGH_POINTS = 50


def mask_cards(df: DataFrame, card: str = "creditCardNumber") -> DataFrame:
    """Replace the card column by its mask; other columns unchanged."""
    return df.withColumn(card, mask_card(card))


def purchase_patterns(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One buying pattern per purchase: zip code, item, date, amount."""
    return df.select(
        *keep,
        F.col("zipCode"),
        F.col("itemPurchased").alias("item"),
        F.col("purchaseDate").alias("date"),
        purchase_amount().alias("amount"),
    )


def purchase_rewards(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One reward per purchase, filed under the customer's name."""
    points = reward_points()
    return df.select(
        *keep,
        name_key().alias("customerId"),
        purchase_amount().alias("purchaseTotal"),
        points.cast("long").alias("totalRewardPoints"),
        points.alias("currentRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    )


def reward_tier(points: Column | str = "totalRewardPoints", threshold: int = HIGH_POINTS) -> Column:
    """``high`` when points reach the threshold, else ``low``."""
    p = F.col(points) if isinstance(points, str) else points
    return F.when(p >= threshold, F.lit("high")).otherwise(F.lit("low"))


def reward_tiers(rewards: DataFrame, threshold: int = HIGH_POINTS) -> DataFrame:
    """Add the tier of each reward; tests one purchase's points only."""
    return rewards.withColumn("tier", reward_tier("totalRewardPoints", threshold))


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Set the record key to an expression of the row."""
    return df.withColumn(name, key)


def key_by_card(df: DataFrame, card: str = "creditCardNumber", name: str = "key") -> DataFrame:
    """Key each record by its masked card (masking first, so keys collide)."""
    return df.withColumn(name, mask_card(card))


def key_by_customer_date(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Key by (customer account, purchase time), also as JSON text."""
    return df.select(
        *keep,
        F.col("customerId"),
        F.col("purchaseDate").alias("transactionDate"),
        encode_json(F.col("customerId"), F.col("purchaseDate").alias("transactionDate")).alias("key"),
    )
