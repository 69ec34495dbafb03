"""Encoding typed rows as JSON topic values in the purchase wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.rewards import name_key, purchase_amount, reward_points
from retailflow.functions.wire import encode_json
from retailflow.schemas import PURCHASE_FIELDS


def purchase_json(card: Column | None = None) -> Column:
    """JSON of the 12 purchase fields; ``card`` replaces the card column."""
    cols = [
        (card.alias(f) if (card is not None and f == "creditCardNumber") else F.col(f))
        for f in PURCHASE_FIELDS
    ]
    return encode_json(*cols)


def pattern_json() -> Column:
    """JSON of the buying pattern of a purchase row."""
    return encode_json(
        F.col("zipCode"),
        F.col("itemPurchased").alias("item"),
        F.col("purchaseDate").alias("date"),
        purchase_amount().alias("amount"),
    )


def reward_json(total: Column | None = None) -> Column:
    """JSON of the reward of a purchase row.

    ``total`` replaces totalRewardPoints (a running total); by default it is
    the purchase's own points.
    """
    points = reward_points()
    return encode_json(
        name_key().alias("customerId"),
        purchase_amount().alias("purchaseTotal"),
        (total if total is not None else points.cast("long")).alias("totalRewardPoints"),
        points.alias("currentRewardPoints"),
        F.lit(0).alias("daysFromLastPurchase"),
    )
