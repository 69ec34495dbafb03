"""Record and table schemas.

Record schemas follow the purchase topic's JSON field names, so some columns
are camelCase.  Table schemas are declared for every input so that no reader
ever infers one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a purchase record, in wire order.
PURCHASE_FIELDS = [
    "firstName",
    "lastName",
    "customerId",
    "creditCardNumber",
    "itemPurchased",
    "department",
    "employeeId",
    "quantity",
    "price",
    "purchaseDate",
    "zipCode",
    "storeId",
]

PURCHASE = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("creditCardNumber", T.StringType()),
        T.StructField("itemPurchased", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("employeeId", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("purchaseDate", T.TimestampType()),
        T.StructField("zipCode", T.StringType()),
        T.StructField("storeId", T.StringType()),
    ]
)

# A purchase with its arrival number, as the typed purchase table holds it.
PURCHASE_ROW = T.StructType([T.StructField("seq", T.LongType())] + PURCHASE.fields)

PATTERN = T.StructType(
    [
        T.StructField("zipCode", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

REWARD = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("purchaseTotal", T.DoubleType()),
        T.StructField("totalRewardPoints", T.LongType()),
        T.StructField("currentRewardPoints", T.IntegerType()),
        T.StructField("daysFromLastPurchase", T.IntegerType()),
    ]
)

SHARE_VOLUME = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("industry", T.StringType()),
    ]
)

# Rows of a topic as this library writes them: value is JSON text.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

REJECT = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType())]
)

# Input tables: topics landed as files, and tables written by earlier runs.
TABLES: dict[str, T.StructType] = {
    "purchase_log": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
        ]
    ),
    "purchase_rows": PURCHASE_ROW,
    "text_log": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
        ]
    ),
    "share_ticks": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("shares", T.IntegerType()),
            T.StructField("industry", T.StringType()),
            T.StructField("traded_at", T.TimestampType()),
            T.StructField("action", T.StringType()),
        ]
    ),
    "ranking_snapshots": T.StructType(
        [
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("industry", T.StringType()),
            T.StructField("taken_at", T.TimestampType()),
            T.StructField("ranking", T.StringType()),
        ]
    ),
    "joined_purchase_log": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
        ]
    ),
    "reward_balances": T.StructType(
        [
            T.StructField("customerId", T.StringType()),
            T.StructField("customerName", T.StringType()),
            T.StructField("totalRewardPoints", T.LongType()),
            T.StructField("saved_at", T.TimestampType()),
        ]
    ),
}
