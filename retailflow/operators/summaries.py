"""Grouped summaries that fold rows before they are exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_deliveries(df: DataFrame, fields: list[str], seq: str = "seq", deliveries: Column | None = None) -> DataFrame:
    """One row for rows that agree in all ``fields``, null equal to null: the lowest ``seq`` and ``deliveries``, their number.

    With ``deliveries`` the rows are themselves such results, whose numbers add
    up; folding results of parts gives the result of the whole.
    """
    number = F.count("*") if deliveries is None else F.sum(deliveries)
    return df.groupBy(*fields).agg(F.min(seq).alias(seq), number.alias("deliveries")).select(seq, *fields, "deliveries")


def most_frequent(df: DataFrame, groups: list[str], item: str, amount: str) -> DataFrame:
    """Rows, summed ``amount`` and most frequent non-null ``item`` of each group, the smallest if several tie.

    Items are counted first, so a group never gathers its rows, only one row for
    each of its items.
    """
    counted = df.groupBy(*groups, item).agg(F.count("*").alias("n"), F.sum(amount).alias("part"))
    best = F.min(F.when(F.col(item).isNotNull(), F.struct((-F.col("n")).alias("less"), F.col(item).alias("item"))))
    return counted.groupBy(*groups).agg(F.sum("n").alias("rows"), F.sum("part").alias("amount"), best.alias("best")).select(
        *groups, "rows", "amount", F.col("best.item").alias("top"), F.coalesce(-F.col("best.less"), F.lit(0)).alias("top_rows")
    )


#: Offsets that are looked at together; a partition is never gathered as a whole.
BLOCK = 65_536


def stop_points(records: DataFrame, partition: list[str], offset: str, seq: str, reason: str, block: int = BLOCK) -> DataFrame:
    """How far a reader that stops at the first bad record gets in each partition.

    ``reason`` is null for good records.  Returns the partition columns,
    ``records``, ``firstOffset``, ``lastOffset``, ``missingOffsets``,
    ``badRecords``, ``stopOffset``, ``stopReason`` and ``waiting``, the records
    at the stop and behind it.

    Records are exchanged once, by block of offsets.  Each block finds its own
    first bad offset and what waits from there on; the blocks of a partition then
    combine from one small row each.
    """
    key = [*partition, "_block"]
    blocks = records.select(*partition, F.floor(F.col(offset) / block).alias("_block"), F.col(offset).alias("_offset"), F.col(seq).alias("_seq"), F.col(reason).alias("_reason"))
    bad = F.when(F.col("_reason").isNotNull(), F.struct("_offset", "_seq", "_reason"))
    offsets = blocks.repartition(*key).groupBy(*key, "_offset").agg(F.count("*").alias("n"), F.count("_reason").alias("bad"), F.min(bad).alias("stop"))
    offsets = offsets.withColumn("own_stop", F.min("stop").over(Window.partitionBy(*key)))
    behind = F.when(F.col("_offset") >= F.col("own_stop._offset"), F.col("n")).otherwise(0)
    summed = offsets.groupBy(*key).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("offsets"), F.min("_offset").alias("low"), F.max("_offset").alias("high"),
        F.min("stop").alias("stop"), F.sum(behind).alias("behind"),
    )
    # Blocks before the partition's first bad one are read whole, and of that one what lies before its stop.
    earlier = Window.partitionBy(*partition).orderBy("_block")
    stopped = F.max(F.col("stop").isNotNull()).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    waits = F.when(F.coalesce(stopped, F.lit(False)), F.col("n")).otherwise(F.col("behind"))
    total = summed.withColumn("waits", waits).groupBy(*partition).agg(
        F.sum("n").alias("records"), F.min("low").alias("firstOffset"), F.max("high").alias("lastOffset"), F.sum("offsets").alias("offsets"),
        F.sum("bad").alias("badRecords"), F.min("stop").alias("stop"), F.sum("waits").alias("waiting"),
    )
    return total.select(
        *partition, "records", "firstOffset", "lastOffset", (F.col("lastOffset") - F.col("firstOffset") + 1 - F.col("offsets")).alias("missingOffsets"),
        "badRecords", F.col("stop._offset").alias("stopOffset"), F.col("stop._reason").alias("stopReason"), "waiting",
    )
