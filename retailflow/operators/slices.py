"""Cutting an ordered input into slices of about equal size.

What depends on the rows before a row (a running total, the previous purchase)
is worked out within slices of the order, and each key's earlier slices are
summed up in one small row per key and slice.  A key with a large share of all
rows so spreads over as many tasks as there are slices.

The cuts are quantiles of the order itself, so one outlying value leaves the
slices even.  Rows with equal order always share a slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION = "_slice_position"


def position(order: Column | str) -> Column:
    """A numeric or time column as a number that rises with it."""
    return (F.col(order) if isinstance(order, str) else order).cast("double")


def slice_count(df: DataFrame, slices: int | None = None) -> int:
    """How many slices to cut, by default as many as there are shuffle partitions."""
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def crowded(df: DataFrame, keys: list[str], slices: int | None = None) -> Column:
    """Whether a row's key may have too many rows to leave them in one task.

    Rows are counted per hash bucket of their keys, so there are only as many
    counts as the slices ask for, however many keys there are.  All keys of a
    bucket with more than a sixteenth of an even slice count as crowded; every
    other key has fewer rows than that.
    """
    slices = slice_count(df, slices)
    bucket = F.pmod(F.hash(*keys), F.lit(32 * slices))
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows")).collect()
    limit = sum(r["rows"] for r in counts) / (16 * slices)
    return bucket.isin([r["bucket"] for r in counts if r["rows"] > limit])


def quantile_cuts(df: DataFrame, order: Column | str, slices: int | None = None) -> list[float]:
    """Values that cut ``df`` into slices with about equally many rows.

    One pass over one column; the sketches it merges stay small however many rows
    there are.  By default there are as many slices as shuffle partitions.
    """
    slices = slice_count(df, slices)
    if slices < 2:
        return []
    shares = [i / slices for i in range(1, slices)]
    return sorted(set(df.select(position(order).alias(_POSITION)).approxQuantile(_POSITION, shares, 1 / (4 * slices))))


def add_slice(df: DataFrame, order: Column | str, cuts: list[float], name: str) -> DataFrame:
    """Add each row's slice number; rows without an order share the highest one."""
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol=_POSITION, outputCol=name, handleInvalid="keep").transform(df.withColumn(_POSITION, position(order)))
    return placed.withColumn(name, F.col(name).cast("int")).drop(_POSITION)


def earlier_slices(df: DataFrame, keys: list[str], slice_col: str, own: Column, combine: Callable[[str], Column], name: str) -> DataFrame:
    """What each key's earlier slices come to, one row per key and slice that has any.

    ``own`` sums up the rows of one slice and ``combine`` those sums.
    """
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, slice_col).agg(own.alias("_own"))
    return sums.withColumn(name, combine("_own").over(before)).where(F.col(name).isNotNull()).drop("_own")
