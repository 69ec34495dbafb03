"""Numbering all rows of a table in one order, without bringing them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.slices import add_slice, quantile_cuts

_SLICE, _BEFORE = "_number_slice", "_number_before"


def number_rows(df: DataFrame, order: list[str], name: str, slices: int | None = None) -> DataFrame:
    """Add each row's place, from 1 without gaps, by the columns ``order``.

    The first of them, a number or time without nulls, cuts the rows into slices.
    A row's place is its place within its slice behind the rows of all earlier
    slices, whose numbers come from one small row each.  ``df`` is read three
    times and so should be a table, not a long computation.
    """
    sliced = add_slice(df, order[0], quantile_cuts(df, order[0], slices), _SLICE)
    earlier = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(_SLICE).agg(F.count("*").alias("n"))
    before = sizes.select(_SLICE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(_BEFORE))
    within = F.row_number().over(Window.partitionBy(_SLICE).orderBy(*order))
    placed = sliced.withColumn(name, within).join(F.broadcast(before), _SLICE)  # one row per slice
    return placed.select((F.col(name) + F.col(_BEFORE)).alias(name), *df.columns)
