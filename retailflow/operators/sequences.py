"""What came before or after: a row's neighbours in time, and groups of rows close in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.slices import add_slice, earlier_slices, quantile_cuts

_SLICE, _EARLIER, _SPAN, _FOUND = "_seq_slice", "_seq_earlier", "_seq_span", "_seq_found"


def with_previous_time(df: DataFrame, key: str, time: str, tie: str, name: str, slices: int | None = None) -> DataFrame:
    """Add the time of the key's row directly before each row, in the order of ``time``, then ``tie``.

    It is null for a key's first row and for rows without a time, which are
    nobody's previous row either.  ``key`` must not be null.  Only slices of a
    key meet in a task; the first row of a slice takes the latest time of the
    slices before.
    """
    sliced = add_slice(df, time, quantile_cuts(df, time, slices), _SLICE)
    earlier = earlier_slices(sliced, [key], _SLICE, F.max(time), F.max, _EARLIER)
    within = Window.partitionBy(key, _SLICE).orderBy(time, tie)
    found = sliced.withColumn(name, F.lag(time).over(within)).join(earlier, [key, _SLICE], "left")
    previous = F.when(F.col(time).isNotNull(), F.coalesce(name, _EARLIER))
    return found.select(*df.columns, previous.alias(name))


def latest_within(events: DataFrame, keys: list[str], time: str, tie: str, wanted: Column, candidate: Column, seconds: int, found: Column) -> DataFrame:
    """For each wanted row, ``found`` of the latest candidate row of its keys up to so many seconds earlier.

    Returns the wanted rows that have one, with it as the column ``found``.  Both
    ends count; of candidates at one time the one with the highest ``tie`` is
    taken.  Rows with a null key or time match nothing.

    Time is cut into spans of that length, and every candidate also stands in the
    span after its own.  The latest candidate of a span up to the wanted row is
    then the answer, or there is none: one ordered pass over each span instead of
    a join of all pairs, and a key with many rows spreads over its spans.
    """
    micros = seconds * 1_000_000
    span = F.floor(F.unix_micros(time) / F.lit(micros))
    known = events.where(F.col(time).isNotNull())
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    own = F.struct(span.alias("span"), wanted.alias("wanted"), F.when(candidate, F.struct(F.col(time).alias("time"), found.alias("row"))).alias("row"))
    later = F.struct((span + 1).alias("span"), F.lit(False).alias("wanted"), F.struct(F.col(time).alias("time"), found.alias("row")).alias("row"))
    placed = known.where(wanted | candidate).select("*", F.explode(F.when(candidate, F.array(own, later)).otherwise(F.array(own))).alias(_SPAN))
    # A candidate at the same instant still counts, so candidates go first.
    order = Window.partitionBy(*keys, f"{_SPAN}.span").orderBy(time, F.col(f"{_SPAN}.row").isNull(), tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = placed.withColumn(_FOUND, F.last(f"{_SPAN}.row", ignorenulls=True).over(order))
    near = F.unix_micros(time) - F.unix_micros(f"{_FOUND}.time") <= micros
    return last.where(F.col(f"{_SPAN}.wanted") & near).select(*events.columns, F.col(f"{_FOUND}.row").alias("found"))


def with_next_row(df: DataFrame, key: str, order: str, next_row: Column, name: str, slices: int | None = None) -> DataFrame:
    """Add ``next_row`` of the key's next row in ``order``, null for its last; repeated rows count once.

    Only slices of a key meet in a task; the last row of a slice takes the first
    row of the key's next slice.
    """
    sliced = add_slice(df, order, quantile_cuts(df, order, slices), _SLICE)
    firsts = sliced.groupBy(key, _SLICE).agg(F.min_by(next_row, order).alias("_own"))
    later = firsts.select(key, _SLICE, F.lead("_own").over(Window.partitionBy(key).orderBy(_SLICE)).alias(_FOUND))
    rows = sliced.repartition(key, _SLICE).distinct()
    within = rows.withColumn(name, F.lead(next_row).over(Window.partitionBy(key, _SLICE).orderBy(order)))
    return within.join(later, [key, _SLICE], "left").select(*df.columns, F.coalesce(name, _FOUND).alias(name))


def with_group_start(df: DataFrame, keys: list[str], time: str, seconds: int, name: str, slices: int | None = None) -> DataFrame:
    """Add the time at which each row's group began.

    Rows of the same keys are one group as long as no more than so many seconds
    lie between one and the next.  Keys and times must not be null.

    Groups are found within slices of time.  What goes on across a cut is told by
    one small row for each key and slice: its first and last time, and the start
    of its last group.  So a key with many rows, and a group without an end, spread
    over many tasks.  ``df`` is read three times and so should be a table.
    """
    near = lambda a, b: F.unix_micros(b) - F.unix_micros(a) <= seconds * 1_000_000
    sliced = add_slice(df, time, quantile_cuts(df, time, slices), _SLICE)
    within = Window.partitionBy(*keys, _SLICE).orderBy(time)
    timed = sliced.withColumn(_EARLIER, F.lag(time).over(within))
    begins = F.when(F.col(_EARLIER).isNull() | ~near(_EARLIER, time), F.col(time))
    started = timed.withColumn(name, F.max(begins).over(within)).drop(_EARLIER)

    of_key = Window.partitionBy(*keys).orderBy(_SLICE)
    ends = started.groupBy(*keys, _SLICE).agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max(name).alias("_begun"))
    ends = ends.withColumn("_goes_on", F.coalesce(near(F.lag("_last").over(of_key), "_first"), F.lit(False)))
    # A slice that only carries on an earlier group begins none of its own.
    own = F.when(~(F.col("_goes_on") & (F.col("_begun") == F.col("_first"))), F.col("_begun"))
    carried = ends.withColumn(_FOUND, F.max(own).over(of_key.rowsBetween(Window.unboundedPreceding, -1))).where("_goes_on")
    joined = started.join(carried.select(*keys, _SLICE, "_first", _FOUND), [*keys, _SLICE], "left")
    return joined.select(*df.columns, F.when(F.col(name) == F.col("_first"), F.col(_FOUND)).otherwise(F.col(name)).alias(name))
