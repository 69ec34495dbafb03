"""Running totals per key in arrival order, safe against hot keys.

A running total is a window sum over ``partitionBy(key).orderBy(order)``.
Spark evaluates one window partition in one task, so a key that holds a
large share of all rows (a walk-in account, the ``null,null`` name) would
land whole in one task.  Keys with many rows are therefore cut into slices of
the order (see ``operators.slices``) and summed per slice; all others stay
whole, as a single slice:

1. rows are exchanged by ``(key, slice)``;
2. a window over ``(key, slice)`` gives each row its running sum within the
   slice;
3. a second, narrow pass (Catalyst prunes it to the key, order and value
   columns) sums each ``(key, slice)`` of the cut keys with map-side partial
   aggregation, and a small window over each key's slices gives the carry:
   the sum of the key's earlier slices;
4. the carries join back on ``(key, slice)``; the big side is already
   partitioned and sorted for that join, only the carries move.

A hot key thus spreads over as many tasks as there are slices, and only hot
keys pay for it: the many others have no carries to work out and move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.slices import add_slice, crowded, earlier_slices, quantile_cuts

_SLICE = "_rt_slice"


def _filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast(dtype)
    return F.lit(0).cast(dtype)


def running_total(
    df: DataFrame,
    keys: list[str] | str,
    order: str,
    value: str,
    out: str,
    *,
    leading: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows with ``order`` up
    to and including this row's.  ``order`` must be unique within a key.
    Sums are 64-bit; null values add nothing; null keys form one group.

    ``leading`` names a boolean column marking rows that precede all others
    of their key whatever their ``order`` (for example a saved opening
    balance); their ``order`` may be null.  ``slices`` is their number, by default
    that of the shuffle partitions.  ``df`` is read four times, three of them for
    few columns, so it should be a table, not a long computation.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    # Sums of whole numbers have 64 bits anyway; a widened copy would only be exchanged too.
    whole = isinstance(df.schema[value].dataType, T.IntegralType)
    val = F.col(value) if whole else F.col(value).cast("long")
    first = [F.col(leading).desc()] if leading is not None else []

    # Non-null stand-ins for the keys (value, is-null flag) so that the carry
    # join is a plain equi-join on the very columns the rows are exchanged by.
    # Keys that are never null stand for themselves.
    part: list[str] = []
    staged = df
    restored = {c: F.col(c) for c in cols}
    for i, k in enumerate(keys):
        if not df.schema[k].nullable:
            part.append(k)
            continue
        staged = staged.withColumn(f"_rt_k{i}", F.coalesce(F.col(k), _filler(df.schema[k].dataType)))
        staged = staged.withColumn(f"_rt_n{i}", F.col(k).isNull())
        part += [f"_rt_k{i}", f"_rt_n{i}"]
        restored[k] = F.when(~F.col(f"_rt_n{i}"), F.col(f"_rt_k{i}")).alias(k)

    spread = crowded(staged, part, slices)
    sliced = add_slice(staged, order, quantile_cuts(staged.where(spread), order, slices), _SLICE)
    later = spread if leading is None else spread & ~F.coalesce(F.col(leading), F.lit(False))
    sliced = sliced.withColumn(_SLICE, F.when(later, F.col(_SLICE)).otherwise(F.lit(0)))

    within = Window.partitionBy(*part, _SLICE).orderBy(*first, F.col(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = sliced.withColumn("_rt_run", F.sum(val).over(within))

    carries = earlier_slices(sliced.where(spread), part, _SLICE, F.sum(val), F.sum, "_rt_carry")
    joined = running.join(carries, [*part, _SLICE], "left")
    total = F.coalesce(F.col("_rt_run"), F.lit(0)) + F.coalesce(F.col("_rt_carry"), F.lit(0))
    return joined.select(*restored.values(), total.alias(out))
