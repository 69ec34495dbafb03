"""Latest-value tables built from keyed change streams.

A stream of keyed records read as upserts gives a table holding, per key,
the record that arrived last.  ``max_by`` over a struct of the row plans as
a partial aggregate before the exchange, so a key shared by many records
(every malformed card masks to ``xxxx``) is folded map-side and never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_latest_row"


def latest_by_key(
    df: DataFrame,
    key: str,
    order: str,
    deleted: Column | None = None,
) -> DataFrame:
    """One row per non-null key: the row with the highest ``order``.

    ``deleted`` marks delete records (for example a null value); a key whose
    latest record is a delete has no row.  The delete flag travels inside the
    aggregated struct and is applied after aggregating, so an older record
    never resurfaces.
    """
    cols = [c for c in df.columns if c != key]
    flagged = df.filter(F.col(key).isNotNull())
    payload = [F.col(c) for c in cols]
    if deleted is not None:
        payload.append(deleted.alias("_deleted"))
    latest = flagged.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order)).alias(_ROW))
    out = latest.select(key, *[F.col(f"{_ROW}.{c}").alias(c) for c in cols], *(
        [F.col(f"{_ROW}._deleted").alias("_deleted")] if deleted is not None else []
    ))
    if deleted is not None:
        out = out.filter(~F.col("_deleted")).drop("_deleted")
    return out


def latest_per_batch(df: DataFrame, key: str, order: str, batch: str) -> DataFrame:
    """The newest record per key within each micro-batch ``batch``."""
    cols = [c for c in df.columns if c not in (key, batch)]
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(batch, key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias(_ROW))
    )
    return latest.select(batch, key, *[F.col(f"{_ROW}.{c}").alias(c) for c in cols])


def shared_keys(df: DataFrame, key: str, owner: str, min_owners: int = 2) -> DataFrame:
    """Keys used by at least ``min_owners`` distinct non-null owners.

    Returns key, ``accounts`` (distinct non-null owners) and ``purchases``
    (all rows with the key, null owners included).  Distinct owners are
    counted by first folding rows to (key, owner) pairs, so the count never
    holds a key's owners in one set.
    """
    pairs = df.groupBy(key, owner).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = pairs.groupBy(key).agg(
        F.count(F.col(owner)).alias("accounts"),
        F.sum("_rows").alias("purchases"),
    )
    return per_key.filter(F.col("accounts") >= min_owners).select(
        key, F.col("accounts").cast("long"), F.col("purchases").cast("long")
    )
