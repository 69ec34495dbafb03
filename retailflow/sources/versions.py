"""Tables kept as folders of micro-batches, each published by one row.

Every attempt at a batch writes a folder of its own and is then published by one
row in ``_published``.  Readers take the last published attempt of each batch, so
a retry never changes what they see, and a batch without rows counts too.
Nothing is ever deleted.

``fold_batches`` folds all batches but the newest into one, the base.  From then
on readers open the base and the batches after it, and no older file.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
ATTEMPT = "attempt"
PUBLISHED = "_published"
_PUBLISHED_ROW = f"{BATCH} long, {ATTEMPT} string, base boolean"


def append_batch(df: DataFrame, path: str, batch_id: int, base: bool = False) -> None:
    """Write one attempt at a batch and publish it; a base stands for all earlier batches too."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(path, f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}"))
    row = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias(BATCH), F.lit(attempt).alias(ATTEMPT), F.lit(base).alias("base"))
    row.write.mode("append").parquet(os.path.join(path, PUBLISHED))


def live_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The attempt to read for each batch from the last base on; empty if nothing was published."""
    try:
        published = spark.read.schema(_PUBLISHED_ROW).parquet(os.path.join(path, PUBLISHED))
    except AnalysisException:  # the folder does not exist yet
        return {}
    last = published.groupBy(BATCH).agg(F.max_by(F.struct(ATTEMPT, "base"), ATTEMPT).alias("last"))
    rows = last.select(BATCH, "last.*").collect()
    base = max((r[BATCH] for r in rows if r.base), default=None)
    return {r[BATCH]: r[ATTEMPT] for r in rows if base is None or r[BATCH] >= base}


def read_batches(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """All live batches of a table (or ``only`` some), each once, with their ``batch_id``."""
    live = live_batches(spark, path)
    folders = [os.path.join(path, f"{BATCH}={b}", f"{ATTEMPT}={a}") for b, a in sorted(live.items()) if only is None or b in only]
    return spark.read.option("basePath", path).parquet(*folders).withColumn(BATCH, F.col(BATCH).cast("long")).drop(ATTEMPT)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch of a table whose every batch is a whole version; it may be empty."""
    return read_batches(spark, path, [max(live_batches(spark, path))]).drop(BATCH)


def write_version(df: DataFrame, path: str) -> None:
    """Publish ``df`` as the table's next version; readers see the old one until it is complete."""
    append_batch(df, path, max(live_batches(df.sparkSession, path), default=-1) + 1)


def fold_batches(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Fold the live batches into one base by ``fold``, which must give rows that can be folded again.

    The newest batch stays as it is, as a restarted stream may write it anew.
    """
    older = sorted(live_batches(spark, path))[:-1]
    if len(older) > 1:
        append_batch(fold(read_batches(spark, path, older).drop(BATCH)), path, older[-1], base=True)
