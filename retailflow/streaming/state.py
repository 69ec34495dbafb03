"""Keyed running totals kept in Spark's state store.

Row windows are not available on streams, so the running total per key is a
stateful step: each micro-batch brings some rows of a key, they are ordered
by arrival, summed cumulatively on top of the stored total, and the new
total is stored.  State never expires: totals are lifetime balances.  They
lie in RocksDB on the executors' disks, with their changes in the checkpoint
folder, so they survive a restart and need not fit into memory.  A hot key's
rows of one micro-batch meet in one task, so micro-batch size
(``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``) bounds that task.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark import cloudpickle

# Python workers receive this module's pandas functions by value, so they run
# without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB."""
    if spark.conf.get(PROVIDER, None) != ROCKSDB:
        spark.conf.set(PROVIDER, ROCKSDB)


class RunningTotal(StatefulProcessor):
    """Adds each row's value to its key's stored total."""

    def __init__(self, order: str, value: str, out: str):
        self.order, self.value, self.out = order, value, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        self.total.update((int(initialState["total"].iloc[0]),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        before = self.total.get()[0] if self.total.exists() else 0
        sums = pdf[self.value].fillna(0).astype("int64").cumsum() + before
        pdf[self.out] = sums.to_numpy()
        self.total.update((int(sums.iloc[-1]),))
        yield pdf

    def close(self) -> None:
        pass


def running_total_stream(df: DataFrame, key: str, order: str, value: str, out: str, opening: DataFrame | None = None) -> DataFrame:
    """Append ``out`` = the key's total including this row, across batches.

    Column names must not begin with an underscore, as they name fields in Python.

    ``opening`` holds balances to start from, as ``key`` and ``total``, one row
    per key.  They enter the state with the first micro-batch and never again,
    as a restarted stream goes on from the state.
    """
    use_disk_state(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType())])
    initial = None if opening is None else opening.select(key, F.col("total").cast("long").alias("total")).groupBy(key)
    return df.groupBy(key).transformWithStateInPandas(
        RunningTotal(order, value, out), outputStructType=schema, outputMode="Append", timeMode="None", initialState=initial
    )
