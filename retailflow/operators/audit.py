"""Audit lines for topic records, as a printer would write them.

The lines are an extra output of the same scan (one more column or one more
generated record), so auditing never changes or re-reads the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.text import printer_line, trace_line


def with_trace(rows: DataFrame, label: str | Column | None = None, name: str = "line") -> DataFrame:
    """Add ``[label]: key, value`` per record; the label defaults to its topic."""
    lab = F.col("topic") if label is None else (F.lit(label) if isinstance(label, str) else label)
    line = F.concat(
        F.lit("["), lab, F.lit("]: "),
        F.coalesce(F.col("key"), F.lit("null")), F.lit(", "), F.coalesce(F.col("value"), F.lit("null")),
    )
    return rows.withColumn(name, line)


def with_printer_line(rows: DataFrame, printer: str, name: str = "line") -> DataFrame:
    """Add ``[printer] Key [key] Value[value]`` per record."""
    return rows.withColumn(name, printer_line(F.col("key"), F.col("value"), printer))


__all__ = ["trace_line", "with_printer_line", "with_trace"]
