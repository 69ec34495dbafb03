"""Text jobs: the upper-cased banner stream and its audit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.text import banner, printer_line, trace_line
from retailflow.sources.tables import read_table
from retailflow.sources.topics import REJECTS

OUT_TOPIC = "out-topic"
AUDIT = "audit"
SRC_TOPIC = "src-topic"


def banner_rows(text: DataFrame, topic: str = OUT_TOPIC, audit: bool = False) -> DataFrame:
    """``topic, key, value, seq, reason``: banners, and rejects for null values.

    A null value cannot be upper-cased; it becomes a reject (reason
    ``null_value``) instead of an output record.  With ``audit`` every banner
    also yields its print line under topic ``audit``, from the same scan.
    """
    is_null = F.col("value").isNull()
    none = F.lit(None).cast("string")

    def rec(t, k, v, r):
        return F.struct(F.lit(t).alias("topic"), k.alias("key"), v.alias("value"), r.alias("reason"))

    out = [rec(topic, F.col("key"), banner("value"), none)]
    if audit:
        out.append(rec(AUDIT, none, trace_line(F.col("key"), banner("value")), none))
    records = F.when(is_null, F.array(rec(REJECTS, none, none, F.lit("null_value")))).otherwise(F.array(*out))
    return text.select("seq", F.inline(records)).select("topic", "key", "value", "seq", "reason")


def audit_lines(text: DataFrame) -> DataFrame:
    """seq, line: the labelled print line of every banner record."""
    return text.filter(F.col("value").isNotNull()).select(
        "seq", trace_line(F.col("key"), banner("value")).alias("line")
    )


def printer_lines(text: DataFrame, name: str = SRC_TOPIC) -> DataFrame:
    """seq, line: the hand-written printer's line for every raw record."""
    return text.select("seq", printer_line(F.col("key"), F.col("value"), name).alias("line"))


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_log")


def text_banner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Banner records for out-topic."""
    rows = banner_rows(_text(spark, folder))
    return rows.filter(F.col("topic") != REJECTS).select("topic", "key", "value", "seq")


def text_banner_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Text records that could not be rewritten (null values)."""
    rows = banner_rows(_text(spark, folder))
    return rows.filter(F.col("topic") == REJECTS).select("seq", "reason")


def trace_records(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines of the banner stream."""
    return audit_lines(_text(spark, folder))


def trace_lines_named(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines of the raw text stream in the printer's format."""
    return printer_lines(_text(spark, folder))
