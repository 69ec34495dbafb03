"""Topics as folders of files, read and written by Structured Streaming.

A topic is a folder of Parquet files whose rows are the topic's records.  A
job reads it with ``readStream`` and a declared schema and writes every
output through one file sink partitioned by the output name, so a single
scan feeds all outputs and the sink's commit log makes each run
exactly-once: a stopped job restarted from its checkpoint resumes where it
left off, without lost or repeated rows.

Kafka works the same way through ``kafka_options``; it is not exercised here
because no broker runs in the test environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Name of the output partition that holds rejected records (seq, reason).
REJECTS = "rejects"


def read_topic_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic folder with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Reader options for a Kafka topic (``readStream.format("kafka")``)."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic as ``seq, key, value, arrived_at`` text records.

    ``seq`` orders records of a one-partition topic by offset; with several
    partitions pass records through an order of (timestamp, partition,
    offset) instead.  Needs the Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic)).load()
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )


def write_kafka_topics(
    rows: DataFrame, bootstrap_servers: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``topic, key, value`` rows to their Kafka topics (rejects stay out).

    Kafka's sink delivers at least once; consumers fold repeats by ``seq``,
    which travels in a record header.
    """
    out = rows.filter(F.col("topic") != REJECTS).select(
        "topic",
        "key",
        "value",
        F.array(F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))).alias(
            "headers"
        ),
    )
    writer = (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("includeHeaders", "true")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, path: str, name: str | None = None, column: str = "topic") -> DataFrame:
    """Batch read of a sink folder, optionally one named output.

    Reads through the folder root so that only files committed by the sink's
    log are seen.
    """
    df = spark.read.parquet(path)
    if name is not None:
        df = df.filter(F.col(column) == name)
    return df
