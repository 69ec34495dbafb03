"""From raw documents to token-id files, in stages that can each be run again.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before kept, and the folder of tables, and returns the documents
it keeps in the columns it got; the last returns what the token-id files hold.
``run`` writes each stage's documents as Parquet in the session's shared scratch
folder and reads them again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.benchmark_leaks import benchmark_leaks
from retailflow.llm.mixing import repeat_documents
from retailflow.llm.near_copies import near_copies
from retailflow.llm.quality import good_documents
from retailflow.llm.tables import broadcast_if_small, cut_lineage, read_documents
from retailflow.llm.token_files import token_ids_of
from retailflow.session import scratch_path
from retailflow.sources.tables import read_table


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop the documents with these keys."""
    return docs.join(broadcast_if_small(cut_lineage(doc_ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line-labelling field finds bad."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return without(docs, near_copies(docs).where(F.col("doc_id") != F.col("class_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without(docs, benchmark_leaks(docs, read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their word targets."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token-id files."""
    return token_ids_of(docs)


STAGES = [
    ("quality", drop_bad),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
