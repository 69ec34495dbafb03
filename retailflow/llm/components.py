"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import scratch_path


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, from edges ``a`` and ``b``.

    In each round the smaller root at either end of an edge is offered to the
    other end and to that end's root, and every node follows its root one step
    further, so rounds grow with the logarithm of a component's size.  Offers are
    reduced to the smallest per node before they are exchanged, whatever the
    number of a node's neighbours.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near, far = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        offers = both.join(near, "a").join(far, "b").where("root_b < root_a").select(F.explode(F.array("a", "root_a")).alias("node"), F.col("root_b").alias("root"))
        further = roots.toDF("n", "node").join(roots, "node").select(F.col("n").alias("node"), "root")
        own = roots.select("node", "root", F.col("root").alias("was"))
        unknown = F.lit(None).cast("long").alias("was")
        moved = written(own.union(offers.select("*", unknown)).union(further.select("*", unknown)).groupBy("node").agg(F.min("root").alias("root"), F.max("was").alias("was")))
        roots = moved.select("node", "root")
        if moved.where("root < was").isEmpty():
            return roots


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared scratch folder.

    Unlike a checkpoint it has its true size, which matters in a loop: estimates
    of repeated joins multiply.
    """
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
