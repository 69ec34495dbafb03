"""Routing records by predicate, and merging routed streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Departments the latest-purchase table keeps, as branch name and department.
DEPARTMENT_BRANCHES = (("tools", "Tools"), ("books", "Books"))


def branch_of(predicates: list[tuple[str, Column]]) -> Column:
    """Name of the first predicate a row satisfies, or null for none."""
    expr = None
    for name, pred in predicates:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return expr


def branch(df: DataFrame, predicates: list[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """Tag each row with its first matching branch and drop rows matching none.

    One filter over one scan: the branches are a column, not separate frames.
    """
    return df.withColumn(name, branch_of(predicates)).filter(F.col(name).isNotNull())


def department_predicates(
    department: str = "department", branches=DEPARTMENT_BRANCHES
) -> list[tuple[str, Column]]:
    """Whole-string, case-insensitive department tests (no trimming)."""
    return [(b, F.lower(F.col(department)) == d.lower()) for b, d in branches]


def department_split(df: DataFrame, department: str = "department", branches=DEPARTMENT_BRANCHES) -> DataFrame:
    """Keep Tools and Books purchases, tagged with their branch."""
    return branch(df, department_predicates(department, branches))


def merge_streams(*frames: DataFrame) -> DataFrame:
    """Union of frames of one shape, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def repartition_by_key(df: DataFrame, key: str = "key", partitions: int | None = None) -> DataFrame:
    """Bring rows with equal keys into one partition before a keyed write.

    Rows are unchanged.  Every row of a key lands in the same partition, so
    a key holding many rows makes that partition large; do not put this in
    front of ``groupBy`` or a window, which exchange by key themselves.
    """
    if partitions is None:
        return df.repartition(F.col(key))
    return df.repartition(partitions, F.col(key))
