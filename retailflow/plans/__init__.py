"""Whole jobs over a folder of input tables.

Every public query function takes ``(spark, folder)`` and returns a batch
DataFrame; the DataFrame-level job builders beside them also accept
streaming frames and are what the streaming runners use.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what query ``name`` returns.

    The statement reads the input tables as views under their table names.
    It is kept beside the query code to test the Spark plan against.
    """
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
