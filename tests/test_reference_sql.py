"""Every query with reference SQL returns what its SQL states (DuckDB)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from retailflow.plans import customers, purchases, reference_sql, reference_sql_names, shares, text, topics

QUERIES = {}
for module in (purchases, shares, text, customers, topics):
    for name in reference_sql_names():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def test_every_reference_has_a_query():
    assert set(QUERIES) == set(reference_sql_names())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql_names()))
def test_query_equals_reference(spark, data_dir, which, name):
    folder = os.path.join(data_dir, which)
    df = QUERIES[name](spark, folder)
    rel = _duck(folder).sql(reference_sql(name))
    assert df.columns == rel.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == exp
