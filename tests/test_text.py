"""Text banner job and audit lines against a plain-Python model."""

from retailflow.plans import text as X
from retailflow.sources.tables import read_table


def test_banner_job_matches_model(spark, odd):
    src = read_table(spark, odd, "text_log").collect()
    got = {r.seq: r for r in X.text_banner_job(spark, odd).collect()}
    rej = {r.seq: r.reason for r in X.text_banner_rejects(spark, odd).collect()}
    for r in src:
        if r.value is None:
            assert r.seq not in got and rej[r.seq] == "null_value"
            continue
        out = got[r.seq]
        assert out.topic == "out-topic" and out.key == r.key
        assert out.value[:8] == "*" * 8 and out.value[-11:] == "*" * 11
        # Java-style full upper-casing equals Python's for the data's scripts.
        assert out.value[8:-11] == r.value.upper()
    assert len(got) + len(rej) == len(src)


def test_trace_records_match_banner(spark, odd):
    banners = {r.seq: r for r in X.text_banner_job(spark, odd).collect()}
    for r in X.trace_records(spark, odd).collect():
        b = banners[r.seq]
        assert r.line == f"[Prinitng data]: {'null' if b.key is None else b.key}, {b.value}"
    assert X.trace_records(spark, odd).count() == len(banners)
