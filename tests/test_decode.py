import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from retailflow.plans import purchases as P
from retailflow.schemas import PURCHASE_FIELDS
from retailflow.sources.decode import decode_purchases
from retailflow.sources.tables import read_table
from tests import models


def _decode_one(spark, value):
    df = spark.createDataFrame([(1, value)], "seq bigint, value string")
    return decode_purchases(df).first()


def test_absent_numbers_default_to_zero(spark):
    # Made-up card number for the test.
    r = _decode_one(spark, '{"creditCardNumber":"1-2-3-4"}')
    assert r.reason is None
    assert r.quantity == 0 and r.price == 0.0
    assert r.creditCardNumber == "1-2-3-4"
    assert r.firstName is None and r.purchaseDate is None


@pytest.mark.parametrize("payload", ['{"quantity":"2"}', '{"quantity":2.0}', '{quantity:2}', '{"quantity":"2.0"}'])
def test_whole_quantities(spark, payload):
    r = _decode_one(spark, payload)
    assert r.reason is None and r.quantity == 2


@pytest.mark.parametrize(
    "payload,reason",
    [
        ('{"quantity":2.5}', "bad_quantity"),
        ('{"quantity":"two"}', "bad_quantity"),
        ('{"quantity":true}', "bad_quantity"),
        ('{bad', "malformed"),
        ('[1,2]', "malformed"),
        ('"text"', "malformed"),
        ('{"firstName":"A"', "malformed"),
        ("", "empty"),
        ("   ", "empty"),
        ("null", "empty"),
        (None, "empty"),
        ('{"purchaseDate":"last Tuesday"}', "bad_date"),
        ('{"quantity":2.5,"purchaseDate":"never"}', "bad_quantity"),
    ],
)
def test_reject_reasons(spark, payload, reason):
    r = _decode_one(spark, payload)
    assert r.reason == reason
    assert all(r[f] is None for f in PURCHASE_FIELDS)


def test_date_forms_are_one_instant(spark):
    forms = ["Sep 5, 2021, 3:04:05 PM", "Sep 5, 2021 3:04:05 PM", "Sep 5, 2021, 3:04:05 PM",
             "2021-09-05T15:04:05Z", "2021-09-05T17:04:05+02:00"]
    for f in forms:
        r = _decode_one(spark, json.dumps({"purchaseDate": f}))
        assert r.reason is None, f
        assert r.purchaseDate == dt.datetime(2021, 9, 5, 15, 4, 5), f


def test_field_names_are_case_sensitive(spark):
    r = _decode_one(spark, '{"Quantity":7,"quantity":1,"loyaltyTier":"gold"}')
    assert r.reason is None and r.quantity == 1


def _ingest_vs_model(spark, folder):
    raw = read_table(spark, folder, "purchase_log").select("seq", "value").collect()
    good = {r.seq: r for r in P.purchase_ingest_job(spark, folder).collect()}
    bad = {r.seq: r.reason for r in P.purchase_ingest_rejects(spark, folder).collect()}
    assert not (good.keys() & bad.keys())
    assert good.keys() | bad.keys() == {r.seq for r in raw}
    for r in raw:
        reason, rec = models.decode(r.value)
        if reason is not None:
            assert bad.get(r.seq) == reason, (r.seq, r.value[:80] if r.value else r.value)
            continue
        got = good[r.seq]
        for f in PURCHASE_FIELDS:
            exp = rec[f]
            if f == "price":
                assert got[f] == pytest.approx(exp, rel=1e-12), f
            else:
                assert got[f] == exp, (f, got[f], exp)


def test_ingest_matches_model_on_odd_rows(spark, odd):
    _ingest_vs_model(spark, odd)


def test_ingest_matches_model_small(spark, small):
    _ingest_vs_model(spark, small)


# Made-up payloads that are not one JSON object, or write no number.
@pytest.mark.parametrize(
    "payload, reason",
    [
        ('{"quantity":1} {"quantity":2}', "malformed"),
        ('{"quantity":1},{"quantity":2}', "malformed"),
        ('{"quantity":1}}', "malformed"),
        ("{'firstName':'A'}", "malformed"),
        ('{"quantity":"2d"}', "bad_quantity"),
        ('{"price":"1f"}', "bad_price"),
        ('{"purchaseDate":"2026-03-05T15:04Z"}', None),
        ('{firstName:"A","price":"1.5e1"}', None),
    ],
)
def test_only_one_object_with_plain_numbers(spark, payload, reason):
    assert _decode_one(spark, payload).reason == reason


def test_only_one_object_is_accepted(spark):
    """Whatever follows the object makes a value malformed, also if it closes brackets of its own."""
    values = ['{"quantity":1}', '{"quantity":1}][{"quantity":2}', '{"quantity":1},{"quantity":2}', '{"quantity":1} {}', '{"quantity":1},{"quantity":"1"}][{}', ' {"quantity":1}\n']
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    assert {r.seq: r.reason for r in decode_purchases(rows).collect()} == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: None}
