"""Generated inputs checked against the plain-Python models."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.functions.cards import mask_card
from retailflow.sources.decode import decode_purchases
from retailflow.schemas import PURCHASE_FIELDS
from tests import models

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

cards = st.text(alphabet="0123456789- x", max_size=25)


@SETTINGS
@given(st.lists(cards, min_size=1, max_size=150))
def test_masking_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "card string")
    got = [r.m for r in df.select(mask_card("card").alias("m")).collect()]
    assert got == [models.mask(v) for v in values]


quantity = st.one_of(
    st.none(), st.integers(-5, 10), st.floats(-5, 10, allow_nan=False), st.sampled_from(['"2"', '"2.0"', '"x"', "true"])
)
dates = st.one_of(
    st.none(),
    st.sampled_from(["Mar 5, 2026, 3:04:05 PM", "Mar 5, 2026 3:04:05 PM", "Mar 5, 2026, 3:04:05 PM",
                     "2026-03-05T15:04:05Z", "yesterday", ""]),
)


@st.composite
def payloads(draw):
    # Made-up purchase records for the test.
    fields = {}
    if draw(st.booleans()):
        fields["creditCardNumber"] = json.dumps(draw(cards))
    if draw(st.booleans()):
        fields["firstName"] = json.dumps(draw(st.text(max_size=8)))
    q = draw(quantity)
    if q is not None:
        fields["quantity"] = q if isinstance(q, str) else json.dumps(q)
    if draw(st.booleans()):
        fields["price"] = json.dumps(draw(st.floats(-10, 1e6, allow_nan=False)))
    d = draw(dates)
    if d is not None:
        fields["purchaseDate"] = json.dumps(d)
    body = "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"
    return draw(st.sampled_from([body, body, body, body[:-1], "null", ""]))


@SETTINGS
@given(st.lists(payloads(), min_size=1, max_size=60))
def test_decoding_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    got = {r.seq: r for r in decode_purchases(df).collect()}
    for i, v in enumerate(values):
        reason, rec = models.decode(v)
        assert got[i].reason == reason, v
        if rec is not None:
            for f in PURCHASE_FIELDS:
                assert got[i][f] == rec[f], (v, f)
