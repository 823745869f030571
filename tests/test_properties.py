"""Property checks against plain-Python statements of the same rules."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions import rules as R
from cohortlens.sources import http as H


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_up_percent_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(R.half_up_percent(F.col("n"), F.col("d"))).collect()]
    want = [float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-200, 200)), min_size=1, max_size=200))
def test_decade_band_matches_python(spark, ages):
    def band(a):
        if a is None:
            return None
        if a >= 60:
            return "[60+]"
        lo = (a // 10) * 10
        return f"[{lo}-{lo + 9}]"

    df = spark.createDataFrame([(a,) for a in ages], "a int")
    assert [r[0] for r in df.select(P.decade_band("a")).collect()] == [band(a) for a in ages]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab@. ", max_size=8)), min_size=1, max_size=100))
def test_email_domain_matches_python(spark, emails):
    def domain(e):
        if e is None:
            return None
        parts = e.split("@")
        return parts[1] if len(parts) > 1 else ""

    df = spark.createDataFrame([(e,) for e in emails], "e string")
    assert [r[0] for r in df.select(P.email_domain("e")).collect()] == [domain(e) for e in emails]


#: Response bodies made up for the tests, and whether they are one JSON object with a list ``data``.
BODIES = {
    '{"data": []}': True,
    ' {"data": [{"id": 1}, {"id": 2}]}\n': True,
    '{"a": 1, "a": 2, "data": [{"id": 3, "gender": "male", "gender": "male"}]}': True,
    '{"data": []} xyz': False,
    '{"data": []}{"data": []}': False,
    '{"data": []},{"data": []}': False,
    '{"data": [1, 2': False,
    '{"data": {"id": 1}}': False,
    '{"rows": []}': False,
    '{"data": [NaN]}': False,
    '[{"data": []}]': False,
    "null": False,
    "": False,
}


def test_fetching_and_unpacking_judge_bodies_alike(spark):
    from test_pages_http import attempts_df

    from cohortlens.sources import pages as S

    captured = attempts_df(spark, [(1, i, 1, 200, body, None) for i, body in enumerate(BODIES)])
    stored = {r["batch_id"]: r["ok"] for r in S.page_outcomes_of(captured).collect()}
    assert [stored[i] for i in range(len(BODIES))] == list(BODIES.values())
    for body, good in BODIES.items():
        rows = H.fetch_page(lambda *_: (200, body), "http://service.invalid", 1, 0, "male", 2, 0, sleep=lambda s: None)
        assert len(rows) == (1 if good else H.ATTEMPTS), body


def test_records_after_a_failed_first_attempt(spark):
    from test_pages_http import attempts_df

    from cohortlens.sources import pages as S

    # made-up records; the second lacks its name and has a repeated member
    body = '{"data": [{"id": 21, "firstname": "Zoë"}, {"id": 22, "gender": "female", "gender": "female"}]}'
    captured = attempts_df(spark, [(4, 3, 1, 503, "busy", None), (4, 3, 2, 200, body, None)])
    found = S.unpack(captured).orderBy("pos").collect()
    assert [(r["pos"], r["id"], r["firstname"], r["gender"]) for r in found] == [(0, 21, "Zoë", None), (1, 22, None, "female")]
