"""End-to-end: ingest, checks and report over a small captured fetch."""

import json
import os

import pytest
from cohortlens.schemas import FETCH_RUN
from test_pages_http import T0, attempts_df
from transports import person


def write_tables(spark, folder, bodies, runs):
    attempts_df(spark, bodies).write.parquet(os.path.join(folder, "person_pages.parquet"))
    spark.createDataFrame([(r[0], T0, *r[1:]) for r in runs], FETCH_RUN).write.parquet(
        os.path.join(folder, "fetch_runs.parquet")
    )


def clean_page(seed, n=10, country=None, email=None):
    people = []
    for k in range(n):
        p = person(seed * n + k)
        if country is not None:
            p["address"]["country"] = country
        if email is not None:
            p["email"] = email
        people.append(p)
    return json.dumps({"status": "OK", "data": people})


def test_page_outcomes_keeps_failed_pages_aside(spark, scratch):
    from cohortlens.plans.fetch import page_outcomes

    folder = f"{scratch}/tables"
    pages = [(1, 0, 1, 200, clean_page(0), None)] + [(1, 1, a, 503, "busy", None) for a in (1, 2, 3)]
    write_tables(spark, folder, pages, [(1, "male", 10, 20)])
    out = {r["batch_id"]: r["ok"] for r in page_outcomes(spark, folder, failed_out=f"{scratch}/failed").collect()}
    assert out == {0: True, 1: False}
    failed = spark.read.parquet(f"{scratch}/failed").collect()
    assert [(r["batch_id"], r["last_attempt"], r["last_error"]) for r in failed] == [(1, 3, "HTTP 503")]
