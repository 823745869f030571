"""Whole fetch runs over scripted answers: report, repair, release. All people are made up."""

import functools
import os
import socket
import time
import urllib.error

import pytest
from cohortlens.plans.release import release
from cohortlens.plans.runs import fetch_and_report, refetch_and_merge, run_live
from cohortlens.schemas import FETCH_RUN, PERSONS
from test_pages_http import T0, attempts_df
from transports import  page_body


@pytest.fixture
def tables(spark, scratch):
    """Writes the tables of a folder and returns it."""

    def write(**given):
        for name, df in given.items():
            df.write.parquet(os.path.join(scratch, "in", f"{name}.parquet"))
        return os.path.join(scratch, "in")

    return write


def numbers(df):
    return {(r["metric"], r["subject"]): r["value"] for r in df.collect()}


def test_captured_answers_make_the_report(spark, tables):
    runs = spark.createDataFrame([(1, T0, "male", 2, 6), (2, T0, "other", 2, 6)], FETCH_RUN)
    pages = attempts_df(spark, [
        (1, 0, 1, 200, page_body(0, 2), None),
        (1, 0, 2, 200, page_body(7, 2), None),  # never asked for: the first answer was good
        (1, 1, 2, 200, page_body(1, 2), None),  # the first request gets no answer
        (1, 2, 1, 500, "busy", None),
        (2, 0, 1, 200, page_body(3, 2), None),  # of an invalid run
    ])
    got = numbers(fetch_and_report(spark, tables(fetch_runs=runs, person_pages=pages)))
    names = ["requests", "pages_fetched", "pages_failed", "records_landed", "persons_stored", "total_records"]
    assert [got[n, None] for n in names] == [6, 2, 1, 4, 4, 4]
    assert sum(v for (m, _), v in got.items() if m == "check_failures") == 0
    assert got["top_country_1", "Germany"] == 4


def test_only_completed_runs_are_merged(spark, tables, scratch, persons_rows):
    runs = spark.createDataFrame([(r, T0, "male", 2, 4) for r in (1, 2, 3)], FETCH_RUN)
    first = attempts_df(spark, [
        (1, 0, 1, 200, page_body(0, 2), None), (1, 1, 1, 500, "busy", None),
        (2, 0, 1, 200, page_body(10, 2), None),
        (3, 0, 1, 200, page_body(20, 2), None), (3, 1, 1, 200, page_body(21, 2), None),
    ])
    again = attempts_df(spark, [
        (1, 1, 1, 503, "busy", None), (1, 1, 2, 200, page_body(1, 2), None),
        (1, 0, 1, 200, page_body(30, 2), None),  # nobody asked for this page
        (2, 1, 1, None, None, "reset"),
    ])
    stored = persons_rows([{"id": 1000, "country": "Spain"}, {"id": 5, "country": "Spain"}])
    folder = tables(fetch_runs=runs, person_pages=first, refetched_pages=again, persons_loaded=stored)
    for _ in range(2):  # repeating the job changes nothing
        got = refetch_and_merge(spark, folder, workspace=f"{scratch}/ws")
        assert got.schema == PERSONS
        rows = sorted((r["id"], r["country"]) for r in got.collect())
        assert rows == [(5, "Spain"), (1000, "Germany"), (1001, "Germany"), (1002, "Germany"), (1003, "Germany")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/ws/incomplete").collect()] == [(2, 1)]


def test_release_holds_values_back_in_steps(persons_rows):
    people = [(30, "a.com", "France")] * 3 + [(41, "b.com", "France")] * 2 + [(None, "c.com", None)] * 2 + [(50, "d.com", "Peru")]
    got = sorted(map(tuple, release(persons_rows(people), k=3).collect()), key=repr)
    want = [("France", "[30-39]", "10***", "a.com")] * 3 + [("*", "*", "*", p) for p in ("b.com", "b.com", "c.com", "c.com", "d.com")]
    assert got == sorted(want, key=repr)
    assert release(persons_rows(people[3:5]), k=3).count() == 0


def unreachable_service(url, params, timeout):
    raise ConnectionError("no route to the service")


def test_a_live_run_without_a_service_ends_soon(spark, tables):
    """All 100 pages fail three times, with 3 s of waiting each."""
    folder = tables(fetch_runs=spark.createDataFrame([(1, T0, "male", 10, 1000)], FETCH_RUN))
    start = time.monotonic()
    found = numbers(run_live(spark, folder, transport=f"{__name__}:unreachable_service"))
    assert {metric: value for (metric, _), value in found.items()} == {"requests": 300, "pages_fetched": 0, "pages_failed": 100, "records_landed": 0}
    assert time.monotonic() - start < 20


def silent_name_server(url, params, timeout):
    """Made up for the test: looking up the host takes a while and fails."""
    time.sleep(0.5)
    raise urllib.error.URLError(socket.gaierror(-3, "Temporary failure in name resolution"))


def test_a_live_run_does_not_look_up_a_lost_host_for_every_page(spark, tables):
    """All 1000 pages fail three times; a lookup for each request would take 150 s over ten connections."""
    folder = tables(fetch_runs=spark.createDataFrame([(1, T0, "male", 10, 10_000)], FETCH_RUN))
    start = time.monotonic()
    found = numbers(run_live(spark, folder, transport=f"{__name__}:silent_name_server"))
    assert {metric: value for (metric, _), value in found.items()} == {"requests": 3000, "pages_fetched": 0, "pages_failed": 1000, "records_landed": 0}
    assert time.monotonic() - start < 60
