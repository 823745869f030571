"""Run planning, the HTTP reader with a scripted service, page outcomes and unpacking."""

import datetime as dt
import json
import socket
import urllib.error

import pytest

from cohortlens.schemas import FETCH_RUN, PAGE_ATTEMPT
from cohortlens.sources import http as H
from cohortlens.sources import pages as S
from transports import FlakyService, page_body

T0 = dt.datetime(2026, 1, 1)


def runs_df(spark, rows):
    return spark.createDataFrame([(r[0], T0, *r[1:]) for r in rows], FETCH_RUN)


def attempts_df(spark, rows):
    """rows: (run_id, batch_id, attempt, status, body, error)."""
    full = [(i + 1, r[0], r[1], r[2], T0, T0 if r[5] is None else None, r[3], r[4], r[5]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, PAGE_ATTEMPT)


def test_fetch_page_retries_with_backoff():
    waits = []
    rows = H.fetch_page(FlakyService(), "http://service.invalid/persons", 1, 1, "male", 10, 1, sleep=waits.append)
    assert [r["attempt"] for r in rows] == [1, 2, 3]
    assert waits == [1.0, 2.0]
    assert rows[0]["error"].startswith("TimeoutError") and rows[0]["http_status"] is None
    assert rows[1]["http_status"] == 503
    assert json.loads(rows[2]["body"])["seed"] == 1


def test_fetch_page_gives_up_after_three_attempts():
    waits = []
    rows = H.fetch_page(FlakyService(), "http://service.invalid/persons", 1, 2, "male", 10, 2, sleep=waits.append)
    assert len(rows) == 3 and waits == [1.0, 2.0]


def test_request_parameters():
    assert H.request_params("male", 10, 1) == {"gender": "male", "_quantity": 10, "_seed": 1}


def test_outcomes_pick_the_smallest_good_attempt(spark):
    good = page_body(0, 2)
    pages = attempts_df(
        spark,
        [
            (1, 0, 2, 200, page_body(9, 3), None),
            (1, 0, 1, 200, good, None),
            (1, 1, 1, 200, '{"status": "OK"}', None),
            (1, 1, 2, 200, "not json", None),
            (1, 1, 3, 200, '{"data": {"a": 1}}', None),
            (1, 2, 1, 200, '{"data": []}', None),
            (1, 3, 4, 200, good, None),
        ],
    )
    out = {r["batch_id"]: (r["ok"], r["good_attempt"], r["attempts"], r["records"]) for r in S.page_outcomes_of(pages).collect()}
    assert out == {0: (True, 1, 2, 2), 1: (False, None, 3, None), 2: (True, 1, 1, 0), 3: (False, None, 1, None)}
    bad = sorted((r["batch_id"], r["attempt"], r["reason"]) for r in S.bad_bodies_of(pages).collect())
    assert bad == [(1, 1, "no_data"), (1, 2, "not_json"), (1, 3, "no_data")]
    records = S.unpack(pages).collect()
    assert sorted((r["batch_id"], r["pos"], r["id"]) for r in records) == [(0, 0, 1000), (0, 1, 1001)]


def test_unpack_types_members_strictly(spark):
    elements = [
        {"id": 5, "firstname": 123, "email": "a@b.c", "address": {"street": "x", "latitude": 1, "extra": 1}},
        {"id": "7", "firstname": "Zoë ", "address": ["not", "an", "object"]},
        {"id": 1.5, "birthday": None, "address": {"zipcode": 10115, "country": "  Spain"}},
        42,
    ]
    pages = attempts_df(spark, [(1, 0, 1, 200, json.dumps({"data": elements}), None)])
    rows = {r["pos"]: r for r in S.unpack(pages).collect()}
    assert (rows[0]["id"], rows[0]["firstname"], rows[0]["email"]) == (5, None, "a@b.c")
    assert rows[0]["address"]["street"] == "x" and rows[0]["address"]["latitude"] == 1.0
    assert rows[0]["address"]["zipcode"] is None
    assert (rows[1]["id"], rows[1]["firstname"], rows[1]["address"]) == (None, "Zoë ", None)
    assert rows[2]["id"] is None and rows[2]["address"]["zipcode"] is None and rows[2]["address"]["country"] == "  Spain"
    assert all(rows[3][c] is None for c in ("id", "firstname", "address"))


def _brute_force_schema(bodies):
    stats = {}

    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        if isinstance(v, list):
            return "array"
        return "object"

    def walk(obj, prefix):
        for k, v in obj.items():
            path = f"{prefix}{k}"
            s = stats.setdefault(path, [0, 0, set()])
            s[0] += 1
            if v is None:
                s[1] += 1
            else:
                s[2].add(kind(v))
                if isinstance(v, dict):
                    walk(v, path + ".")

    for body in bodies:
        for el in json.loads(body)["data"]:
            if isinstance(el, dict):
                walk(el, "")
    return {p: (a, b, sorted(c)) for p, (a, b, c) in stats.items()}


def test_record_schema_matches_brute_force(spark):
    bodies = [
        json.dumps({"data": [{"a": 1, "b": {"c": None, "d": {"e": "x"}}, "l": [1, {"z": 1}]}, {"a": "s", "b": None}, 3]}),
        json.dumps({"data": [{"a": True, "b": {"c": 2.5}, "Q q": {}}]}),
    ]
    pages = attempts_df(spark, [(1, i, 1, 200, b, None) for i, b in enumerate(bodies)])
    got = {r["path"]: (r["records"], r["nulls"], list(r["types"])) for r in S.record_schema_of(pages).collect()}
    assert got == _brute_force_schema(bodies)


def test_retries_and_pages_left_to_request(spark, scratch):
    from cohortlens.plans import fetch

    pages = [
        (1, 0, 1, 503, "busy", None),
        (1, 0, 2, 200, page_body(0, 10), None),
        (1, 1, 1, None, None, "reset"),
        (1, 1, 2, 200, "cut of", None),
    ]
    attempts_df(spark, pages).write.parquet(f"{scratch}/person_pages.parquet")
    runs_df(spark, [(1, "male", 10, 25), (2, "other", 10, 25)]).write.parquet(f"{scratch}/fetch_runs.parquet")
    assert sorted(tuple(r) for r in fetch.retry_stats(spark, scratch).collect()) == [(1, 2, 0, 1, 1, 0), (2, 2, 1, 0, 0, 1)]
    left = fetch.pages_to_refetch(spark, scratch).select("run_id", "batch_id", "gender", "quantity", "seed")
    assert sorted(tuple(r) for r in left.collect()) == [(1, 1, "male", 10, 1), (1, 2, "male", 10, 2)]


def test_waiting_pages_let_others_be_requested():
    clock, asked, slept = [0.0], [], []

    def request(page, attempt):
        clock[0] += 0.01
        asked.append((page, attempt, clock[0]))
        return {"page": page, "attempt": attempt}, page == 7 and attempt == 2

    def sleep(seconds):
        slept.append(seconds)
        clock[0] += seconds

    rows = list(H.fetch_in_turn(range(100), request, sleep, clock=lambda: clock[0]))
    assert sorted((r["page"], r["attempt"]) for r in rows) == [(p, a) for p in range(100) for a in (1, 2, 3) if (p, a) != (7, 3)]
    at = {(p, a): t for p, a, t in asked}
    assert all(at[p, 2] - at[p, 1] >= 1 and (p == 7 or at[p, 3] - at[p, 2] >= 2) for p in range(100))
    assert sum(slept) < 3 and clock[0] < 7  # one page after the other would wait 300 s


def test_each_attempt_for_a_page_comes_with_a_new_lookup():
    clock, lookups = [0.0], []

    def lost(url, params, timeout):  # made up for the test: the host is found at the second lookup, but not at the fifth
        clock[0] += 10
        lookups.append(params["_seed"])
        if len(lookups) in (1, 5):
            raise urllib.error.URLError(socket.gaierror(-3, f"lookup {len(lookups)}"))
        return 200, page_body(params["_seed"], 1)

    def request(page, attempt):
        clock[0] += 0.001
        return H.request_page(send, "http://service.test", 1, page, "male", 1, page, attempt)

    def sleep(seconds):
        clock[0] += seconds

    send = H.share_failed_lookups(lost, clock=lambda: clock[0])
    rows = list(H.fetch_in_turn(range(20), request, sleep, clock=lambda: clock[0]))
    first, second, third = ([r for r in rows if r["attempt"] == a] for a in (1, 2, 3))
    assert len(first) == 20 and all("lookup 1" in r["error"] for r in first)
    assert len(second) == 20 and ["lookup 5" in r["error"] for r in second if r["error"]] == [True]
    assert [r["http_status"] for r in third] == [200]
    assert len(lookups) == 1 + 20 + 1
