"""Audits and person histories over a few made-up records with known answers."""

import datetime as dt

import pytest

from cohortlens.plans import audits, history
from cohortlens.schemas import FETCH_RUN
from person_rows import address

NOON = dt.datetime(2026, 3, 1, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(spark, scratch, raw_rows):
    """Two runs that asked for women; ids, countries and arrival times hold one fault each."""
    moved = {"id": 10, "run_id": 2, "email": "ada@web.de", "gender": "male", "address": address(), "fetched_at": NOON}
    records = [
        {"id": 10, "address": address(), "fetched_at": NOON},
        {"id": 11, "pos": 1, "address": address(country=""), "fetched_at": NOON + dt.timedelta(hours=2)},
        {"id": 12, "pos": 2, "address": (*address()[:4], "AT", 0.0, 0.0), "fetched_at": NOON},
        moved,
        moved,
        {"id": 13, "run_id": 2, "pos": 1, "fetched_at": NOON},
    ]
    raw_rows(records).write.parquet(f"{scratch}/raw_persons.parquet")
    runs = [{"run_id": i, "started_at": NOON, "gender": "female", "batch_size": 3, "total": 3} for i in (1, 2)]
    spark.createDataFrame(runs, FETCH_RUN).write.parquet(f"{scratch}/fetch_runs.parquet")
    return scratch


def test_landing_audits(spark, landing):
    assert rows(audits.duplicate_ids(spark, landing)) == [(10, 3, 2, 2)]
    assert rows(audits.changed_payloads(spark, landing)) == [(10, 3, 2)]
    assert rows(audits.fetch_vs_load_counts(spark, landing)) == [(1, 3, 3, 3), (2, 3, 2, 1)]
    assert rows(audits.gender_mismatches(spark, landing)) == [(2, 0, 0, "male", "female")]
    assert rows(audits.invalid_countries(spark, landing)) == [("", 1), (None, 1)]
    assert rows(audits.country_code_mismatches(spark, landing)) == [("Germany", "AT", "DE", 1)]
    assert rows(audits.late_arrivals(spark, landing)) == [(1, 3, 1, 2.0), (2, 3, 0, 0.0)]


def test_stored_table_audits(spark, scratch, persons_rows):
    stored = [
        {"age": 34, "age_group": "[34-43]", "email_provider": "gmail.com"},
        {"age": 65, "age_group": "[60+]", "email_provider": "Gmail.com "},
        {"age": None, "age_group": None, "email_provider": "gmial.com"},
        {"age": 20, "age_group": None, "email_provider": "web.de"},
    ]
    persons_rows(stored).write.parquet(f"{scratch}/persons_loaded.parquet")
    assert rows(audits.age_label_audit(spark, scratch)) == [(1, 34, "[34-43]", "[30-39]"), (4, 20, None, "[20-29]")]
    assert rows(audits.provider_variants(spark, scratch)) == [("gmail.com", ["Gmail.com ", "gmail.com"], 2)]
    assert rows(audits.provider_misspellings(spark, scratch)) == [("gmial.com", 2, 1)]


def test_stored_vs_rebuilt(spark, scratch, raw_rows, persons_rows):
    raw_rows([{"id": i, "address": address()} for i in (1, 2, 4)]).write.parquet(f"{scratch}/raw_persons.parquet")
    same = {"age": 37, "age_group": "[30-39]", "email_provider": "gmail.com", "country": "Germany"}
    stored = [same, {**same, "email_provider": "web.de", "country": None}, same]
    persons_rows(stored).write.parquet(f"{scratch}/persons_loaded.parquet")
    assert rows(audits.stored_vs_rebuilt(spark, scratch)) == [
        (2, "changed", ["country", "email_provider"]),
        (3, "only_stored", []),
        (4, "only_rebuilt", []),
    ]


def test_history_across_hours(spark, raw_rows):
    def at(hours, domain, **more):
        return {"id": 7, "email": f"x@{domain}", "fetched_at": NOON + dt.timedelta(hours=hours), "pos": int(hours * 10), **more}

    records = [
        at(0, "a.org"),
        at(0.1, "a.org"),
        at(1, "a.org"),  # an hour that only goes on with the version before
        at(2, "a.org"),  # goes on, and changes within the hour
        at(2.5, "b.org"),
        at(2.5, "b.org"),
        at(5, "a.org"),  # an earlier value returns
        at(5, "c.org", run_id=2),  # at the same time
        {"id": 8, "email": None, "birthday": None, "fetched_at": NOON},
    ]
    got = history.versions_of(raw_rows(records)).select("id", "version", "email_provider", "valid_from", "valid_to")
    t = lambda hours: NOON + dt.timedelta(hours=hours)
    assert rows(got) == [
        (7, 1, "a.org", t(0), t(2.5)),
        (7, 2, "b.org", t(2.5), t(5)),
        (7, 3, "a.org", t(5), t(5)),
        (7, 4, "c.org", t(5), None),
        (8, 1, None, t(0), None),
    ]


def test_history_of_nothing(spark, raw_rows):
    assert history.versions_of(raw_rows([])).isEmpty()
