"""Cohorts over time, mart updates, lasting views and drift; all people are made up."""

import datetime as dt
import os

import pytest

from cohortlens.plans import cohorts, drift, marts, publish
from cohortlens.plans.persons import stage
from cohortlens.sources.tables import read_stored
from person_rows import address


def person(i, country="Germany", born=1990, day=1, month=1, **more):
    return {"id": i, "address": address(country=country), "birthday": f"{born}-01-01", "fetched_at": dt.datetime(2026, month, day), "pos": i, **more}


def test_people_count_as_they_last_were(raw_rows):
    rows = [
        person(1), person(1, "Spain", month=3, day=1, run_id=2), person(1, "France", month=3, day=2, run_id=3),
        person(2, born=2009), person(3, born=1946), person(4, month=12, day=31),
    ]
    found = cohorts.cohorts_on(raw_rows(rows + rows[:2]), ["2026-01-01", "2026-03-01", "2027-01-01"]).collect()
    assert sorted((str(r.as_of), r.country, r.age_group, r.persons) for r in found) == [
        ("2026-01-01", "Germany", "[31-40]", 1), ("2026-01-01", "Germany", "[61-80]", 1),
        ("2026-03-01", "Germany", "[61-80]", 1), ("2026-03-01", "Spain", "[31-40]", 1),
        ("2027-01-01", "France", "[31-40]", 1), ("2027-01-01", "Germany", "[18-20]", 1), ("2027-01-01", "Germany", "[31-40]", 1),
    ]
    assert cohorts.cohorts_on(raw_rows(rows), []).count() == 0


def test_marts_follow_changes(spark, raw_rows, persons_rows, scratch):
    folder, ws = f"{scratch}/in", f"{scratch}/ws"
    raw_rows([person(1), person(2, "Spain"), person(3), person(5, born=2020)]).write.parquet(f"{folder}/raw_persons.parquet")
    stored = [{"id": i, "age": 37, "country": "Germany", "email_provider": "gmail.com"} for i in (1, 2, 4, 5)]
    persons_rows(stored).write.parquet(f"{folder}/persons_loaded.parquet")
    found = {r.country: tuple(r)[3:] for r in cohorts.update_marts(spark, folder, ws).collect()}
    assert found == {"Germany": (4, 1, 3, 2), "Spain": (0, 1, 0, 1)}
    again = {r.country: tuple(r)[3:] for r in cohorts.update_marts(spark, folder, ws).collect()}
    assert again == {"Germany": (2, 0, 0, 2), "Spain": (1, 0, 0, 1)}
    staging = stage(read_stored(spark, f"{ws}/persons"))
    recounts = {"persons_email_usage": marts.share_in_country(staging), "persons_age_groups": marts.share_in_band(staging), "persons_location": marts.country_ranks(staging)}
    for name, recount in recounts.items():
        assert sorted(spark.read.parquet(f"{ws}/{name}").collect()) == sorted(recount.collect())


def test_views_outlive_their_session_and_follow_the_table(spark, persons_rows, scratch):
    table = os.path.join(scratch, "persons `1`")
    persons_rows([(70, "gmail.com", "Germany"), (30, "a.com", None)]).write.parquet(table)
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    found = publish.publish(spark.newSession(), table, "published").collect()
    assert [(r.relation, r.row_count) for r in found] == [("stg_persons", 2), ("persons_email_usage", 1), ("persons_age_groups", 1), ("persons_location", 1)]
    persons_rows([(70, "gmail.com", "Peru")] * 3).write.mode("overwrite").parquet(table)
    later = spark.newSession()
    assert later.table("published.persons_location").collect() == [("Peru", 3, 1)]
    assert later.table("published.persons_age_groups").collect() == [("[61-80]", 3, 3, 100.0)]


def test_only_a_shifted_run_drifts(spark, persons_rows):
    def people(n, countries):
        return persons_rows([(30 + i % 7, f"{i % 3}.com", countries[i % len(countries)]) for i in range(n)])

    stored = people(4000, ["France", "Peru", None, "Spain"])
    same, shifted = people(4000, ["France", "Peru", None, "Spain"]), people(300, ["France", "France", "Chad", "Spain"])
    runs = same.selectExpr("1L AS run_id", "*").unionByName(shifted.selectExpr("2L AS run_id", "*"))
    found = {(r.run_id, r.field): r for r in drift.drift(runs, stored).collect()}
    assert [found[1, f].distance for f in drift.DRIFT_FIELDS] == [0.0, 0.0, 0.0]
    assert {k for k, r in found.items() if r.drifted} == {(2, "country")}
    assert found[2, "country"].distance == pytest.approx(0.5)
    assert [r.drifted for r in drift.drift(runs, stored.limit(0)).collect()] == [None] * 6


def test_profiles_merge_without_records(spark, raw_rows, scratch):
    def run(run_id, ids):
        return [person(i, run_id=run_id, email=None if i % 4 == 0 else f"{i}@a.com", fetched_at=dt.datetime(2026, 1, 10 - run_id)) for i in ids]

    folder, kept = f"{scratch}/in", f"{scratch}/profiles"
    raw_rows(run(2, range(0, 3000)) + run(1, range(2000, 4000))).write.parquet(f"{folder}/raw_persons.parquet")
    found = {(r.run_id, r.field): r for r in drift.profile_across_runs(spark, folder, kept).collect()}
    assert (found[2, "id"].records, found[1, "id"].records) == (3000, 5000)
    assert found[2, "id"].distinct_values == pytest.approx(3000, rel=0.05) and found[1, "id"].distinct_values == pytest.approx(4000, rel=0.05)
    assert found[1, "email"].completeness == 0.75 and found[1, "website"].distinct_values == 0
    # A later run is added to the kept profiles; the records of the others are no longer needed.
    raw_rows(run(3, range(5000, 5100))).write.mode("overwrite").parquet(f"{folder}/raw_persons.parquet")
    assert {(r.run_id, r.records) for r in drift.profile_across_runs(spark, folder, kept).collect()} == {(3, 100), (2, 3100), (1, 5100)}
    some = drift.merged_profiles(spark.read.parquet(kept).filter("run_id > 1"), ["field"]).filter("field = 'id'").first()
    assert some.records == 3100 and some.distinct_values == pytest.approx(3100, rel=0.05)
