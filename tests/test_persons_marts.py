"""Masking, survivor choice, staging and the marts on small hand-built rows."""

import pytest
from person_rows import address
from pyspark.sql import functions as F

from cohortlens.plans import marts as M
from cohortlens.plans.persons import anonymize_records, stage
from cohortlens.schemas import PERSON_COLUMNS


def test_survivor_is_smallest_position(raw_rows):
    raw = raw_rows(
        [
            {"id": 1, "run_id": 1, "batch_id": 1, "pos": 0, "email": "late@yahoo.com"},
            {"id": 1, "run_id": 1, "batch_id": 0, "pos": 5, "email": "first@gmail.com"},
            {"id": 1, "run_id": 2, "batch_id": 0, "pos": 0, "email": "other@x.org"},
            {"id": 2, "run_id": 3, "batch_id": 0, "pos": 0},
            {"id": 2, "run_id": 3, "batch_id": 0, "pos": 0},
        ]
    )
    out = {r["id"]: r for r in anonymize_records(raw).collect()}
    assert len(out) == 2
    assert out[1]["email_provider"] == "gmail.com"


def test_masked_row_shape(raw_rows):
    raw = raw_rows(
        [
            {"id": 7, "birthday": "1990-12-31", "email": "a@b@c", "address": address("USA", None)},
            {"id": 8, "birthday": None, "email": None, "address": None},
        ]
    )
    rows = {r["id"]: r.asDict() for r in anonymize_records(raw, as_of="2025-01-01").collect()}
    assert rows[7] == {
        "id": 7, "age": 35, "age_group": "[30-39]", "email_provider": "b", "masked_name": "****",
        "masked_contact": "****", "country": "USA", "masked_city": "****", "masked_address": "****",
        "masked_zipcode": "***", "location_masked": True,
    }
    assert rows[8]["age"] is None and rows[8]["age_group"] is None
    assert rows[8]["email_provider"] is None and rows[8]["country"] is None
    assert rows[8]["masked_zipcode"] == "***"


def test_no_raw_personal_data_reaches_persons(raw_rows):
    # Names, emails and phone numbers here are made up for the test.
    raw = raw_rows([{"id": i, "firstname": f"First{i}", "lastname": f"Last{i}", "phone": f"555-{i}",
                     "email": f"user{i}@mail.example", "address": address(street=f"{i} Secret St")} for i in range(20)])
    values = {str(v) for r in anonymize_records(raw).collect() for v in r}
    assert not any(s.startswith(("First", "Last", "555-", "user")) or "Secret" in s for s in values)


def test_result_does_not_depend_on_partitioning(raw_rows):
    rows = [{"id": i % 7, "run_id": i % 3, "batch_id": i % 5, "pos": i, "email": f"u{i}@p{i % 4}.com"} for i in range(60)]
    raw = raw_rows(rows)
    a = sorted(anonymize_records(raw.repartition(1)).collect())
    b = sorted(anonymize_records(raw.repartition(7, "pos")).collect())
    assert a == b


def test_anonymize_is_idempotent_on_its_keys(raw_rows):
    raw = raw_rows([{"id": i % 4, "pos": i} for i in range(12)])
    once = anonymize_records(raw)
    assert once.count() == once.select("id").distinct().count() == 4


def test_stage_bands(persons_rows):
    ages = [17, 18, 20, 21, 60, 61, 80, 81, None]
    staged = stage(persons_rows([(a, "gmail.com", "X") for a in ages])).collect()
    assert [r["age_group"] for r in staged] == ["[18-20]", "[18-20]", "[21-30]", "[51-60]", "[61-80]", "[61-80]"]


def test_stage_keeps_provider_and_country_exactly(persons_rows):
    kept = [(44, "", ""), (52, "Mail.Example ", "Österreich"), (79, None, " Peru")]
    staged = stage(persons_rows([*kept, (12, "mail.example", "Peru")])).collect()
    assert {(r["email_provider"], r["country"]) for r in staged} == {k[1:] for k in kept}


def test_composite_keys_keep_unrelated_people_apart(spark, scratch, raw_rows):
    from cohortlens.plans.persons import anonymize_by_composite_key

    people = [("a@x.example", "1980-05-05"), ("a@x.example", None), (None, "1980-05-05"), ("", "1980-05-05"), ("A@x.example", "1980-05-05")]
    rows = [{"id": 1, "pos": i, "email": e, "birthday": b, "address": address(f"C{i}")} for i, (e, b) in enumerate(people * 2)]
    raw_rows(rows).write.parquet(f"{scratch}/t/raw_persons.parquet")
    found = anonymize_by_composite_key(spark, f"{scratch}/t").collect()
    assert sorted(r["country"] for r in found) == ["C0", "C1", "C2", "C3", "C4"]
    assert len({r["id"] for r in found}) == 5
    with_country = raw_rows(rows).withColumn("country", F.col("address.country"))
    assert anonymize_records(with_country, keys=["id", "country"]).count() == 10
    assert anonymize_records(raw_rows(rows), keys=["email", "birthday"]).count() == 5


@pytest.mark.parametrize("emails", [[], ["fine@mail.example"]])
def test_quarantine_of_clean_records_is_empty(spark, scratch, raw_rows, emails):
    from cohortlens.plans.audits import quarantine_records

    raw_rows([{"email": e, "address": address()} for e in emails]).write.parquet(f"{scratch}/t/raw_persons.parquet")
    assert quarantine_records(spark, f"{scratch}/t", f"{scratch}/out").count() == 0


def _staging(spark, counts):
    rows = []
    for country, n in counts.items():
        rows += [("[21-30]", "gmail.com", country)] * n
    return spark.createDataFrame(rows, "age_group string, email_provider string, country string")


def test_dense_ranks_and_leaderboard_with_ties(spark):
    staging = _staging(spark, {"A": 5, "B": 5, "C": 4, "D": 3, "E": 2})
    ranks = sorted((r["country"], r["gmail_users"], r["rank"]) for r in M.country_ranks(staging).collect())
    assert ranks == [("A", 5, 1), ("B", 5, 1), ("C", 4, 2), ("D", 3, 3)]
    board = [tuple(r) for r in M.leaderboard_of(staging).orderBy("position").collect()]
    assert board == [(1, "A", 5), (2, "B", 5), (3, "C", 4)]


def test_leaderboard_puts_null_country_last(spark):
    staging = _staging(spark, {"B": 2}).unionByName(
        spark.createDataFrame([("[21-30]", "gmail.com", None)] * 2, "age_group string, email_provider string, country string")
    )
    board = [tuple(r) for r in M.leaderboard_of(staging).orderBy("position").collect()]
    assert board == [(1, "B", 2), (2, None, 2)]


def test_empty_staging(spark):
    empty = spark.createDataFrame([], "age_group string, email_provider string, country string")
    assert [tuple(r) for r in M.share_in_country(empty).collect()] == [("Germany", 0, 0, None)]
    assert M.share_in_band(empty).count() == 0
    assert sorted(tuple(r) for r in M.headline_percentages(empty).collect()) == [
        ("gmail_germany_pct", 0.0), ("gmail_over_60_pct", 0.0)
    ]
    assert M.leaderboard_of(empty).count() == 0


def test_share_matching_is_exact(spark):
    staging = spark.createDataFrame(
        [("[61-80]", "gmail.com", "Germany"), ("[61-80]", "GMAIL.COM", "Germany"), ("[61-80]", "gmail.com", " Germany")],
        "age_group string, email_provider string, country string",
    )
    assert [tuple(r) for r in M.share_in_country(staging).collect()] == [("Germany", 1, 2, 50.0)]
    assert [tuple(r) for r in M.share_in_band(staging).collect()] == [("[61-80]", 3, 2, 66.67)]


def test_provider_adoption_shares_sum_to_about_100(spark):
    staging = spark.createDataFrame(
        [("[21-30]", p, "X") for p in ["a.com"] * 3 + ["b.com"] * 3 + [None] * 3],
        "age_group string, email_provider string, country string",
    )
    shares = {r["email_provider"]: r["share_pct"] for r in M.provider_adoption(staging).collect()}
    assert shares == {"a.com": 33.33, "b.com": 33.33, None: 33.33}


def test_columns_of_stored_table(raw_rows):
    assert anonymize_records(raw_rows([{}])).columns == PERSON_COLUMNS


def test_ranks_within_groups(spark):
    staging = spark.createDataFrame(
        [("[21-30]", "g.com", c) for c in "AAABBC"] + [("[21-30]", "y.com", c) for c in "ZZ"] + [("[21-30]", None, "Q")],
        "age_group string, email_provider string, country string",
    )
    got = sorted(tuple(r) for r in M.ranks_within(staging, "email_provider", "country").collect())
    assert got == [("g.com", "A", 3, 1), ("g.com", "B", 2, 2), ("g.com", "C", 1, 3), ("y.com", "Z", 2, 1)]
