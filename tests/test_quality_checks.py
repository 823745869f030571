"""Quality profile, summary and staging checks on hand-built rows."""

import pytest
from cohortlens.plans.quality import summary_of

STAGING = "age_group string, email_provider string, country string"


def test_summary_measures_masking(spark, persons_rows):
    persons = persons_rows(
        [
            {"age": 30, "email_provider": "gmail.com", "country": "DE"},
            {"age": 30, "email_provider": "gmail.com", "country": "DE", "masked_name": "Ann"},
            {"age": 10, "email_provider": "gmail.com", "country": "DE", "masked_zipcode": "10115"},
            {"age": 40, "email_provider": "localhost", "country": "DE"},
        ]
    )
    s = summary_of(persons).first()
    assert s["total_records"] == 3
    assert s["valid_records"] == 2
    assert s["pii_masking"] == 0.5
    c = summary_of(persons, compat=True).first()
    assert (c["valid_records"], c["pii_masking"]) == (3, 1.0)


def test_empty_summary(spark, persons_rows):
    empty = persons_rows([]).limit(0)
    s = summary_of(empty).first()
    assert (s["total_records"], s["valid_records"], s["pii_masking"]) == (0, 0, 1.0)
    assert summary_of(empty, compat=True).first()["overall_score"] == pytest.approx(0.1)


def test_raw_fields_are_counted_one_by_one(spark, scratch, raw_rows):
    import re

    from cohortlens.plans.quality import RAW_FIELDS, profile_raw_fields
    from person_rows import address

    rows = [
        {"id": 1, "email": "a@x.com", "gender": None, "address": address(street="A")},
        {"id": 1, "email": "A@x.com", "gender": None, "address": address(street="A")},
        {"id": 2, "email": None, "gender": None, "address": None},
        {"id": 3, "email": "a@x.com", "gender": None, "address": address(street="B")},
    ]
    raw_rows(rows).write.parquet(f"{scratch}/raw_persons.parquet")
    profile = profile_raw_fields(spark, scratch)
    found = {r["field"]: (r["completeness"], r["uniqueness"]) for r in profile.collect()}
    assert list(found) == RAW_FIELDS
    assert (found["id"], found["email"], found["gender"]) == ((1.0, 0.75), (0.75, 2 / 3), (0.0, 0.0))
    assert found["address"] == found["address.street"] == (0.75, 2 / 3)
    # No row is repeated for every field.
    assert not re.search(r"\bExpand\b", profile._jdf.queryExecution().toString())
