"""Edge cases of the column functions: age, bands, masks, rules and percentages."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions import rules as R


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_age_ignores_month_and_day(spark):
    assert one_col(spark, ["1990-12-31", None], "string", lambda c: P.age_in_years(c, "2025-01-01")) == [35, None]


def test_malformed_birthday_is_flagged_not_parsed(spark):
    got = one_col(spark, ["not-a-date", "1990", "2020-02-30", "1990-01-01", None], "string", P.bad_birthday)
    assert got == [True, True, True, False, False]


def test_survivor_with_malformed_birthday_fails_the_job(spark, raw_rows):
    from cohortlens.plans.persons import anonymize_records

    with pytest.raises(Exception, match="birthday"):
        anonymize_records(raw_rows([{"birthday": "not-a-date"}])).collect()


def test_decade_band(spark):
    got = one_col(spark, [37, 59, 60, None, -3, 0, 9], "int", P.decade_band)
    assert got == ["[30-39]", "[50-59]", "[60+]", None, "[-10--1]", "[0-9]", "[0-9]"]


def test_shifted_band(spark):
    got = one_col(spark, [37, 59, 60, None, -2], "int", P.shifted_band)
    assert got == ["[37-46]", "[59-68]", "[60+]", None, "[-2-7]"]


def test_staging_band_edges(spark):
    ages = [17, 18, 20, 21, 30, 31, 50, 51, 60, 61, 80, 81, None]
    got = one_col(spark, ages, "int", P.staging_band)
    assert got == [None, "[18-20]", "[18-20]", "[21-30]", "[21-30]", "[31-40]", "[41-50]", "[51-60]",
                   "[51-60]", "[61-80]", "[61-80]", None, None]


def test_email_domain(spark):
    got = one_col(spark, ["a@gmail.com", "a@b@c", "nobody", None, "x@GMAIL.COM ", "@"], "string", P.email_domain)
    assert got == ["gmail.com", "b", "", None, "GMAIL.COM ", ""]


def test_mask_prefix(spark):
    got = one_col(spark, ["10115", "7", "", None, "Ärger"], "string", P.mask_prefix)
    assert got == ["10***", "7***", "***", "***", "Är***"]


def test_format_rules_match_whole_string(spark):
    providers = ["gmail.com", "localhost", "x gmail.com", None, "gmail.com\n", "a.b-c.de", "GMAIL.COM"]
    got = one_col(spark, providers, "string", lambda c: R.passes("email_provider", c))
    assert got == [True, False, False, False, False, True, True]


def test_country_rule(spark):
    got = one_col(spark, ["Germany", "", "12345", None, " Germany", "12a"], "string", lambda c: R.passes("country", c))
    assert got == [True, False, False, False, True, True]


def test_age_group_rule(spark):
    got = one_col(spark, ["[30-39]", "[60+]", "[-10--1]", "[18-20]\n", None, "[61-80]"], "string",
                  lambda c: R.passes("age_group", c))
    assert got == [True, True, False, False, False, True]


def test_field_without_rule_fails(spark):
    assert one_col(spark, ["x"], "string", lambda c: R.passes("phone", c)) == [False]


@pytest.mark.parametrize(
    "n,d,want",
    [(6, 19, 31.58), (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (201, 20000, 1.01), (0, 5, 0.0), (3, 0, None)],
)
def test_half_up_percent(spark, n, d, want):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(R.half_up_percent(F.col("n"), F.col("d"))).first()[0] == want


def test_masking_rules(spark, persons_rows):
    rows = persons_rows(
        [
            {"masked_zipcode": "10***"},
            {"masked_zipcode": "***"},
            {"masked_zipcode": "10115"},
            {"masked_zipcode": None},
            {"masked_name": "Ann"},
            {"location_masked": False},
            {"location_masked": None},
        ]
    )
    got = [r[0] for r in rows.orderBy("id").select(R.is_masked()).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_birthdays_with_a_sign_are_malformed(spark):
    from cohortlens.functions import persons as P

    texts = ["1990-01-01", "-1990-01-01", "+1990-01-01", "1990-1-1", "1990-02-30", "1990-01-01 ", "1990-01-01\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "birthday string").select(P.bad_birthday("birthday")).collect()
    assert [r[0] for r in rows] == [False, True, True, True, True, True, True, False]
