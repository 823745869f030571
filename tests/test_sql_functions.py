"""The SQL functions give what the column functions and the masking job give."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions.sql import register_functions
from cohortlens.plans.persons import anonymize_persons
from cohortlens.sources.tables import read_table

MASKED_SQL = """
WITH survivors AS (
  SELECT id, min_by(struct(birthday, email, address), struct(run_id, batch_id, pos)) AS p FROM {raw} GROUP BY id
)
SELECT id, person_age(p.birthday, DATE '2027-01-01') AS age, decade_band(person_age(p.birthday, DATE '2027-01-01')) AS age_group,
       email_provider(p.email) AS email_provider, redact('name') AS masked_name, redact('contact') AS masked_contact,
       p.address.country AS country, redact(p.address.city) AS masked_city, redact(p.address.street) AS masked_address,
       mask_zipcode(p.address.zipcode) AS masked_zipcode, true AS location_masked
FROM survivors
"""


@pytest.mark.parametrize(
    ("call", "kind", "values", "column"),
    [
        ("is_bad_birthday(v)", "string", ["1990-01-01", "-1990-01-01", "2020-02-30", "1990-01-01\n", "", None], P.bad_birthday),
        ("person_age(v, DATE '2025-01-01')", "string", ["1990-12-31", "2020-02-30", "x", None], lambda v: P.age_in_years(v, "2025-01-01")),
        ("decade_band(v)", "int", [-3, 0, 9, 37, 59, 60, None], P.decade_band),
        ("staging_band(v)", "int", [17, 18, 20, 21, 80, 81, None], P.staging_band),
        ("email_provider(v)", "string", ["a@b.c", "a@b@c", "none", "", None], P.email_domain),
        ("redact(v)", "string", ["Ann", None], lambda v: P.redact()),
        ("mask_zipcode(v)", "string", ["12345", "1", "", None], P.mask_prefix),
    ],
)
def test_function_equals_column_function(spark, call, kind, values, column):
    register_functions(spark)
    rows = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    assert [r[0] for r in rows.selectExpr(call).collect()] == [r[0] for r in rows.select(column(F.col("v"))).collect()]


def test_sql_masks_like_the_job(spark, data_root):
    register_functions(spark)
    folder = f"{data_root}/sf0.001"
    found = spark.sql(MASKED_SQL, raw=read_table(spark, folder, "raw_persons"))
    expected = anonymize_persons(spark, folder)
    assert found.columns == expected.columns
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
