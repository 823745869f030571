"""Data-quality profiles and the quality summary.

The profile measures completeness, uniqueness and format validity per field; the
summary adds record counts, a measured masking score and the overall score. Each
comes from one aggregation over one scan of the stored table, rather than one query
per field and measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions.rules import is_masked, passes, ratio
from cohortlens.operators.profile import PROFILE_FIELDS, field_profile, wide_profile
from cohortlens.plans.persons import stage_persons, stored_persons
from cohortlens.sources.tables import read_table

# Raw record fields profiled before masking; nested address members are dotted.
RAW_FIELDS = [
    "id",
    "firstname",
    "lastname",
    "email",
    "phone",
    "birthday",
    "gender",
    "website",
    "address",
    "address.street",
    "address.city",
    "address.zipcode",
    "address.country",
    "address.country_code",
    "address.latitude",
    "address.longitude",
]


def _staged_value(field: str) -> Column:
    """The staging value of ``field`` for a stored row (the band is re-derived from age)."""
    if field == "age_group":
        return P.staging_band("age")
    return F.col(field)


def summary_of(persons: DataFrame, fields: list[str] = PROFILE_FIELDS, compat: bool = False) -> DataFrame:
    """One row: total_records, valid_records, overall_score, pii_masking.

    Staging is applied inline (age 18 to 80), so the stored table is scanned once
    for both the staged profile and the masking score over all stored rows.
    """
    staged = F.coalesce(F.col("age").between(P.STAGING_MIN_AGE, P.STAGING_MAX_AGE), F.lit(False))
    aggs = [
        F.count_if(staged).alias("_rows"),
        F.count(F.lit(1)).alias("_stored"),
        F.count_if(is_masked()).alias("_masked"),
    ]
    all_pass = staged
    for i, f in enumerate(fields):
        v = F.when(staged, _staged_value(f))
        ok = passes(f, v)
        all_pass = all_pass & ok
        aggs += [
            F.count(v).alias(f"_nn{i}"),
            F.count_distinct(v).alias(f"_nd{i}"),
            F.count_if(staged & ok).alias(f"_ok{i}"),
        ]
    aggs.append(F.count_if(all_pass).alias("_valid"))
    one = persons.agg(*aggs)
    rows = F.col("_rows")
    total = None
    for i, _ in enumerate(fields):
        validity = (
            F.when(F.col(f"_ok{i}") > 0, F.lit(1.0)).otherwise(F.lit(0.0)) if compat else ratio(F.col(f"_ok{i}"), rows)
        )
        part = ratio(F.col(f"_nn{i}"), rows) + ratio(F.col(f"_nd{i}"), F.col(f"_nn{i}")) + validity
        total = part if total is None else total + part
    if compat:
        pii = F.lit(1.0)
        valid = rows
    else:
        pii = F.when(F.col("_stored") > 0, F.col("_masked") / F.col("_stored")).otherwise(F.lit(1.0))
        valid = F.col("_valid")
    return one.select(
        rows.cast("long").alias("total_records"),
        valid.cast("long").alias("valid_records"),
        ((total + pii) / F.lit(3 * len(fields) + 1)).alias("overall_score"),
        pii.cast("double").alias("pii_masking"),
    )


# ---------------------------------------------------------------------------
# Jobs.


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-field completeness, uniqueness and format validity of the staged adults."""
    return field_profile(stage_persons(spark, folder))


def quality_profile_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Validity scored 1.0 when any staged row passes, else 0.0."""
    return field_profile(stage_persons(spark, folder), compat=True)


def approx_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness from HyperLogLog++ distinct estimates, for very large tables."""
    return field_profile(stage_persons(spark, folder), approx=True)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts, measured masking score and overall quality score."""
    return summary_of(stored_persons(spark, folder))


def quality_summary_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged record counted valid and masking assumed perfect."""
    return summary_of(stored_persons(spark, folder), compat=True)


def profile_stored_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The quality profile over every stored row, stored decade labels included."""
    return field_profile(stored_persons(spark, folder))


def profile_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness and uniqueness of every raw field, nested ones included."""
    return wide_profile(read_table(spark, folder, "raw_persons"), RAW_FIELDS)


# ---------------------------------------------------------------------------
# SQL cross-checks.

_STG = """
WITH stg AS (
  SELECT CASE WHEN age BETWEEN 18 AND 20 THEN '[18-20]'
              WHEN age BETWEEN 21 AND 30 THEN '[21-30]'
              WHEN age BETWEEN 31 AND 40 THEN '[31-40]'
              WHEN age BETWEEN 41 AND 50 THEN '[41-50]'
              WHEN age BETWEEN 51 AND 60 THEN '[51-60]'
              WHEN age BETWEEN 61 AND 80 THEN '[61-80]' END AS age_group,
         email_provider, country
  FROM persons_loaded WHERE age BETWEEN 18 AND 80
)
"""

_RULES = {
    "email_provider": r"regexp_full_match(email_provider, '[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')",
    "country": "(length(country) > 0 AND NOT regexp_full_match(country, '[0-9]+'))",
    "age_group": r"regexp_full_match(age_group, '\[[0-9]+-[0-9]+\]|\[60\+\]')",
}


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) > 0 THEN CAST({n} AS DOUBLE) / ({d}) ELSE 0.0 END"


def _profile_sql(source: str, compat: bool = False) -> str:
    parts = []
    for f, rule in _RULES.items():
        ok = f"count(*) FILTER (WHERE {rule})"
        validity = f"CASE WHEN {ok} > 0 THEN 1.0 ELSE 0.0 END" if compat else _ratio(ok, "count(*)")
        parts.append(
            f"SELECT '{f}' AS field, {_ratio(f'count({f})', 'count(*)')} AS completeness, "
            f"{_ratio(f'count(DISTINCT {f})', f'count({f})')} AS uniqueness, {validity} AS format_validity "
            f"FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


QUALITY_PROFILE_SQL = _STG + _profile_sql("stg")
QUALITY_PROFILE_COMPAT_SQL = _STG + _profile_sql("stg", compat=True)
PROFILE_STORED_FIELDS_SQL = _profile_sql("persons_loaded")

_MASK_OK = (
    "(coalesce(masked_name = '****', false) AND coalesce(masked_contact = '****', false) "
    "AND coalesce(masked_city = '****', false) AND coalesce(masked_address = '****', false) "
    r"AND coalesce(regexp_full_match(masked_zipcode, '(?s).{0,2}\*\*\*'), false) "
    "AND coalesce(location_masked, false))"
)

QUALITY_SUMMARY_SQL = (
    _STG
    + f"""
, prof AS ({_profile_sql("stg")}),
  s AS (SELECT sum(completeness + uniqueness + format_validity) AS t FROM prof),
  m AS (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {_MASK_OK}) AS DOUBLE) / count(*)
                    ELSE 1.0 END AS pii FROM persons_loaded)
SELECT (SELECT count(*) FROM stg) AS total_records,
       (SELECT count(*) FROM stg WHERE {_RULES['email_provider']} AND {_RULES['country']} AND {_RULES['age_group']})
         AS valid_records,
       (s.t + m.pii) / 10 AS overall_score, m.pii AS pii_masking
FROM s, m
"""
)

QUALITY_SUMMARY_COMPAT_SQL = (
    _STG
    + f"""
, prof AS ({_profile_sql("stg", compat=True)}),
  s AS (SELECT sum(completeness + uniqueness + format_validity) AS t FROM prof)
SELECT (SELECT count(*) FROM stg) AS total_records, (SELECT count(*) FROM stg) AS valid_records,
       (s.t + 1.0) / 10 AS overall_score, 1.0 AS pii_masking
FROM s
"""
)


def _raw_field_sql(field: str) -> str:
    expr = field if "." not in field else field
    return (
        f"SELECT '{field}' AS field, {_ratio(f'count({expr})', 'count(*)')} AS completeness, "
        f"{_ratio(f'count(DISTINCT {expr})', f'count({expr})')} AS uniqueness FROM raw_persons"
    )


PROFILE_RAW_FIELDS_SQL = "\nUNION ALL\n".join(_raw_field_sql(f) for f in RAW_FIELDS)
