"""Masking raw person records into the stored persons table, and staging adults.

``anonymize_records`` turns raw nested records into masked rows, one per person id.
Every field is derived and masked *before* the shuffle that picks the surviving
record, so names, emails, phones, birthdays and streets never enter shuffle files;
only the id, the record's position and the already-masked values move.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.operators.dedupe import first_per_key
from cohortlens.schemas import PERSON_COLUMNS
from cohortlens.sources.tables import read_table

# Columns that order repeated deliveries of one id: the earliest record wins.
RECORD_ORDER = ["run_id", "batch_id", "pos"]
# Masked values carried from each raw record to the survivor choice.
MASKED_VALUES = ["age", "_bad_birthday", "email_provider", "country", "masked_zipcode"]


def masked_values(raw: DataFrame, as_of: dt.date | str | None = P.DEFAULT_AS_OF, carry: Sequence[str] = ()) -> DataFrame:
    """Per raw record: its id and order columns plus the masked values the table keeps,
    and the columns named in ``carry`` as they are."""
    return raw.select(
        *carry,
        "id",
        *RECORD_ORDER,
        P.age_in_years("birthday", as_of).alias("age"),
        P.bad_birthday("birthday").alias("_bad_birthday"),
        P.email_domain("email").alias("email_provider"),
        P.address_field("address", "country").alias("country"),
        P.mask_prefix(P.address_field("address", "zipcode")).alias("masked_zipcode"),
    )


def anonymize_records(
    raw: DataFrame,
    as_of: dt.date | str | None = P.DEFAULT_AS_OF,
    compat: bool = False,
    keys: list[str] | None = None,
) -> DataFrame:
    """Masked person rows, one per id: the 11 columns of the stored table.

    The survivor among records sharing an id is the smallest (run_id, batch_id, pos).
    Age is the year difference to ``as_of``; a malformed birthday on a surviving
    record fails the job. ``compat`` writes the legacy shifted label ``[age-(age+9)]``
    below 60 instead of the decade.
    """
    if not keys or keys == ["id"]:
        return masked_rows(first_per_key(masked_values(raw, as_of), ["id"], RECORD_ORDER, MASKED_VALUES), compat)
    # Keys travel under names of their own, since masked columns may share theirs.
    named = {f"_key_{i}": F.col(k) for i, k in enumerate(keys)}
    values = masked_values(raw.withColumns(named), as_of, list(named))
    return masked_rows(first_per_key(values, list(named), RECORD_ORDER, ["id", *MASKED_VALUES]), compat)


def anonymize_by_composite_key(spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Masked persons told apart by id, email and birthday together.

    The service gives unrelated people one fallback id, so the id alone would keep one of
    them. The stored id is a hash of the three values; NULL differs from an empty text.
    """
    raw = read_table(spark, folder, "raw_persons")
    parts = [F.col("id"), *(x for c in ("email", "birthday") for x in (F.col(c).isNull(), F.coalesce(c, F.lit(""))))]
    return anonymize_records(raw.withColumn("id", F.xxhash64(*parts)), as_of, keys=["id", "email", "birthday"])


def masked_rows(survivors: DataFrame, compat: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The stored table's columns from one surviving record per id (``MASKED_VALUES``),
    after the columns named in ``carry``."""
    age = P.fail_on_bad_birthday("age", "_bad_birthday")
    band = P.shifted_band(F.col("age")) if compat else P.decade_band(F.col("age"))
    return survivors.withColumn("age", age).select(
        *carry,
        F.col("id").cast("long").alias("id"),
        F.col("age"),
        band.alias("age_group"),
        F.col("email_provider"),
        P.redact().alias("masked_name"),
        P.redact().alias("masked_contact"),
        F.col("country"),
        P.redact().alias("masked_city"),
        P.redact().alias("masked_address"),
        F.col("masked_zipcode"),
        F.lit(True).alias("location_masked"),
    )


def stage(persons: DataFrame) -> DataFrame:
    """Adults aged 18 to 80 (NULL dropped), re-banded into the six staging bands.

    The stored decade label is ignored; provider and country are copied unchanged.
    """
    return persons.filter(F.col("age").between(P.STAGING_MIN_AGE, P.STAGING_MAX_AGE)).select(
        P.staging_band("age").alias("age_group"), "email_provider", "country"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def anonymize_persons(spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Masked, de-duplicated persons from ``raw_persons``."""
    return anonymize_records(read_table(spark, folder, "raw_persons"), as_of)


def anonymize_persons_compat(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF
) -> DataFrame:
    """As ``anonymize_persons`` with the legacy shifted age label below 60."""
    return anonymize_records(read_table(spark, folder, "raw_persons"), as_of, compat=True)


def stored_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``persons_loaded`` table, its eleven columns in order."""
    return read_table(spark, folder, "persons_loaded").select(*PERSON_COLUMNS)


def stage_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adults from the stored ``persons_loaded`` table."""
    return stage(stored_persons(spark, folder))


def anonymize_ctes(source: str, compat: bool = False) -> tuple[str, str]:
    """SQL for the masked survivors of ``source``: a ``masked`` CTE and the final select."""
    cte = f"""masked AS (
  SELECT id, run_id, batch_id, pos,
         CAST(2027 - year(strptime(birthday, '%Y-%m-%d')) AS INTEGER) AS age,
         split_part(email, '@', 2) AS email_provider,
         address.country AS country,
         concat(left(address.zipcode, 2), '***') AS masked_zipcode,
         row_number() OVER (PARTITION BY id ORDER BY run_id, batch_id, pos) AS rn
  FROM {source}
)"""
    if compat:
        label = "'[' || CAST(age AS VARCHAR) || '-' || CAST(age + 9 AS VARCHAR) || ']'"
    else:
        label = (
            "'[' || CAST(age - ((age % 10) + 10) % 10 AS VARCHAR) || '-' "
            "|| CAST(age - ((age % 10) + 10) % 10 + 9 AS VARCHAR) || ']'"
        )
    select = f"""
SELECT CAST(id AS BIGINT) AS id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 60 THEN '[60+]' ELSE {label} END AS age_group,
       email_provider, '****' AS masked_name, '****' AS masked_contact, country,
       '****' AS masked_city, '****' AS masked_address, masked_zipcode, TRUE AS location_masked
FROM masked WHERE rn = 1
"""
    return cte, select


def _anonymize_sql(source: str, compat: bool = False) -> str:
    cte, select = anonymize_ctes(source, compat)
    return f"WITH {cte}{select}"


ANONYMIZE_PERSONS_SQL = _anonymize_sql("raw_persons")
ANONYMIZE_PERSONS_COMPAT_SQL = _anonymize_sql("raw_persons", compat=True)

STAGE_PERSONS_SQL = """
SELECT CASE WHEN age BETWEEN 18 AND 20 THEN '[18-20]'
            WHEN age BETWEEN 21 AND 30 THEN '[21-30]'
            WHEN age BETWEEN 31 AND 40 THEN '[31-40]'
            WHEN age BETWEEN 41 AND 50 THEN '[41-50]'
            WHEN age BETWEEN 51 AND 60 THEN '[51-60]'
            WHEN age BETWEEN 61 AND 80 THEN '[61-80]' END AS age_group,
       email_provider, country
FROM persons_loaded WHERE age BETWEEN 18 AND 80
"""
