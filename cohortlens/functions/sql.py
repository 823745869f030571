"""The masks and bands of persons as SQL functions, for analysts who write SQL.

They are SQL functions too in how they are defined: Spark puts their bodies in place of each
call, so a query with them is optimized and compiled like one without. For example::

    register_functions(spark)
    spark.sql("SELECT email_provider(email), mask_zipcode(address.zipcode) FROM raw_persons")
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortlens.functions import persons as P

_DATE = f"CASE WHEN birthday RLIKE R'{P.BIRTHDAY_PATTERN}' THEN try_to_date(birthday, '{P.BIRTHDAY_FORMAT}') END"
_BANDS = " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '[{lo}-{hi}]'" for lo, hi in P.STAGING_BANDS)

# Name: parameters, type of the result, body.
FUNCTIONS = {
    "is_bad_birthday": ("birthday STRING", "BOOLEAN", f"birthday IS NOT NULL AND {_DATE} IS NULL"),
    "person_age": ("birthday STRING, as_of DATE", "INT", f"year(as_of) - year({_DATE})"),
    "decade_band": (
        "age INT",
        "STRING",
        f"CASE WHEN age >= {P.OPEN_BAND_FROM} THEN '{P.OPEN_BAND_LABEL}' "
        "ELSE '[' || (age - pmod(age, 10)) || '-' || (age - pmod(age, 10) + 9) || ']' END",
    ),
    "staging_band": ("age INT", "STRING", f"CASE {_BANDS} END"),
    "email_provider": ("email STRING", "STRING", "split_part(email, '@', 2)"),
    "redact": ("value STRING", "STRING", f"'{P.REDACTED}'"),
    "mask_zipcode": ("zipcode STRING", "STRING", f"concat_ws('', left(zipcode, {P.ZIP_PREFIX_CHARS}), '{P.ZIP_MASK}')"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Define the functions for this session, replacing earlier ones, and return their names.

    ``person_age`` is NULL for a malformed birthday; find those with ``is_bad_birthday``.
    """
    for name, (parameters, kind, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {kind} RETURN {body}")
    return list(FUNCTIONS)
