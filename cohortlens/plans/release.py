"""An extract of the stored persons that can be shared: groups of at least k people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions.rules import MASKED_ZIP_COLUMN, masking_failures
from cohortlens.plans.persons import stored_persons
from cohortlens.sources.tables import materialize

#: Stands for a value that is held back.
ANY = "*"
PLACE_AND_AGE = ["country", "age_group", "masked_zipcode"]


def release(persons: DataFrame, k: int = 5) -> DataFrame:
    """One row per released person: country, age group, postcode prefix and provider.

    Values are held back in steps (postcode, then age group, then country) for people
    whose combination fewer than ``k`` share; fewer than ``k`` people are left out. The
    steps work on counts per combination, which are few, not on persons.
    """
    zipcode = F.when(masking_failures()[MASKED_ZIP_COLUMN], F.lit(ANY)).otherwise(F.col("masked_zipcode"))
    people = persons.select("country", P.decade_band("age").alias("age_group"), zipcode.alias("masked_zipcode"), "email_provider")
    groups = people.groupBy(*PLACE_AND_AGE).agg(F.count(F.lit(1)).alias("left"))
    groups = groups.withColumn("shown", F.when(F.col("left") >= k, F.lit(3)))
    for shown in (2, 1):
        waiting = F.when(F.col("shown").isNull(), F.col("left"))
        together = F.sum(waiting).over(Window.partitionBy(*PLACE_AND_AGE[:shown]))
        groups = groups.withColumn("shown", F.coalesce("shown", F.when(together >= k, F.lit(shown))))
    groups = materialize(groups)
    rest = groups.filter(F.col("shown").isNull()).agg(F.coalesce(F.sum("left"), F.lit(0))).first()[0]
    if rest >= k:
        groups = groups.fillna(0, ["shown"])
    keys = groups.filter(F.col("shown").isNotNull()).select("shown", *[F.col(c).alias(f"_{c}") for c in PLACE_AND_AGE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE_AND_AGE]
    values = [F.when(F.col("shown") > i, F.col(c)).otherwise(F.lit(ANY)).alias(c) for i, c in enumerate(PLACE_AND_AGE)]
    return people.join(keys, same).select(*values, "email_provider")


def release_persons(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The shareable extract of ``persons_loaded``."""
    return release(stored_persons(spark, folder), k)


RELEASE_PERSONS_SQL = r"""
WITH p AS (
  SELECT country, email_provider,
         CASE WHEN age >= 60 THEN '[60+]'
              WHEN age IS NOT NULL THEN '[' || (age - ((age % 10) + 10) % 10) || '-' || (age - ((age % 10) + 10) % 10 + 9) || ']'
         END AS age_group,
         CASE WHEN regexp_full_match(masked_zipcode, '(?s).{0,2}\*\*\*') THEN masked_zipcode ELSE '*' END AS masked_zipcode
  FROM persons_loaded
), r1 AS (SELECT *, count(*) OVER (PARTITION BY country, age_group, masked_zipcode) AS n1 FROM p
), r2 AS (SELECT *, count(*) OVER (PARTITION BY country, age_group) AS n2 FROM r1 WHERE n1 < 5
), r3 AS (SELECT *, count(*) OVER (PARTITION BY country) AS n3 FROM r2 WHERE n2 < 5
), r4 AS (SELECT *, count(*) OVER () AS n4 FROM r3 WHERE n3 < 5)
SELECT country, age_group, masked_zipcode, email_provider FROM r1 WHERE n1 >= 5
UNION ALL SELECT country, age_group, '*', email_provider FROM r2 WHERE n2 >= 5
UNION ALL SELECT country, '*', '*', email_provider FROM r3 WHERE n3 >= 5
UNION ALL SELECT '*', '*', '*', email_provider FROM r4 WHERE n4 >= 5
"""
