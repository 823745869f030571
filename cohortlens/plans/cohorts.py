"""How cohorts of staged adults change: on given dates, and from one load to the next.

A cohort is a combination of country, staging age band and email provider.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.plans import marts as M
from cohortlens.plans.history import TIME_ORDER
from cohortlens.plans.persons import ANONYMIZE_PERSONS_SQL, MASKED_VALUES, anonymize_records, masked_values, stored_persons
from cohortlens.sources.tables import materialize, new_location, path_exists, read_stored, read_table, replace_table

COHORT = ["country", "age_group", "email_provider"]
MONTHS = [dt.date(2026, month, 1) for month in range(2, 13)] + [dt.date(2027, 1, 1)]


def cohorts_on(raw: DataFrame, dates: Sequence[dt.date | str]) -> DataFrame:
    """Staged adults per cohort as the records delivered until each date tell.

    A person counts with their latest record before the date begins, at the age they reach
    in its year. A malformed birthday fails the job where its record counts.

    Only the last record of a person between two dates can count, so an id with many
    records is reduced before the shuffle. People with equal values over equal stretches of
    time are counted before the stretches are spread over their dates.
    """
    days = sorted({dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates})
    all_days = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    last_year = days[-1].year if days else 0
    due = F.array_min(F.filter(all_days, lambda d: d.cast("timestamp_ntz") >= F.col("fetched_at")))
    records = masked_values(raw, days[-1] if days else None, carry=["fetched_at"]).withColumn("due", due).filter("due IS NOT NULL")
    order = F.struct(*TIME_ORDER, *MASKED_VALUES)
    latest = records.groupBy("id", "due").agg(F.max(order).alias("r")).select("id", "due", "r.*")
    # NULL for a person's last record, which counts on all later dates.
    until = F.lead("due").over(Window.partitionBy("id").orderBy("due"))
    values = [P.fail_on_bad_birthday("age", "_bad_birthday").alias("age"), "country", "email_provider"]
    stretches = latest.select("due", until.alias("until"), *values).groupBy("due", "until", "age", "country", "email_provider").count()
    held = F.filter(all_days, lambda d: (d >= F.col("due")) & (F.col("until").isNull() | (d < F.col("until"))))
    dated = stretches.withColumn("as_of", F.explode(held))
    band = P.staging_band(F.col("age") - (last_year - F.year("as_of")))
    staged = dated.withColumn("age_group", band).filter("age_group IS NOT NULL")
    return staged.groupBy("as_of", *COHORT).agg(F.sum("count").alias("persons"))


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Who joined and left each cohort between two persons tables with unique ids.

    ``persons_before`` and ``persons_after`` count all people of the cohort, ``joined`` and
    ``departed`` those who are in it in one of the tables only.
    """

    def cohorts(persons: DataFrame, name: str) -> DataFrame:
        band = P.staging_band("age")
        return persons.select("id", F.struct("country", band.alias("age_group"), "email_provider").alias(name)).filter(F.col(f"{name}.age_group").isNotNull())

    both = cohorts(before, "was").join(cohorts(after, "now"), "id", "full")
    stayed = F.col("was").eqNullSafe(F.col("now"))
    one, none = F.lit(1), F.lit(0)
    moves = F.when(stayed, F.array(F.struct(F.col("was").alias("c"), one.alias("before"), none.alias("joined"), none.alias("departed")))).otherwise(
        F.array(
            F.struct(F.col("was").alias("c"), one.alias("before"), none.alias("joined"), one.alias("departed")),
            F.struct(F.col("now").alias("c"), none.alias("before"), one.alias("joined"), none.alias("departed")),
        )
    )
    rows = both.select(F.inline(moves)).filter("c IS NOT NULL").select("c.*", "before", "joined", "departed")
    sums = rows.groupBy(*COHORT).agg(*[F.sum(c).alias(c) for c in ("before", "joined", "departed")])
    after_all = F.col("before") + F.col("joined") - F.col("departed")
    return sums.select(*COHORT, F.col("before").alias("persons_before"), "joined", "departed", after_all.alias("persons_after"))


# ---------------------------------------------------------------------------
# Jobs.


def cohort_history(spark: SparkSession, folder: str, dates: Sequence[dt.date | str] | str = MONTHS) -> DataFrame:
    """Cohorts on each of ``dates`` (from the command line: separated by commas)."""
    return cohorts_on(read_table(spark, folder, "raw_persons"), dates.split(",") if isinstance(dates, str) else dates)


def update_marts(
    spark: SparkSession, folder: str, workspace: str | None = None, as_of: dt.date | str | None = P.DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the stored persons from the raw landing and carry the changes into the marts.

    In ``workspace``, ``persons`` is the stored table (``<folder>/persons_loaded`` on the first
    run), ``cohorts`` the people per cohort, and the three marts lie under their names. Marts
    are made from the cohorts' new sizes, so neither table is counted again for them. Returns
    the changes of every cohort. The persons table is replaced last: a run that stops early
    starts over from the same table.
    """
    ws = workspace or new_location(spark, "marts")
    stored = f"{ws}/persons"
    before = read_stored(spark, stored) if path_exists(spark, f"{stored}/_SUCCESS") else stored_persons(spark, folder)
    after = materialize(anonymize_records(read_table(spark, folder, "raw_persons"), as_of), "persons")
    changes = materialize(cohort_changes(before, after), "cohort-changes")
    sizes = changes.select(*COHORT, F.col("persons_after").alias("persons")).filter("persons > 0")
    marts = {
        "cohorts": sizes,
        "persons_email_usage": M.share_in_country(sizes, weight="persons"),
        "persons_age_groups": M.share_in_band(sizes, weight="persons"),
        "persons_location": M.country_ranks(sizes, weight="persons", write_counts=False),
    }
    for name, mart in marts.items():
        mart.write.mode("overwrite").parquet(f"{ws}/{name}")
    replace_table(after, stored)
    return changes


# ---------------------------------------------------------------------------
# SQL cross-checks.

_BANDS = " ".join(f"WHEN {{age}} BETWEEN {lo} AND {hi} THEN '[{lo}-{hi}]'" for lo, hi in P.STAGING_BANDS)

COHORT_HISTORY_SQL = f"""
WITH days AS (
  SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2026-02-01', DATE '2027-01-02', INTERVAL 1 MONTH)
), latest AS (
  SELECT as_of, address.country AS country, split_part(email, '@', 2) AS email_provider,
         year(as_of) - year(strptime(birthday, '%Y-%m-%d')) AS age
  FROM days JOIN raw_persons ON fetched_at <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY fetched_at DESC, run_id DESC, batch_id DESC, pos DESC) = 1
)
SELECT as_of, country, CASE {_BANDS.format(age="age")} END AS age_group, email_provider, count(*) AS persons
FROM latest WHERE age BETWEEN 18 AND 80 GROUP BY ALL
"""

_STAGED = f"SELECT id, country, CASE {_BANDS.format(age='age')} END AS age_group, email_provider FROM {{table}} WHERE age BETWEEN 18 AND 80"
UPDATE_MARTS_SQL = f"""
WITH refreshed AS ({ANONYMIZE_PERSONS_SQL}),
b AS ({_STAGED.format(table="persons_loaded")}), a AS ({_STAGED.format(table="refreshed")}),
moves AS (
  SELECT b.country, b.age_group, b.email_provider, 1 AS before, 0 AS after,
         CAST((a.country, a.age_group, a.email_provider) IS DISTINCT FROM (b.country, b.age_group, b.email_provider) OR a.id IS NULL AS INT) AS departed, 0 AS joined
  FROM b LEFT JOIN a USING (id)
  UNION ALL
  SELECT a.country, a.age_group, a.email_provider, 0, 1, 0,
         CAST((a.country, a.age_group, a.email_provider) IS DISTINCT FROM (b.country, b.age_group, b.email_provider) OR b.id IS NULL AS INT)
  FROM a LEFT JOIN b USING (id)
)
SELECT country, age_group, email_provider, sum(before) AS persons_before, sum(joined) AS joined, sum(departed) AS departed,
       sum(after) AS persons_after
FROM moves GROUP BY ALL
"""
