"""How each person's masked values changed from pull to pull."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.plans.persons import RECORD_ORDER, masked_values
from cohortlens.sources.tables import read_table

TIME_ORDER = ["fetched_at", *RECORD_ORDER]
VERSION_VALUES = ["age", "email_provider", "country", "masked_zipcode"]


def versions_of(raw: DataFrame, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """One row per run of consecutive records of an id with equal masked values.

    Records are taken in order of ``TIME_ORDER``. ``valid_to`` is the next version's
    ``valid_from``, NULL for the last. Records without an id or a time have no history. A
    malformed birthday fails the job, as it does when the persons table is loaded.

    Each hour of an id is compared on its own, and then only the hours with each other, so
    that an id with a large share of all records is spread over many tasks.
    """
    hour = F.unix_date(F.to_date("fetched_at")) * 24 + F.hour("fetched_at")
    age = P.fail_on_bad_birthday("age", "_bad_birthday")
    records = masked_values(raw, as_of, carry=["fetched_at"]).withColumn("age", age).withColumn("hour", hour)
    records = records.filter(F.col("id").isNotNull() & F.col("hour").isNotNull())
    records = records.select("id", "hour", *TIME_ORDER, F.struct(*VERSION_VALUES).alias("now"))

    within = Window.partitionBy("id", "hour").orderBy(*TIME_ORDER)
    # The first record of an hour always stays here; whether it changed anything shows below.
    changes = records.withColumn("before", F.lag("now").over(within)).filter(~F.col("now").eqNullSafe(F.col("before")))
    changes = changes.withColumn("nth", F.row_number().over(within)).withColumn("next_at", F.lead("fetched_at").over(within))

    first = F.col("nth") == 1
    hours = changes.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(first, F.col("fetched_at"))).alias("first_at"),
        F.min(F.when(first, F.col("next_at"))).alias("second_at"),
        F.min_by("now", "nth").alias("opening"),
        F.max_by("now", "nth").alias("closing"),
    )
    by_hour = Window.partitionBy("id").orderBy("hour")
    hours = hours.withColumn("goes_on", F.col("opening").eqNullSafe(F.lag("closing").over(by_hour)))
    hours = hours.withColumn("starts", F.col("n") - F.col("goes_on").cast("int"))
    starts_at = F.when(F.col("goes_on"), F.col("second_at")).otherwise(F.col("first_at"))
    later = Window.partitionBy("id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "id",
        "hour",
        "goes_on",
        # The number of the version that the hour's first record belongs to, less one.
        (F.sum("starts").over(by_hour) - F.col("n")).alias("earlier"),
        F.last(starts_at, ignorenulls=True).over(later).alias("next_hour_at"),
    )
    starts = changes.join(hours, on=["id", "hour"]).filter(~(first & F.col("goes_on")))
    return starts.select(
        "id",
        (F.col("earlier") + F.col("nth")).cast("int").alias("version"),
        "now.*",
        F.col("fetched_at").alias("valid_from"),
        F.coalesce("next_at", "next_hour_at").alias("valid_to"),
    )


def person_history(spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Every version of each landed person's masked values, with the time it held."""
    return versions_of(read_table(spark, folder, "raw_persons"), as_of)


PERSON_HISTORY_SQL = """
WITH records AS (
  SELECT id, fetched_at, run_id, batch_id, pos,
         {'age': CAST(2027 - year(strptime(birthday, '%Y-%m-%d')) AS INTEGER),
          'email_provider': split_part(email, '@', 2),
          'country': address.country,
          'masked_zipcode': concat(left(address.zipcode, 2), '***')} AS now
  FROM raw_persons
), changes AS (
  SELECT * FROM records
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, run_id, batch_id, pos)
  QUALIFY row_number() OVER w = 1 OR now IS DISTINCT FROM lag(now) OVER w
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version,
       now.age AS age, now.email_provider AS email_provider, now.country AS country, now.masked_zipcode AS masked_zipcode,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY fetched_at, run_id, batch_id, pos)
"""
