"""Changing stored tables in place: masking leaked values again, and erasing people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions.rules import MASKED_FLAG_COLUMN, MASKED_ZIP_COLUMN, REDACTED_COLUMNS, masking_failures
from cohortlens.plans.identity import FALLBACK_ID, comparable
from cohortlens.sources.tables import materialize, read_stored, replace_table


def mended(persons: DataFrame) -> DataFrame:
    """Stored rows with every value masked and the age label that belongs to the age.

    A postcode of the wrong shape is masked like an unmasked one. Ids, ages, providers and
    countries stay, and rows without faults stay as they are.
    """
    zipcode = F.when(masking_failures()[MASKED_ZIP_COLUMN], P.mask_prefix(MASKED_ZIP_COLUMN)).otherwise(F.col(MASKED_ZIP_COLUMN))
    masks = {c: P.redact() for c in REDACTED_COLUMNS} | {MASKED_ZIP_COLUMN: zipcode, MASKED_FLAG_COLUMN: F.lit(True)}
    return persons.withColumns(masks | {"age_group": P.decade_band("age")})


def repair_stored_persons(spark: SparkSession, table: str) -> DataFrame:
    """Mend the stored table at ``table`` without the raw records, and return it.

    The new rows are complete in the work folder before they replace the table's files, so
    no file with leaked values is left.
    """
    replace_table(materialize(mended(read_stored(spark, table)), "mended-persons"), table)
    return read_stored(spark, table)


def erase_persons(spark: SparkSession, landing: str, table: str, emails: DataFrame) -> DataFrame:
    """Erase whoever owns one of the addresses in the only column of ``emails``.

    From the raw records at ``landing`` go those with such an address (trimmed, in any case)
    and all others of the same ids; from the stored persons at ``table`` go those ids. The
    fallback id belongs to many people: of it, only records with such an address go. Returns
    ``id``, ``records`` and ``stored`` (whether a stored row went) for every id concerned.

    Both tables are written anew without the erased people before they are replaced.
    """
    raw, stored = spark.read.parquet(landing), read_stored(spark, table)
    asked = materialize(emails.select(comparable(F.col(emails.columns[0])).alias("_email")).dropna().distinct(), "erase-emails")
    email = comparable("email") == F.col("_email")
    owners = materialize(raw.join(asked, email, "left_semi").select(F.col("id").alias("_id")).distinct(), "erase-ids")
    known = owners.filter(F.col("_id") != FALLBACK_ID)
    theirs = F.col("id") == F.col("_id")

    others = raw.join(known, theirs, "left_anti")
    gone = raw.select("id").join(known, theirs, "left_semi").unionByName(others.join(asked, email, "left_semi").select("id"))
    counts = gone.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    removed = stored.join(known, theirs, "left_semi").select("id").distinct().withColumn("stored", F.lit(True))
    report = materialize(counts.join(removed, "id", "left").select("id", "records", F.coalesce("stored", F.lit(False)).alias("stored")), "erased")

    kept = materialize(others.join(asked, email, "left_anti"), "kept-records")
    kept_persons = materialize(stored.join(known, theirs, "left_anti"), "kept-persons")
    kept.write.mode("overwrite").parquet(landing)
    replace_table(kept_persons, table)
    return report
