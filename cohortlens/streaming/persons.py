"""Streaming load, quarantine and provider adoption over raw records as they land.

Records are masked in the projection over the source, so the streaming state and
every sink hold only ids, positions and masked values. No watermark is used: a
record that arrives days late can still become an id's survivor, so per-id state
is kept for as long as ids exist (use the RocksDB state store at scale).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import persons as P
from cohortlens.functions.rules import half_up_percent
from cohortlens.operators.shares import DEFAULT_PROVIDER
from cohortlens.plans.audits import record_failures
from cohortlens.plans.persons import MASKED_VALUES, RECORD_ORDER, masked_rows, masked_values
from cohortlens.schemas import RAW_PERSON
from cohortlens.streaming.common import (
    EPOCH,
    current_rows,
    folding_sink,
    read_sink,
    run,
    stream_table,
    stream_workspace,
)

SURVIVOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("_bad_birthday", T.BooleanType()),
        T.StructField("email_provider", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("masked_zipcode", T.StringType()),
    ]
)


# ---------------------------------------------------------------------------
# Load: survivor per id, kept in Spark's own streaming aggregation state.


def survivor_updates(raw: DataFrame, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Streaming aggregation: the smallest (run_id, batch_id, pos) record per id.

    In update mode each micro-batch emits only ids whose survivor changed; the
    aggregate is combined within the batch before its state shuffle.
    """
    masked = masked_values(raw, as_of)
    best = F.min(F.struct(*RECORD_ORDER, *MASKED_VALUES)).alias("_s")
    return masked.groupBy("id").agg(best).select("id", *[F.col(f"_s.{c}").alias(c) for c in RECORD_ORDER + MASKED_VALUES])


def stream_load_persons(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: dt.date | str | None = P.DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Mask and de-duplicate raw records into the persons table as they land.

    Survivor changes are written per micro-batch to ``<workspace>/survivors``; the
    persons table is the latest survivor per id, masked into the stored columns.
    """
    ws = stream_workspace(spark, "stream-load", workspace)
    raw = stream_table(spark, folder, "raw_persons", RAW_PERSON, max_files_per_trigger)
    run(survivor_updates(raw, as_of), "update", folding_sink(f"{ws}/survivors", SURVIVOR, ["id"]), f"{ws}/checkpoint", interval)
    return persons_table(spark, ws)


def persons_table(spark: SparkSession, workspace: str) -> DataFrame:
    """The current persons table of a streaming load."""
    return masked_rows(current_rows(spark, f"{workspace}/survivors", SURVIVOR, ["id"]))


# ---------------------------------------------------------------------------
# Quarantine: deduplicated by position, split into two sinks.


def stream_quarantine_records(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate records as they land; failing ones (with reasons) go to
    ``<workspace>/quarantined``, clean ones to ``<workspace>/clean``. A copy that
    arrives later is dropped by the streaming de-duplication state."""
    ws = stream_workspace(spark, "stream-quarantine", workspace)
    raw = stream_table(spark, folder, "raw_persons", RAW_PERSON, max_files_per_trigger)
    checked = raw.dropDuplicates(RECORD_ORDER).withColumn("reasons", record_failures(raw))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.size("reasons") > 0).select(*RECORD_ORDER, "id", "reasons").write.mode("overwrite").parquet(
            f"{ws}/quarantined/{EPOCH}={epoch_id}"
        )
        batch.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
            f"{ws}/clean/{EPOCH}={epoch_id}"
        )
        batch.unpersist()

    run(checked, "append", write, f"{ws}/checkpoint", interval)
    schema = T.StructType(
        [RAW_PERSON["run_id"], RAW_PERSON["batch_id"], RAW_PERSON["pos"], RAW_PERSON["id"],
         T.StructField("reasons", T.ArrayType(T.StringType()))]
    )
    return read_sink(spark, f"{ws}/quarantined", schema).drop(EPOCH)


# ---------------------------------------------------------------------------
# Provider adoption per country.

ADOPTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("staged", T.BooleanType()),
        T.StructField("uses_provider", T.BooleanType()),
        T.StructField("country", T.StringType()),
    ]
)


def adoption_updates(raw: DataFrame, provider: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Streaming aggregation: per id, whether its first record is a staged adult and uses
    ``provider``, and its country. Combined within each micro-batch before the shuffle."""
    facts = masked_values(raw, as_of).select(
        "id",
        *RECORD_ORDER,
        F.coalesce(F.col("age").between(P.STAGING_MIN_AGE, P.STAGING_MAX_AGE), F.lit(False)).alias("staged"),
        F.coalesce(F.col("email_provider") == F.lit(provider), F.lit(False)).alias("uses_provider"),
        "country",
    )
    first = F.min(F.struct(*RECORD_ORDER, *ADOPTION.names[1:])).alias("_s")
    return facts.groupBy("id").agg(first).select("id", *[F.col(f"_s.{c}").alias(c) for c in ADOPTION.names[1:]])


def stream_gmail_by_country(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    provider: str = DEFAULT_PROVIDER,
    as_of: dt.date | str | None = P.DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Per-country provider adoption among staged adults, kept current as records land.

    Each micro-batch writes the ids whose first record changed; the countries are
    counted over the latest row of each id, so a replaced record no longer counts. A
    record whose birthday does not parse counts as not staged here (the load job fails
    on it instead).
    """
    ws = stream_workspace(spark, "stream-gmail", workspace)
    raw = stream_table(spark, folder, "raw_persons", RAW_PERSON, max_files_per_trigger)
    sink = folding_sink(f"{ws}/people", ADOPTION, ["id"])
    run(adoption_updates(raw, provider, as_of), "update", sink, f"{ws}/checkpoint", interval)
    users, total = F.count_if("uses_provider").cast("long"), F.count(F.lit(1)).cast("long")
    staged = current_rows(spark, f"{ws}/people", ADOPTION, ["id"]).filter("staged")
    return staged.groupBy("country").agg(
        users.alias("gmail_users"), total.alias("total_users"), half_up_percent(users, total).alias("gmail_percentage")
    )


def _gmail_sql() -> str:
    from cohortlens.plans.marts import PROVIDER_SHARE_BY_COUNTRY_SQL
    from cohortlens.plans.persons import ANONYMIZE_PERSONS_SQL

    return PROVIDER_SHARE_BY_COUNTRY_SQL.replace("FROM persons_loaded", f"FROM ({ANONYMIZE_PERSONS_SQL}) AS persons_loaded")


def _load_sql() -> str:
    from cohortlens.plans.persons import ANONYMIZE_PERSONS_SQL

    return ANONYMIZE_PERSONS_SQL


def _quarantine_sql() -> str:
    from cohortlens.plans.audits import QUARANTINE_RECORDS_SQL

    return QUARANTINE_RECORDS_SQL


STREAM_GMAIL_BY_COUNTRY_SQL = _gmail_sql()
STREAM_LOAD_PERSONS_SQL = _load_sql()
STREAM_QUARANTINE_RECORDS_SQL = _quarantine_sql()
