"""Streaming jobs over captured page attempts: unpacking records and monitoring runs.

Bodies are parsed in the JVM (VARIANT) as attempts arrive. Attempts may arrive in
any order, so a page's records are kept per attempt and the page's smallest good
attempt is chosen when the sink is read; the run monitor keeps one row per page, so
each page is counted once, with its latest outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import pages as G
from cohortlens.schemas import LANDED_RECORD, PAGE_ATTEMPT
from cohortlens.sources import batches as B
from cohortlens.sources import pages as S
from cohortlens.sources.tables import read_table
from cohortlens.streaming.common import (
    EPOCH,
    current_rows,
    folding_sink,
    read_sink,
    run,
    stream_table,
    stream_workspace,
)

PAGE_KEY = ["run_id", "batch_id"]
RECORD_WITH_ATTEMPT = T.StructType([*LANDED_RECORD.fields, T.StructField("attempt", T.IntegerType())])
FAILED_ATTEMPT = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("bad_reason", T.StringType()),
    ]
)


# ---------------------------------------------------------------------------
# Unpack.


def stream_unpack_pages(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Turn page attempts into person records as they arrive.

    Good attempts (replays dropped by streaming de-duplication on the attempt) are
    exploded into ``<workspace>/records``; failed attempts go to
    ``<workspace>/failed``. Reading keeps, per page, only the records of its
    smallest good attempt, so a good attempt that arrives late still wins.
    """
    ws = stream_workspace(spark, "stream-unpack", workspace)
    pages = stream_table(spark, folder, "person_pages", PAGE_ATTEMPT, max_files_per_trigger)
    attempts = S.classify_attempts(pages).dropDuplicates([*PAGE_KEY, "attempt"])
    counts = (F.col("outcome") == "ok") & F.col("attempt").between(1, G.MAX_ATTEMPTS)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(counts).select(*PAGE_KEY, "attempt", "data")
        with_attempt = good.select(*PAGE_KEY, "attempt", F.posexplode("data").alias("pos", "_el")).select(
            F.col("run_id").cast("long").alias("run_id"),
            F.col("batch_id").cast("int").alias("batch_id"),
            F.col("pos").cast("int").alias("pos"),
            *G.person_columns(F.col("_el"), [f for f in LANDED_RECORD.fields if f.name not in ("run_id", "batch_id", "pos")]),
            F.col("attempt"),
        )
        with_attempt.write.mode("overwrite").parquet(f"{ws}/records/{EPOCH}={epoch_id}")
        batch.filter(~counts).select(*[f.name for f in FAILED_ATTEMPT.fields]).write.mode("overwrite").parquet(
            f"{ws}/failed/{EPOCH}={epoch_id}"
        )
        batch.unpersist()

    run(attempts, "append", write, f"{ws}/checkpoint", interval)
    return unpacked_records(spark, ws)


def unpacked_records(spark: SparkSession, workspace: str) -> DataFrame:
    """Records of each page's smallest good attempt among those received."""
    records = read_sink(spark, f"{workspace}/records", RECORD_WITH_ATTEMPT)
    best = records.groupBy(*PAGE_KEY).agg(F.min("attempt").alias("attempt"))
    chosen = records.join(best, on=[*PAGE_KEY, "attempt"], how="left_semi")
    return chosen.dropDuplicates([*PAGE_KEY, "pos"]).select(*[f.name for f in LANDED_RECORD.fields])


# ---------------------------------------------------------------------------
# Run monitor.

PAGE_FACTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("good_attempt", T.IntegerType()),
        T.StructField("records", T.LongType()),
    ]
)


def page_updates(pages: DataFrame) -> DataFrame:
    """Streaming aggregation: attempts per page, and its smallest good attempt with its
    record count (both NULL while no attempt succeeded)."""
    ok = (F.col("outcome") == "ok") & F.col("attempt").between(1, G.MAX_ATTEMPTS)
    good = F.when(ok, F.struct("attempt", F.size("data").cast("long").alias("n")))
    per_page = S.classify_attempts(pages).groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("attempts"), F.min(good).alias("_good"))
    return per_page.select(
        *PAGE_KEY, "attempts", F.col("_good.attempt").alias("good_attempt"), F.col("_good.n").alias("records")
    )


def run_totals(pages: DataFrame) -> DataFrame:
    """Per run: pages attempted, ok and failed, attempts and records, from one row per page."""
    count = F.count(F.lit(1)).cast("long")
    return pages.groupBy("run_id").agg(
        count.alias("attempted"),
        F.count("good_attempt").cast("long").alias("ok_pages"),
        (count - F.count("good_attempt")).alias("failed_pages"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
    )


def stream_fetch_monitor(
    spark: SparkSession, folder: str, workspace: str | None = None, max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Per run, live: pages attempted, ok and failed, attempts and records.

    Each micro-batch writes one small row per page it touched. Runs are totalled over
    the latest row of each page when the result is read; validity, planned pages and
    kept records come from the static run requests.
    """
    ws = stream_workspace(spark, "stream-monitor", workspace)
    pages = stream_table(spark, folder, "person_pages", PAGE_ATTEMPT, max_files_per_trigger)
    run(page_updates(pages), "update", folding_sink(f"{ws}/pages", PAGE_FACTS, PAGE_KEY), f"{ws}/checkpoint", interval)
    totals = run_totals(current_rows(spark, f"{ws}/pages", PAGE_FACTS, PAGE_KEY))
    return monitor_report(read_table(spark, folder, "fetch_runs"), totals)


def monitor_report(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """The run report for requested runs with at least one captured attempt."""
    valid = B.run_is_valid()
    zero = F.lit(0).cast("long")
    joined = totals.join(runs.withColumn("valid", valid), on="run_id", how="inner")
    valid_col = F.col("valid")
    return joined.select(
        "run_id",
        valid_col.alias("valid"),
        F.when(valid_col, B.pages_planned()).otherwise(zero).cast("long").alias("planned"),
        "attempted",
        "ok_pages",
        "failed_pages",
        "attempts",
        "records",
        F.when(valid_col, F.least(F.col("records"), F.col("total").cast("long"))).otherwise(zero).alias("kept"),
    )


def _monitor_sql() -> str:
    from cohortlens.plans.fetch import RUN_FETCH_REPORT_SQL

    return f"SELECT * FROM ({RUN_FETCH_REPORT_SQL}) r WHERE run_id IN (SELECT run_id FROM person_pages)"


def _unpack_sql() -> str:
    from cohortlens.plans.fetch import UNPACK_PAGES_SQL

    return UNPACK_PAGES_SQL


STREAM_FETCH_MONITOR_SQL = _monitor_sql()
STREAM_UNPACK_PAGES_SQL = _unpack_sql()
