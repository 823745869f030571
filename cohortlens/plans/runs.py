"""Whole fetch runs: from run requests to the report, and repairing earlier runs.

Both jobs take a ``fetch`` function from planned pages to attempt rows, for instance
``fetch_pages`` of ``cohortlens.sources.http`` for the live service. Without one, the
attempts captured in the folder answer the requests.
"""

from __future__ import annotations

import datetime as dt
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import pages as G
from cohortlens.functions import persons as P
from cohortlens.plans.fetch import ATTEMPT_OUTCOMES_CTE, PLAN_BATCHES_SQL, UNPACKED_RECORDS_CTE
from cohortlens.plans.ingest import NothingFetched, ingest, read_landing, run_cuts, trimmed_records, write_landing
from cohortlens.plans.persons import anonymize_ctes, anonymize_records, stored_persons
from cohortlens.plans.publish import publish
from cohortlens.plans.reports import model, report_of
from cohortlens.schemas import PERSON_COLUMNS
from cohortlens.sources import batches as B
from cohortlens.sources import pages as S
from cohortlens.sources.http import fetch_pages, urllib_transport
from cohortlens.sources.tables import materialize, new_location, read_stored, read_table, replace_table

Fetch = Callable[[DataFrame], DataFrame]
PAGE_KEY = S.PAGE_KEY


def captured_answers(plan: DataFrame, capture: DataFrame) -> DataFrame:
    """The attempts that requesting the planned pages makes when ``capture`` answers.

    Request n for a page gets its captured attempt n. Requests stop at the first good
    answer, or after three; a request without a captured answer fails. Attempts are chosen
    by their small facts, so bodies join only against page ids.
    """
    facts = S.classify_attempts(capture).filter(F.col("attempt").between(1, G.MAX_ATTEMPTS))
    answer = F.min(F.struct("page_id", (F.col("outcome") == "ok").alias("ok"))).alias("_a")
    answers = materialize(facts.groupBy(*PAGE_KEY, "attempt").agg(answer).select(*PAGE_KEY, "attempt", "_a.*"))
    good = answers.filter("ok").groupBy(*PAGE_KEY).agg(F.min("attempt").alias("_last"))
    last = F.coalesce(F.col("_last"), F.lit(G.MAX_ATTEMPTS))
    requests = plan.join(good, on=PAGE_KEY, how="left").select(*PAGE_KEY, F.explode(F.sequence(F.lit(1), last)).alias("attempt"))
    made = requests.join(answers.drop("ok"), on=[*PAGE_KEY, "attempt"], how="left")
    answered = capture.join(made.filter(F.col("page_id").isNotNull()).select("page_id"), on="page_id", how="left_semi")
    silent = made.filter(F.col("page_id").isNull()).select(
        F.xxhash64(*PAGE_KEY, "attempt").alias("page_id"), *PAGE_KEY, "attempt", F.lit("no answer").alias("error")
    )
    return answered.unionByName(silent, allowMissingColumns=True)


def fetch_and_report(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: dt.date | str | None = P.DEFAULT_AS_OF,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Request every page of the valid runs, land and load the records, check the new
    table, and report on it only when every check passes.

    Returns one row per number: requests, pages fetched and failed, records landed,
    persons stored, the failures of each check, then the report. The attempts are written
    once, so nothing is requested twice. Raises ``NothingFetched`` before the landing or
    the table changes when no record came.
    """
    plan = B.plan_pages(read_table(spark, folder, "fetch_runs"))
    attempts = materialize(fetch(plan) if fetch else captured_answers(plan, read_table(spark, folder, "person_pages")), "attempts")
    summary = materialize(S.page_summary(attempts))
    return load_and_report(spark, folder, attempts, summary, workspace or new_location(spark, "fetch-run"), as_of)


def page_numbers(summary: DataFrame, **more: int) -> DataFrame:
    """Requests made, pages fetched and failed, and the numbers in ``more``, one row each."""
    pages = summary.agg(
        F.count_if("ok").alias("pages_fetched"), F.count_if(~F.col("ok")).alias("pages_failed"), F.coalesce(F.sum("attempts"), F.lit(0)).alias("requests")
    )
    counts = pages.select("requests", "pages_fetched", "pages_failed", *[F.lit(n).alias(name) for name, n in more.items()])
    rows = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in counts.columns])
    return counts.select(F.inline(rows)).select("metric", F.lit(None).cast("string").alias("subject"), "value")


def load_and_report(
    spark: SparkSession, folder: str, attempts: DataFrame, summary: DataFrame, ws: str, as_of: dt.date | str | None
) -> DataFrame:
    """Land and load the fetched ``attempts`` in ``ws``, check the new table and report on it.

    ``summary`` is their written page summary, so that bodies are not parsed again to count pages.
    """
    runs = read_table(spark, folder, "fetch_runs")
    result = ingest(spark, runs, attempts, f"{ws}/landing", f"{ws}/persons", f"{ws}/rejected", as_of, summary)
    checks = model(spark, result.persons)
    numbers = page_numbers(summary, records_landed=result.fetched, persons_stored=result.loaded)
    failures = checks.select(
        F.lit("check_failures").alias("metric"), F.col("check_name").alias("subject"), F.col("failures").cast("double").alias("value")
    )
    out = numbers.unionByName(failures)
    if checks.filter("NOT passed").isEmpty():
        out = out.unionByName(report_of(result.persons))
    out.write.mode("overwrite").parquet(f"{ws}/report")
    return spark.read.parquet(f"{ws}/report")


def run_live(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    url: str = "",
    transport: str = "",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Request the pages of ``<folder>/fetch_runs`` from the live service, land and load the
    records, publish staging and marts, check them, and report when the checks pass.

    ``url`` is the service's address (by default from the session's settings). ``transport``
    names another function to make requests with, as ``module:function``. Ages are those of
    the day of the run unless ``as_of`` is given. Returns the numbers of
    ``fetch_and_report``; if no record came, only those of the pages, and nothing else is
    changed.
    """
    module, _, name = transport.partition(":")
    send = getattr(importlib.import_module(module), name) if transport else urllib_transport
    ws = workspace or new_location(spark, "live-run")
    plan = B.plan_pages(read_table(spark, folder, "fetch_runs"))
    # Written once, so that no later step requests a page again.
    attempts = materialize(fetch_pages(plan, transport=send, url=url or None), "attempts")
    summary = materialize(S.page_summary(attempts))
    try:
        report = load_and_report(spark, folder, attempts, summary, ws, as_of)
    except NothingFetched:
        return page_numbers(summary, records_landed=0)
    publish(spark, f"{ws}/persons")
    return report


def refetch_and_merge(
    spark: SparkSession,
    folder: str,
    workspace: str | None = None,
    as_of: dt.date | str | None = P.DEFAULT_AS_OF,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Request the missing pages of earlier runs again and reload the runs this completes.

    Without ``fetch``, ``<folder>/refetched_pages`` holds the answers. The new attempts go
    to ``<workspace>/attempts``; in ``<workspace>/landing`` only the folders of completed
    runs are replaced; runs still lacking pages are listed in ``<workspace>/incomplete``.
    Returns the stored table afterwards: new rows replace those of the same id.
    """
    ws = workspace or new_location(spark, "refetch")
    runs, pages = read_table(spark, folder, "fetch_runs"), read_table(spark, folder, "person_pages")
    before = materialize(S.page_summary(pages))
    missing = materialize(B.plan_pages(runs).join(before.filter("ok"), on=PAGE_KEY, how="left_anti"))
    answers = fetch(missing) if fetch else read_table(spark, folder, "refetched_pages").join(missing, on=PAGE_KEY, how="left_semi")
    answers.write.mode("overwrite").parquet(f"{ws}/attempts")
    new = spark.read.schema(answers.schema).parquet(f"{ws}/attempts")
    after = materialize(S.page_summary(new))

    lacking = missing.join(after.filter("ok"), on=PAGE_KEY, how="left_anti").groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"))
    lacking.write.mode("overwrite").parquet(f"{ws}/incomplete")
    completed = materialize(missing.select("run_id").distinct().join(lacking, on="run_id", how="left_anti"))

    # A page answered well before was not requested again, so each good page is in one capture.
    cuts = run_cuts(before.unionByName(after).join(completed, on="run_id", how="left_semi"), runs)
    records = trimmed_records(pages, before, cuts).unionByName(trimmed_records(new, after, cuts))
    write_landing(records, f"{ws}/landing", others="dynamic")
    landed = read_landing(spark, f"{ws}/landing").join(completed, on="run_id", how="left_semi")

    loaded = materialize(anonymize_records(landed, as_of), "persons")
    stored, ids = stored_persons(spark, folder), loaded.select(F.col("id").alias("_id"))
    others = stored.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti")
    replace_table(others.unionByName(loaded).select(*PERSON_COLUMNS), f"{ws}/persons")
    return read_stored(spark, f"{ws}/persons")


# ---------------------------------------------------------------------------
# SQL cross-check.

_BOTH_CAPTURES = """FROM (
  SELECT page_id, run_id, batch_id, attempt, http_status, body, error FROM person_pages
  UNION ALL
  SELECT page_id, run_id, batch_id, attempt + 1000, http_status, body, error FROM refetched_pages
)"""
_COMPLETED_CTE = f"""
, planned AS ({PLAN_BATCHES_SQL})
, good AS (
  SELECT run_id, batch_id, min(attempt) AS attempt FROM a
  WHERE outcome = 'ok' AND attempt % 1000 BETWEEN 1 AND 3 GROUP BY run_id, batch_id
), completed AS (
  SELECT run_id FROM planned LEFT JOIN good USING (run_id, batch_id) GROUP BY run_id
  HAVING count(*) = count(attempt) AND max(attempt) > 1000
), landing AS (
  SELECT u.* FROM unpacked u JOIN fetch_runs f USING (run_id) WHERE run_id IN (FROM completed)
  QUALIFY row_number() OVER (PARTITION BY u.run_id ORDER BY u.batch_id, u.pos) <= f.total
)
"""
_MERGE_CTE, _MERGE_SELECT = anonymize_ctes("landing")
REFETCH_AND_MERGE_SQL = (
    ATTEMPT_OUTCOMES_CTE.replace("FROM person_pages", _BOTH_CAPTURES)
    + UNPACKED_RECORDS_CTE.replace("attempt BETWEEN", "attempt % 1000 BETWEEN")
    + _COMPLETED_CTE
    + f", {_MERGE_CTE}, loaded AS ({_MERGE_SELECT})"
    + f"""
SELECT * FROM loaded
UNION ALL
SELECT {", ".join(PERSON_COLUMNS)} FROM persons_loaded p
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.id IS NOT DISTINCT FROM p.id)
"""
)
