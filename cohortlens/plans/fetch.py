"""Jobs over run requests and captured page attempts: planning, outcomes, records,
and the fetch reports used to tune retries and to resume interrupted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources import batches as B
from cohortlens.sources import http as H
from cohortlens.sources import pages as S
from cohortlens.sources.tables import materialize, new_location, read_table


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_pages")


def plan_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One request per page of every valid run (``invalid_run_requests`` lists the rest)."""
    return B.plan_pages(_runs(spark, folder))


def invalid_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run requests that are rejected before any fetch, with their reasons."""
    return B.invalid_runs(_runs(spark, folder))


def page_outcomes(spark: SparkSession, folder: str, failed_out: str | None = None) -> DataFrame:
    """Per page: ok, good attempt, attempts and records. Pages that never succeeded are
    kept, with their last error, as a side output under ``failed_out``.

    Both come from one page summary (one parse of the bodies), written once to the work folder.
    """
    summary = materialize(S.page_summary(_pages(spark, folder)))
    S.failed_from_summary(summary).write.mode("overwrite").parquet(failed_out or new_location(spark, "failed-pages"))
    return summary.select("run_id", "batch_id", "ok", "good_attempt", "attempts", "records")


def failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of ``page_outcomes``: lost pages with their last error."""
    return S.failed_pages_of(_pages(spark, folder))


def unpack_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person records of each page's smallest good attempt, with their positions."""
    return S.unpack(_pages(spark, folder))


def bad_page_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """2xx responses whose body is not JSON ('not_json') or lacks a data array ('no_data')."""
    return S.bad_bodies_of(_pages(spark, folder))


def profile_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Member paths of the delivered records with presence, JSON nulls and value types."""
    return S.record_schema_of(_pages(spark, folder))


def fetch_report_of(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run request: validity, pages planned, attempted, ok and failed, attempts
    made, records fetched and records kept (capped at the run's total)."""
    outcomes = S.page_outcomes_of(pages)
    per_run = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempted"),
        F.count_if("ok").cast("long").alias("ok_pages"),
        F.count_if(~F.col("ok")).cast("long").alias("failed_pages"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum(F.when(F.col("ok"), F.col("records"))).cast("long").alias("records"),
    )
    valid = B.run_is_valid()
    zero = F.lit(0).cast("long")
    report = runs.withColumn("valid", valid).join(per_run, on="run_id", how="left")
    records = F.coalesce(F.col("records"), zero)
    return report.select(
        "run_id",
        "valid",
        F.when(F.col("valid"), B.pages_planned()).otherwise(zero).cast("long").alias("planned"),
        F.coalesce(F.col("attempted"), zero).alias("attempted"),
        F.coalesce(F.col("ok_pages"), zero).alias("ok_pages"),
        F.coalesce(F.col("failed_pages"), zero).alias("failed_pages"),
        F.coalesce(F.col("attempts"), zero).alias("attempts"),
        records.alias("records"),
        F.when(F.col("valid"), F.least(records, F.col("total").cast("long"))).otherwise(zero).alias("kept"),
    )


def run_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run request: validity, pages planned, attempted, ok and failed, attempts, records and kept."""
    return fetch_report_of(_runs(spark, folder), _pages(spark, folder))


def retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt number: attempts, successes and each kind of failure."""
    a = S.classify_attempts(_pages(spark, folder))
    return a.groupBy("attempt").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        *[F.count_if(F.col("outcome") == k).cast("long").alias(k) for k in ("ok", "no_response", "http_error", "bad_body")],
    )


def response_latency(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per attempt number: attempts, responses, and seconds from request to response
    (mean, largest, and an estimated 95th percentile), to set timeouts.

    The percentile comes from a mergeable quantile sketch (relative rank error about
    1/accuracy), so no group is held in memory.
    """
    pages = _pages(spark, folder).select(
        "attempt", (F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("received_at")) / 1e6).alias("_s")
    )
    return pages.groupBy("attempt").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count("_s").cast("long").alias("responses"),
        F.avg("_s").alias("mean_s"),
        F.max("_s").alias("max_s"),
        F.percentile_approx("_s", 0.95, accuracy).alias("p95_s"),
    )


def refetch_plan(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned pages of valid runs without a good attempt, with the request to repeat."""
    planned = B.plan_pages(runs)
    outcomes = S.page_outcomes_of(pages).select("run_id", "batch_id", "ok", "attempts")
    joined = planned.join(outcomes, on=["run_id", "batch_id"], how="left")
    return joined.filter(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "run_id", "batch_id", "gender", "quantity", "seed", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")
    )


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Planned pages of valid runs that still lack a good response, with the request to repeat."""
    return refetch_plan(_runs(spark, folder), _pages(spark, folder))


def fetch_pages_http(spark: SparkSession, folder: str, out: str | None = None, **kwargs) -> DataFrame:
    """Fetch every planned page of the valid runs from the person service, once, and
    return the captured attempts (written under ``out``)."""
    out = out or new_location(spark, "captured-pages")
    return H.fetch_to(spark, B.plan_pages(_runs(spark, folder)), out, **kwargs)


# ---------------------------------------------------------------------------
# SQL cross-checks.

PLAN_BATCHES_SQL = """
SELECT run_id, CAST(b AS INTEGER) AS batch_id, gender, batch_size AS quantity, CAST(b AS INTEGER) AS seed
FROM fetch_runs, range(0, CAST(ceil(CAST(total AS DOUBLE) / batch_size) AS BIGINT)) AS t(b)
WHERE total > 0 AND batch_size > 0 AND gender IN ('male', 'female')
"""

ATTEMPT_OUTCOMES_CTE = """
WITH a AS (
  SELECT *,
    CASE WHEN error IS NOT NULL OR http_status IS NULL THEN 'no_response'
         WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.data') = 'ARRAY' THEN 'ok'
         ELSE 'bad_body' END AS outcome
  FROM person_pages
)
"""

PAGE_OUTCOMES_SQL = (
    ATTEMPT_OUTCOMES_CTE
    + """
SELECT run_id, batch_id, min(attempt) FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) IS NOT NULL AS ok,
       min(attempt) FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS good_attempt,
       count(*) AS attempts,
       CAST(arg_min(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.data') END, attempt)
            FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS INTEGER) AS records
FROM a GROUP BY run_id, batch_id
"""
)

BAD_PAGE_BODIES_SQL = (
    ATTEMPT_OUTCOMES_CTE
    + """
SELECT page_id, run_id, batch_id, attempt,
       CASE WHEN NOT coalesce(json_valid(body), false) THEN 'not_json' ELSE 'no_data' END AS reason
FROM a WHERE outcome = 'bad_body'
"""
)

RETRY_STATS_SQL = (
    ATTEMPT_OUTCOMES_CTE
    + """
SELECT attempt, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'no_response') AS no_response,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE outcome = 'bad_body') AS bad_body
FROM a GROUP BY attempt
"""
)

_OUTCOMES = (
    ATTEMPT_OUTCOMES_CTE
    + """
, o AS (
  SELECT run_id, batch_id, count(*) AS attempts,
         min(attempt) FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) IS NOT NULL AS ok,
         arg_min(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.data') END, attempt)
           FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS records
  FROM a GROUP BY run_id, batch_id
)
"""
)

RUN_FETCH_REPORT_SQL = (
    _OUTCOMES
    + """
, r AS (
  SELECT run_id, count(*) AS attempted, count(*) FILTER (WHERE ok) AS ok_pages,
         count(*) FILTER (WHERE NOT ok) AS failed_pages, sum(attempts) AS attempts,
         coalesce(sum(records) FILTER (WHERE ok), 0) AS records
  FROM o GROUP BY run_id
), f AS (
  SELECT *, coalesce(total > 0 AND batch_size > 0 AND gender IN ('male', 'female'), false) AS valid FROM fetch_runs
)
SELECT f.run_id, f.valid,
       CASE WHEN f.valid THEN CAST(ceil(CAST(total AS DOUBLE) / batch_size) AS BIGINT) ELSE 0 END AS planned,
       coalesce(r.attempted, 0) AS attempted, coalesce(r.ok_pages, 0) AS ok_pages,
       coalesce(r.failed_pages, 0) AS failed_pages, coalesce(r.attempts, 0) AS attempts,
       coalesce(r.records, 0) AS records,
       CASE WHEN f.valid THEN least(coalesce(r.records, 0), total) ELSE 0 END AS kept
FROM f LEFT JOIN r USING (run_id)
"""
)

PAGES_TO_REFETCH_SQL = (
    _OUTCOMES
    + """
, p AS (
  SELECT run_id, CAST(b AS INTEGER) AS batch_id, gender, batch_size AS quantity, CAST(b AS INTEGER) AS seed
  FROM fetch_runs, range(0, CAST(ceil(CAST(total AS DOUBLE) / batch_size) AS BIGINT)) AS t(b)
  WHERE total > 0 AND batch_size > 0 AND gender IN ('male', 'female')
)
SELECT p.run_id, p.batch_id, p.gender, p.quantity, p.seed, coalesce(o.attempts, 0) AS attempts
FROM p LEFT JOIN o USING (run_id, batch_id) WHERE NOT coalesce(o.ok, false)
"""
)

UNPACKED_RECORDS_CTE = """
, g AS (
  SELECT run_id, batch_id, arg_min(body, attempt) AS body
  FROM a WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3 GROUP BY run_id, batch_id
), e AS (
  SELECT run_id, batch_id, CAST(p AS INTEGER) AS pos, json_extract(body, '$.data[' || p || ']') AS el
  FROM g, range(0, CAST(json_array_length(body, '$.data') AS BIGINT)) AS t(p)
), unpacked AS (
SELECT run_id, batch_id, pos,
  CASE WHEN json_type(el, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(el, '$.firstname') = 'VARCHAR' THEN json_extract_string(el, '$.firstname') END AS firstname,
  CASE WHEN json_type(el, '$.lastname') = 'VARCHAR' THEN json_extract_string(el, '$.lastname') END AS lastname,
  CASE WHEN json_type(el, '$.email') = 'VARCHAR' THEN json_extract_string(el, '$.email') END AS email,
  CASE WHEN json_type(el, '$.phone') = 'VARCHAR' THEN json_extract_string(el, '$.phone') END AS phone,
  CASE WHEN json_type(el, '$.birthday') = 'VARCHAR' THEN json_extract_string(el, '$.birthday') END AS birthday,
  CASE WHEN json_type(el, '$.gender') = 'VARCHAR' THEN json_extract_string(el, '$.gender') END AS gender,
  CASE WHEN json_type(el, '$.address') = 'OBJECT' THEN struct_pack(
    street := CASE WHEN json_type(el, '$.address.street') = 'VARCHAR' THEN json_extract_string(el, '$.address.street') END,
    city := CASE WHEN json_type(el, '$.address.city') = 'VARCHAR' THEN json_extract_string(el, '$.address.city') END,
    zipcode := CASE WHEN json_type(el, '$.address.zipcode') = 'VARCHAR' THEN json_extract_string(el, '$.address.zipcode') END,
    country := CASE WHEN json_type(el, '$.address.country') = 'VARCHAR' THEN json_extract_string(el, '$.address.country') END,
    country_code := CASE WHEN json_type(el, '$.address.country_code') = 'VARCHAR'
                         THEN json_extract_string(el, '$.address.country_code') END,
    latitude := CASE WHEN json_type(el, '$.address.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     THEN CAST(json_extract(el, '$.address.latitude') AS DOUBLE) END,
    longitude := CASE WHEN json_type(el, '$.address.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                      THEN CAST(json_extract(el, '$.address.longitude') AS DOUBLE) END) END AS address,
  CASE WHEN json_type(el, '$.website') = 'VARCHAR' THEN json_extract_string(el, '$.website') END AS website
FROM e
)
"""

UNPACK_PAGES_SQL = ATTEMPT_OUTCOMES_CTE + UNPACKED_RECORDS_CTE + "SELECT * FROM unpacked"

INVALID_RUN_REQUESTS_SQL = """
SELECT run_id, gender, batch_size, total, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN batch_size IS NULL THEN 'batch_size_missing' END,
    CASE WHEN batch_size <= 0 THEN 'batch_size_not_positive' END,
    CASE WHEN gender IS NULL THEN 'gender_missing' END,
    CASE WHEN gender NOT IN ('male', 'female') THEN 'gender_not_allowed' END,
    CASE WHEN total IS NULL THEN 'total_missing' END,
    CASE WHEN total <= 0 THEN 'total_not_positive' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM fetch_runs
) WHERE len(reasons) > 0
"""

FAILED_PAGES_SQL = (
    ATTEMPT_OUTCOMES_CTE
    + """
, l AS (
  SELECT *, coalesce(error,
    CASE WHEN outcome = 'http_error' THEN 'HTTP ' || CAST(http_status AS VARCHAR) END,
    CASE WHEN outcome = 'bad_body' THEN 'unusable body: '
         || CASE WHEN NOT coalesce(json_valid(body), false) THEN 'not_json' ELSE 'no_data' END END,
    CASE WHEN outcome = 'no_response' THEN 'no response' END) AS last_error
  FROM a
)
SELECT run_id, batch_id, count(*) AS attempts, max(attempt) AS last_attempt,
       arg_max({'s': http_status, 'e': last_error}, attempt).s AS last_status,
       arg_max({'s': http_status, 'e': last_error}, attempt).e AS last_error
FROM l GROUP BY run_id, batch_id
HAVING count(*) FILTER (WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3) = 0
"""
)

PROFILE_RECORD_SCHEMA_SQL = (
    ATTEMPT_OUTCOMES_CTE.replace("WITH a AS", "WITH RECURSIVE a AS", 1)
    + """
, g AS (
  SELECT arg_min(body, attempt) AS body
  FROM a WHERE outcome = 'ok' AND attempt BETWEEN 1 AND 3 GROUP BY run_id, batch_id
), e AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS el FROM g
), m(path, v) AS (
  SELECT k, json_extract(el, '$."' || k || '"') FROM e, unnest(json_keys(el)) AS t(k) WHERE json_type(el) = 'OBJECT'
  UNION ALL
  SELECT m.path || '.' || k, json_extract(m.v, '$."' || k || '"')
  FROM m, unnest(json_keys(m.v)) AS t(k) WHERE json_type(m.v) = 'OBJECT'
)
SELECT path, count(*) AS records, count(*) FILTER (WHERE json_type(v) = 'NULL') AS nulls,
       coalesce(list_sort(list(DISTINCT CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END)
                          FILTER (WHERE json_type(v) <> 'NULL')), []) AS types
FROM m GROUP BY path
"""
)
