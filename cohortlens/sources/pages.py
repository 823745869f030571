"""From captured HTTP attempts to page outcomes and typed person records.

Each body is parsed into VARIANT in the projection over the scan. Page-level steps group
small rows by ``(run_id, batch_id)``. Bodies stay where they were read: the few good attempts
that do not count are taken out by their ids, and the rest is exploded into records in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import pages as G
from cohortlens.schemas import PERSON_FIELDS
from cohortlens.sources.tables import materialize

PAGE_KEY = ["run_id", "batch_id"]


def classify_attempts(pages: DataFrame) -> DataFrame:
    """Per attempt: its keys, the parsed ``data`` array, and how it fared.

    ``outcome`` is 'ok', 'no_response' (client error or no status), 'http_error'
    (status outside 2xx) or 'bad_body' (2xx but unusable); ``bad_reason`` is
    'not_json' or 'no_data' for bad bodies.
    """
    G.allow_repeated_members(pages.sparkSession)
    parsed = G.parse_body("body")
    data = G.data_array(parsed)
    no_response = F.col("error").isNotNull() | F.col("http_status").isNull()
    http_error = ~no_response & ~F.col("http_status").between(G.OK_STATUS_MIN, G.OK_STATUS_MAX)
    with_data = pages.select(
        "page_id", "run_id", "batch_id", "attempt", "http_status", "error", "requested_at", "received_at",
        parsed.alias("_parsed"), data.alias("data"),
    )
    outcome = (
        F.when(no_response, F.lit("no_response"))
        .when(http_error, F.lit("http_error"))
        .when(F.col("data").isNull(), F.lit("bad_body"))
        .otherwise(F.lit("ok"))
    )
    bad_reason = F.when(outcome == "bad_body", F.when(F.col("_parsed").isNull(), F.lit("not_json")).otherwise(F.lit("no_data")))
    return with_data.withColumn("outcome", outcome).withColumn("bad_reason", bad_reason).drop("_parsed")


def _counts_toward_outcome() -> Column:
    return (F.col("outcome") == "ok") & F.col("attempt").between(1, G.MAX_ATTEMPTS)


def page_summary(pages: DataFrame) -> DataFrame:
    """One small row per page, from one parse of its bodies: attempts made, the
    smallest good attempt (its number, ``page_id`` and record count), the ``page_id``s of
    other good attempts and the last attempt's status and error. Everything page-level
    derives from this table.
    """
    attempts = classify_attempts(pages)
    good = F.when(
        _counts_toward_outcome(),
        F.struct(F.col("attempt"), F.col("page_id"), F.size("data").alias("records")),
    )
    last_error = F.coalesce(
        F.col("error"),
        F.when(F.col("outcome") == "http_error", F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))),
        F.when(F.col("outcome") == "bad_body", F.concat(F.lit("unusable body: "), F.col("bad_reason"))),
        F.when(F.col("outcome") == "no_response", F.lit("no response")),
    )
    last = F.struct(F.col("attempt"), F.col("http_status"), last_error.alias("last_error"))
    return attempts.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.min(good).alias("_good"),
        F.collect_set(good["page_id"]).alias("_good_ids"),
        F.max(last).alias("_last"),
    ).select(
        *PAGE_KEY,
        F.col("_good").isNotNull().alias("ok"),
        F.col("_good.attempt").cast("int").alias("good_attempt"),
        F.col("_good.page_id").alias("good_page_id"),
        F.array_remove("_good_ids", F.col("_good.page_id")).alias("superseded"),
        "attempts",
        F.col("_good.records").cast("int").alias("records"),
        F.col("_last.attempt").alias("last_attempt"),
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.last_error").alias("last_error"),
    )


def page_outcomes_of(pages: DataFrame) -> DataFrame:
    """One row per page: ok, the smallest good attempt, attempts made and records.

    Only small per-attempt facts are aggregated; bodies do not move.
    """
    return page_summary(pages).select(*PAGE_KEY, "ok", "good_attempt", "attempts", "records")


def failed_pages_of(pages: DataFrame) -> DataFrame:
    """Pages with no good attempt, with their last attempt's status and error."""
    return failed_from_summary(page_summary(pages))


def failed_from_summary(summary: DataFrame) -> DataFrame:
    """Pages of a page summary that never succeeded, with their last attempt and error."""
    return summary.filter(~F.col("ok")).select(*PAGE_KEY, "attempts", "last_attempt", "last_status", "last_error")


def superseded_attempts(summary: DataFrame) -> DataFrame:
    """``page_id`` of good attempts that an earlier good attempt for the same page makes
    void. There are few, since requests for a page stop at the first good answer.

    Written once, so that Spark knows the size and sends it to the bodies while it is small.
    """
    return materialize(summary.select(F.explode("superseded").alias("page_id")), "superseded")


def good_data(pages: DataFrame, superseded: DataFrame) -> DataFrame:
    """Per attempt that may count for its page: its number and its ``data`` array, which is
    NULL where the body is unusable."""
    G.allow_repeated_members(pages.sparkSession)
    answered = pages.filter(_answered()).join(superseded, on="page_id", how="left_anti")
    return answered.select(*PAGE_KEY, "attempt", G.data_array(G.parse_body("body")).alias("data"))


def _answered() -> Column:
    """Attempts that a server answered with success; only their bodies can be good."""
    status = F.col("http_status").between(G.OK_STATUS_MIN, G.OK_STATUS_MAX)
    return F.col("error").isNull() & status & F.col("attempt").between(1, G.MAX_ATTEMPTS)


def good_pages_of(pages: DataFrame) -> DataFrame:
    """As ``good_data``, from the captured attempts alone.

    Only pages answered with success more than once need a look at their bodies to tell
    which attempt counts; that takes the small columns to find out.
    """
    answers = pages.filter(_answered())
    several = materialize(answers.groupBy(*PAGE_KEY).count().filter("count > 1").select(*PAGE_KEY), "answered-again")
    return good_data(pages, superseded_attempts(page_summary(answers.join(several, on=PAGE_KEY, how="left_semi"))))


def explode_records(good_pages: DataFrame) -> DataFrame:
    """One row per ``data`` element with its 0-based position, members typed strictly."""
    # Spark would test the array of a plain explode in a filter of its own, parsing each body twice.
    elems = good_pages.select(*PAGE_KEY, F.posexplode_outer("data").alias("pos", "_el")).filter(F.col("pos").isNotNull())
    return elems.select(
        F.col("run_id").cast("long").alias("run_id"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("pos").cast("int").alias("pos"),
        *G.person_columns(F.col("_el"), PERSON_FIELDS),
    )


def unpack(pages: DataFrame) -> DataFrame:
    """Typed, nested person records of every page's good attempt."""
    return explode_records(good_pages_of(pages))


def bad_bodies_of(pages: DataFrame) -> DataFrame:
    """2xx responses without a client error whose body is unusable, with the reason."""
    return (
        classify_attempts(pages)
        .filter(F.col("outcome") == "bad_body")
        .select("page_id", "run_id", "batch_id", "attempt", F.col("bad_reason").alias("reason"))
    )


# ---------------------------------------------------------------------------
# The schema actually delivered.


def _expand_objects(rows: DataFrame) -> DataFrame:
    """One step: every not yet expanded object member is kept and followed by its members."""
    is_obj = (F.col("kind") == "object") & ~F.col("expanded")
    children = F.transform(
        F.map_entries(F.try_variant_get("value", "$", "map<string,variant>")),
        lambda e: F.struct(
            F.concat(F.col("path"), F.lit("."), e["key"]).alias("path"),
            e["value"].alias("value"),
            F.lit(False).alias("expanded"),
        ),
    )
    me = F.struct(F.col("path"), F.col("value"), F.col("expanded"))
    out = F.when(is_obj, F.concat(F.array(F.struct(F.col("path"), F.col("value"), F.lit(True).alias("expanded"))), children)).otherwise(
        F.array(me)
    )
    return rows.select(F.inline(out)).withColumn("kind", G.json_kind("value"))


def object_depth_bound(elements: DataFrame) -> int:
    """An upper bound of object nesting over all elements: the most ``OBJECT<`` in any
    one element's schema. A tiny aggregate; only one number reaches the driver."""
    n = F.size(F.split(F.schema_of_variant("_el"), "OBJECT<", -1)) - 1
    row = elements.agg(F.max(n).alias("d")).first()
    return int(row["d"] or 0)


def record_schema_of(pages: DataFrame) -> DataFrame:
    """Member paths of the delivered records: presence, JSON nulls and value types.

    Nested objects are expanded level by level (dot-joined paths) in one pipeline;
    arrays are not descended. Counting per path happens after a map-side combine.
    """
    elements = good_pages_of(pages).select(F.explode("data").alias("_el"))
    depth = object_depth_bound(elements)
    members = F.try_variant_get("_el", "$", "map<string,variant>")
    rows = elements.select(F.explode(members).alias("path", "value")).withColumn("expanded", F.lit(False))
    rows = rows.withColumn("kind", G.json_kind("value"))
    for _ in range(max(depth - 1, 0)):
        rows = _expand_objects(rows)
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("kind") == "null").cast("long").alias("nulls"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"),
    )
