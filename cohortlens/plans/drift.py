"""What a run brings that is new or different: drift against the stored persons, and field
profiles that are kept per run and merged for any set of runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.operators.dedupe import first_per_key
from cohortlens.plans.persons import MASKED_VALUES, RECORD_ORDER, masked_values, stored_persons
from cohortlens.plans.quality import RAW_FIELDS
from cohortlens.sources.tables import materialize, new_location, path_exists, read_table

DRIFT_FIELDS = ["email_provider", "country", "age_group"]
# Distance beyond noise from which a run counts as drifted.
THRESHOLD = 0.1
# Sketches of 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def value_counts(persons: DataFrame, by: list[str]) -> DataFrame:
    """Persons per group of ``by``, ``field`` and ``value``."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in DRIFT_FIELDS])
    counted = persons.groupBy(*by, *DRIFT_FIELDS).count().select(*by, "count", F.inline(fields))
    return counted.groupBy(*by, "field", "value").agg(F.sum("count").alias("n"))


def drift(runs: DataFrame, stored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """How far each run's values are from the stored ones, and how far chance alone takes them.

    Both tables have the columns ``DRIFT_FIELDS``, runs also ``run_id``. ``distance`` is half
    the summed difference of the values' shares, ``noise`` what sampling explains of it.

    Values that a run lacks count too. Instead of pairing each run with every stored value,
    stored values are grouped by their number of persons: with m persons there are fewer
    than sqrt(2 m) different numbers, so these groups fit in one row per field.
    """
    new = value_counts(runs, ["run_id"])
    old = materialize(value_counts(stored, []).withColumnRenamed("n", "m"), "stored-values")
    sizes = old.groupBy("field", "m").agg(F.count(F.lit(1)).alias("values"))
    sizes = sizes.groupBy("field").agg(F.sum(F.col("m") * F.col("values")).alias("all_m"), F.collect_list(F.struct("m", "values")).alias("sizes"))
    totals = new.groupBy("run_id", "field").agg(F.sum("n").alias("all_n")).join(sizes, "field", "left")

    def spread(count, n, m):
        """Standard deviation of a value's share that ``count`` of all n + m persons have."""
        share = count / (n + m)
        return F.sqrt(share * (1 - share) * (1 / n + 1 / m))

    n, m = F.col("all_n"), F.col("all_m")
    whole = "decimal(19,0)"  # products of two counts may exceed a bigint
    met = new.join(old, (new.field == old.field) & new.value.eqNullSafe(old.value), "left").select(new.run_id, new.field, "n", F.coalesce("m", F.lit(0)).alias("m"))
    apart = F.abs(F.col("n").cast(whole) * m.cast(whole) - F.col("m").cast(whole) * n.cast(whole))
    known = met.join(totals.drop("sizes"), ["run_id", "field"]).groupBy("run_id", "field").agg(
        F.sum(apart).alias("apart"),
        F.sum("m").alias("met"),
        F.sum(spread(F.col("n") + F.col("m"), n, m) - spread(F.col("m"), n, m)).alias("more_noise"),
    )
    both = totals.join(known, ["run_id", "field"])
    missing = n.cast(whole) * (m - F.col("met")).cast(whole)
    distance = (F.col("apart") + missing).cast("double") / (2.0 * n.cast("double") * m.cast("double"))
    noise = (F.aggregate("sizes", F.lit(0.0), lambda sum_, s: sum_ + s["values"] * spread(s["m"], n, m)) + F.col("more_noise")) / 2
    measured = both.select("run_id", "field", n.alias("persons"), distance.alias("distance"), noise.alias("noise"))
    return measured.withColumn("drifted", F.col("distance") > F.col("noise") + threshold)


def profile_runs(raw: DataFrame) -> DataFrame:
    """One mergeable profile per run and raw field: counts and a sketch of the distinct values."""
    parts = [F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("started")]
    rows = []
    for i, f in enumerate(RAW_FIELDS):
        value = F.when(F.col(f).isNotNull(), F.xxhash64(f))
        parts += [F.count(f).alias(f"filled{i}"), F.hll_sketch_agg(value, SKETCH_LOG_SIZE).alias(f"sketch{i}")]
        rows.append(F.struct(F.lit(f).alias("field"), F.col(f"filled{i}").alias("filled"), F.col(f"sketch{i}").alias("sketch")))
    return raw.groupBy("run_id").agg(*parts).select("run_id", "started", "records", F.inline(F.array(*rows)))


def merged_profiles(profiles: DataFrame, by: list[str]) -> DataFrame:
    """One profile per ``by`` from any selection of runs' profiles, without their records."""
    merged = profiles.groupBy(*by).agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"), F.hll_union_agg("sketch").alias("sketch"))
    return _measured(merged, by)


def _measured(merged: DataFrame, by: list[str]) -> DataFrame:
    distinct = F.hll_sketch_estimate("sketch").cast("double")
    return merged.select(*by, "records", (F.col("filled") / F.col("records")).alias("completeness"), distinct.alias("distinct_values"))


def run_drift(spark: SparkSession, folder: str, threshold: float = THRESHOLD, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """Drift of every landed run against ``persons_loaded``."""
    records = masked_values(read_table(spark, folder, "raw_persons"), as_of).withColumn("_run", F.col("run_id"))
    persons = first_per_key(records, ["_run", "id"], RECORD_ORDER, MASKED_VALUES)
    band = P.decade_band("age")
    runs = persons.withColumn("age", P.fail_on_bad_birthday("age", "_bad_birthday")).select("run_id", "email_provider", "country", band.alias("age_group"))
    return drift(runs, stored_persons(spark, folder).withColumn("age_group", band), threshold)


def profile_across_runs(spark: SparkSession, folder: str, profiles: str | None = None) -> DataFrame:
    """Profile of all records landed up to each run, in the order in which the runs began.

    The runs' profiles are kept at ``profiles``. Runs profiled there before are not read
    again, so a run should be profiled once it has landed whole.
    """
    kept = profiles or new_location(spark, "run-profiles")
    raw = read_table(spark, folder, "raw_persons")
    if path_exists(spark, f"{kept}/_SUCCESS"):
        raw = raw.join(spark.read.parquet(kept).select("run_id").distinct(), "run_id", "left_anti")
    profile_runs(raw).write.mode("append").parquet(kept)
    so_far = Window.partitionBy("field").orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum("records").over(so_far).alias("records"), F.sum("filled").over(so_far).alias("filled"), F.hll_union_agg("sketch").over(so_far).alias("sketch")]
    return _measured(spark.read.parquet(kept).select("run_id", "field", *totals), ["run_id", "field"])


# ---------------------------------------------------------------------------
# SQL cross-check.

_LABEL = "CASE WHEN age IS NULL THEN NULL WHEN age >= 60 THEN '[60+]' ELSE '[' || (age - ((age % 10) + 10) % 10) || '-' || (age - ((age % 10) + 10) % 10 + 9) || ']' END"
_VALUES = " UNION ALL ".join(f"SELECT run_id, '{f}' AS field, {f} AS value FROM {{0}}" for f in DRIFT_FIELDS)
RUN_DRIFT_SQL = f"""
WITH firsts AS (
  SELECT run_id, split_part(email, '@', 2) AS email_provider, address.country AS country, 2027 - year(strptime(birthday, '%Y-%m-%d')) AS age
  FROM raw_persons QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY batch_id, pos) = 1
), new AS (SELECT run_id, email_provider, country, {_LABEL} AS age_group FROM firsts),
old AS (SELECT 0 AS run_id, email_provider, country, {_LABEL} AS age_group FROM persons_loaded),
n AS (SELECT run_id, field, value, count(*) AS n FROM ({_VALUES.format("new")}) GROUP BY ALL),
m AS (SELECT field, value, count(*) AS m FROM ({_VALUES.format("old")}) GROUP BY ALL),
totals AS (SELECT run_id, field, sum(n) AS all_n, (SELECT count(*) FROM old) AS all_m FROM n GROUP BY ALL),
pairs AS (
  SELECT run_id, field, value FROM n UNION SELECT run_id, field, value FROM totals JOIN m USING (field)
), counts AS (
  SELECT p.run_id, p.field, all_n, all_m, coalesce(n.n, 0) AS n, coalesce(m.m, 0) AS m
  FROM pairs p JOIN totals t ON t.run_id = p.run_id AND t.field = p.field
  LEFT JOIN n ON n.run_id = p.run_id AND n.field = p.field AND n.value IS NOT DISTINCT FROM p.value
  LEFT JOIN m ON m.field = p.field AND m.value IS NOT DISTINCT FROM p.value
), measured AS (
  SELECT run_id, field, any_value(all_n) AS persons, sum(abs(n / all_n - m / all_m)) / 2 AS distance,
         sum(sqrt((n + m) / (all_n + all_m) * (1 - (n + m) / (all_n + all_m)) * (1 / all_n + 1 / all_m))) / 2 AS noise
  FROM counts GROUP BY run_id, field
)
SELECT *, distance > noise + {THRESHOLD} AS drifted FROM measured
"""
