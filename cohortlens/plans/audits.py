"""Audits of the raw landing and the stored table: repeated ids, changed payloads,
validation failures, masking leaks, label drift and simple distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.functions.rules import country_is_valid, masking_failures, provider_is_valid
from cohortlens.plans.persons import ANONYMIZE_PERSONS_SQL, RECORD_ORDER, stored_persons
from cohortlens.schemas import PERSON_COLUMNS
from cohortlens.operators.dedupe import first_per_key
from cohortlens.sources.tables import new_location, read_table

# Columns that describe where and when a record was delivered, not the person.
DELIVERY_COLUMNS = ["run_id", "batch_id", "pos", "fetched_at"]
# Base-2 logarithm of how many ids a distinct-count sketch keeps.
SKETCH_LOG_SIZE = 16


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_persons")


def _sorted_names(flags: dict[str, Column]) -> Column:
    """Sorted array of the names whose flag is true."""
    return F.array_sort(F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])))


# ---------------------------------------------------------------------------
# Raw landing.


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once: records, distinct payloads and distinct runs.

    The distinct counts are planned as a two-phase aggregation whose partial step
    runs before the shuffle on id, so a hot id does not land whole in one task.
    """
    raw = _raw(spark, folder)
    payload = F.struct(*[c for c in raw.columns if c not in DELIVERY_COLUMNS])
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count_distinct(payload).cast("long").alias("versions"),
            F.count_distinct("run_id").cast("long").alias("runs"),
        )
        .filter(F.col("records") > 1)
    )


def changed_payloads(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF
) -> DataFrame:
    """Ids whose records disagree on the masked values kept (age, provider, country,
    postcode prefix), so the choice of survivor changes the stored row."""
    raw = _raw(spark, folder)
    kept = F.struct(
        P.age_in_years("birthday", as_of).alias("age"),
        P.email_domain("email").alias("email_provider"),
        P.address_field("address", "country").alias("country"),
        P.mask_prefix(P.address_field("address", "zipcode")).alias("masked_zipcode"),
    )
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count_distinct(kept).cast("long").alias("versions"),
        )
        .filter(F.col("versions") > 1)
    )


def record_failures(raw: DataFrame) -> Column:
    """Sorted names of the validation rules a raw record breaks (empty when clean)."""
    email = F.col("email")
    birthday = F.col("birthday")
    country = P.address_field("address", "country")
    return _sorted_names(
        {
            "email_missing": email.isNull(),
            "provider_format": email.isNotNull() & ~F.coalesce(provider_is_valid(P.email_domain(email)), F.lit(False)),
            "birthday_missing": birthday.isNull(),
            "birthday_invalid": P.bad_birthday(birthday),
            "country_missing": country.isNull(),
            "country_format": country.isNotNull() & ~country_is_valid(country),
        }
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean): distinct records by position, the first with their reasons."""
    checked = raw.dropDuplicates(RECORD_ORDER).withColumn("reasons", record_failures(raw))
    bad = checked.filter(F.size("reasons") > 0).select(*RECORD_ORDER, "id", "reasons")
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def quarantine_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write failing records (with reasons) and clean records apart, in one pass:
    ``<out>/quarantined=true`` and ``<out>/quarantined=false``. Returns the quarantine."""
    out = out or new_location(spark, "quarantine")
    raw = _raw(spark, folder)
    checked = raw.dropDuplicates(RECORD_ORDER).withColumn("reasons", record_failures(raw))
    marked = checked.withColumn("quarantined", F.size("reasons") > 0)
    marked.write.mode("overwrite").partitionBy("quarantined").parquet(out)
    # With the schema given, a folder without failing records, or with none at all, reads as empty.
    return spark.read.schema(marked.schema).parquet(out).filter("quarantined").select(*RECORD_ORDER, "id", "reasons")


def invalid_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country values that are missing, empty or all digits, with their frequency."""
    country = P.address_field("address", "country")
    return (
        _raw(spark, folder)
        .select(country.alias("country"))
        .filter(F.col("country").isNull() | ~country_is_valid(F.col("country")))
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )


def fetch_vs_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records landed, distinct ids, and records that survive de-duplication."""
    raw = _raw(spark, folder).select("id", *RECORD_ORDER)
    per_run = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("landed"),
        F.count_distinct("id").cast("long").alias("distinct_ids"),
    )
    kept = (
        first_per_key(raw, ["id"], RECORD_ORDER, [])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).cast("long").alias("kept"))
    )
    return per_run.join(kept, on="run_id", how="left").select(
        "run_id", "landed", "distinct_ids", F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept")
    )


def approx_distinct_ids_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows landed and an estimate of its distinct ids.

    One pass with a theta sketch per run, merged map-side. Up to tens of thousands of
    distinct ids the sketch holds them all, so small runs are exact.
    """
    ids = F.theta_sketch_estimate(F.theta_sketch_agg("id", SKETCH_LOG_SIZE))
    return _raw(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("landed"), ids.cast("double").alias("distinct_ids")
    )


def gender_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records whose gender is not exactly the gender their run requested."""
    raw = _raw(spark, folder).select(*RECORD_ORDER, "gender")
    runs = read_table(spark, folder, "fetch_runs").select("run_id", F.col("gender").alias("requested"))
    joined = raw.join(runs, on="run_id", how="left")
    same = F.coalesce(F.col("gender") == F.col("requested"), F.lit(False))
    return (
        joined.filter(~same)
        .dropDuplicates(RECORD_ORDER)
        .select("run_id", "batch_id", "pos", "gender", "requested")
    )


# Seconds after its page's first record from which a record counts as late.
LATE_AFTER_S = 3600


def late_arrivals(spark: SparkSession, folder: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per run: records landed, records that arrived more than ``late_after_s`` seconds
    after the first record of their page, and the largest such lag in hours.

    Each page's first arrival is a map-side combined aggregate joined back on the page
    key, so a page landed many times over is split by adaptive skew-join handling
    rather than held in one window.
    """
    raw = _raw(spark, folder).select("run_id", "batch_id", "fetched_at")
    first = raw.groupBy("run_id", "batch_id").agg(F.min("fetched_at").alias("_first"))
    lag = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("fetched_at")) / 1e6
    return (
        raw.join(first, on=["run_id", "batch_id"])
        .withColumn("_lag", lag)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count_if(F.col("_lag") > late_after_s).cast("long").alias("late_records"),
            (F.max("_lag") / 3600.0).alias("max_lag_hours"),
        )
    )


def country_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose address.country_code differs from the usual code of their country
    value (the most frequent one; ties to the smallest code), counted per pair.

    Only (country, code) pair counts are ranked, so the window holds the codes seen
    for one country, never its records.
    """
    from pyspark.sql import Window

    pairs = (
        _raw(spark, folder)
        .select(
            P.address_field("address", "country").alias("country"),
            P.address_field("address", "country_code").alias("country_code"),
        )
        .filter(F.col("country").isNotNull() & F.col("country_code").isNotNull())
        .groupBy("country", "country_code")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )
    order = Window.partitionBy("country").orderBy(F.col("records").desc(), F.col("country_code").asc())
    return (
        pairs.withColumn("usual_code", F.first("country_code").over(order))
        .filter(F.col("country_code") != F.col("usual_code"))
        .select("country", "country_code", "usual_code", "records")
    )


# ---------------------------------------------------------------------------
# Stored table.


def compare_persons(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Ids whose stored row differs from a rebuilt one: 'only_stored', 'only_rebuilt',
    or 'changed' with the sorted names of the columns that differ (NULL equals NULL).
    One shuffle join on the unique id."""
    value_cols = [c for c in PERSON_COLUMNS if c != "id"]
    s = stored.select("id", F.struct(*value_cols).alias("_s"))
    r = rebuilt.select("id", F.struct(*value_cols).alias("_r"))
    joined = s.join(r, on="id", how="full_outer")
    changed = _sorted_names({c: ~F.col(f"_s.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in value_cols})
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_rebuilt"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    return joined.select(
        "id", status.alias("status"), F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed")
    ).filter(F.col("status").isNotNull())


def stored_vs_rebuilt(spark: SparkSession, folder: str, as_of: dt.date | str | None = P.DEFAULT_AS_OF) -> DataFrame:
    """What rebuilding the stored table from the raw landing would change, per id."""
    from cohortlens.plans.persons import anonymize_records

    return compare_persons(stored_persons(spark, folder), anonymize_records(_raw(spark, folder), as_of))


def masking_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose masked columns do not have the masked shape, naming them."""
    failures = masking_failures()
    any_fail = None
    for f in failures.values():
        any_fail = f if any_fail is None else any_fail | f
    return stored_persons(spark, folder).filter(any_fail).select("id", _sorted_names(failures).alias("failed"))


def age_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose decade label disagrees with their age (NULL equals only NULL)."""
    expected = P.decade_band("age")
    return (
        stored_persons(spark, folder)
        .withColumn("expected", expected)
        .filter(~F.col("age_group").eqNullSafe(F.col("expected")))
        .select("id", "age", "age_group", "expected")
    )


def stored_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored persons per stored decade label (NULL a group of its own)."""
    return stored_persons(spark, folder).groupBy("age_group").agg(F.count(F.lit(1)).cast("long").alias("persons"))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stored persons per single year of age, negative and NULL ages included."""
    return stored_persons(spark, folder).groupBy("age").agg(F.count(F.lit(1)).cast("long").alias("persons"))


def zip_prefix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored persons per (country, masked postcode prefix): the finest location kept."""
    return (
        stored_persons(spark, folder)
        .groupBy("country", "masked_zipcode")
        .agg(F.count(F.lit(1)).cast("long").alias("persons"))
    )


def provider_misspellings(
    spark: SparkSession, folder: str, provider: str = "gmail.com", max_distance: int = 2
) -> DataFrame:
    """Stored providers that are probably misspellings of ``provider``: within
    ``max_distance`` edits of it after trimming and lower-casing, but not equal to it.
    These rows are missed by exact provider matching. Compared with one constant, so
    no join is needed; rows are counted per spelling first."""
    spellings = (
        stored_persons(spark, folder)
        .filter(F.col("email_provider").isNotNull())
        .groupBy("email_provider")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )
    distance = F.levenshtein(normalize_provider(F.col("email_provider")), F.lit(provider))
    return spellings.withColumn("distance", distance).filter(
        (F.col("distance") >= 1) & (F.col("distance") <= max_distance)
    ).select("email_provider", "distance", "records")


def normalize_provider(c: Column) -> Column:
    """Surrounding white space removed (Unicode), then lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def provider_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Providers stored under several spellings differing only in case or surrounding space.

    Rows are first counted per exact spelling, so the per-variant list holds distinct
    spellings, never rows.
    """
    spellings = (
        stored_persons(spark, folder)
        .filter(F.col("email_provider").isNotNull())
        .groupBy("email_provider")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        spellings.groupBy(normalize_provider(F.col("email_provider")).alias("normalized"))
        .agg(
            F.array_sort(F.collect_list("email_provider")).alias("spellings"),
            F.sum("_n").cast("long").alias("records"),
            F.count(F.lit(1)).alias("_k"),
        )
        .filter(F.col("_k") > 1)
        .select("normalized", "spellings", "records")
    )


# ---------------------------------------------------------------------------
# SQL cross-checks.

DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS records,
       count(DISTINCT (id, firstname, lastname, email, phone, birthday, gender, address, website)) AS versions,
       count(DISTINCT run_id) AS runs
FROM raw_persons GROUP BY id HAVING count(*) > 1
"""

CHANGED_PAYLOADS_SQL = """
SELECT id, count(*) AS records,
       count(DISTINCT (CAST(2027 - year(strptime(birthday, '%Y-%m-%d')) AS INTEGER), split_part(email, '@', 2),
                       address.country, concat(left(address.zipcode, 2), '***'))) AS versions
FROM raw_persons GROUP BY id
HAVING count(DISTINCT (CAST(2027 - year(strptime(birthday, '%Y-%m-%d')) AS INTEGER), split_part(email, '@', 2),
                       address.country, concat(left(address.zipcode, 2), '***'))) > 1
"""

QUARANTINE_RECORDS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (run_id, batch_id, pos) * FROM raw_persons),
r AS (
  SELECT run_id, batch_id, pos, id, list_sort(list_filter([
    CASE WHEN email IS NULL THEN 'email_missing' END,
    CASE WHEN email IS NOT NULL AND NOT coalesce(regexp_full_match(split_part(email, '@', 2),
         '[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) THEN 'provider_format' END,
    CASE WHEN birthday IS NULL THEN 'birthday_missing' END,
    CASE WHEN birthday IS NOT NULL AND try_strptime(birthday, '%Y-%m-%d') IS NULL THEN 'birthday_invalid' END,
    CASE WHEN address.country IS NULL THEN 'country_missing' END,
    CASE WHEN address.country IS NOT NULL AND (length(address.country) = 0
         OR regexp_full_match(address.country, '[0-9]+')) THEN 'country_format' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0
"""

INVALID_COUNTRIES_SQL = """
SELECT address.country AS country, count(*) AS records FROM raw_persons
WHERE address.country IS NULL OR length(address.country) = 0 OR regexp_full_match(address.country, '[0-9]+')
GROUP BY 1
"""

FETCH_VS_LOAD_COUNTS_SQL = """
WITH s AS (
  SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY run_id, batch_id, pos) AS rn FROM raw_persons
),
k AS (SELECT run_id, count(*) AS kept FROM s WHERE rn = 1 GROUP BY run_id)
SELECT r.run_id, count(*) AS landed, count(DISTINCT id) AS distinct_ids, coalesce(any_value(k.kept), 0) AS kept
FROM raw_persons r LEFT JOIN k USING (run_id) GROUP BY r.run_id
"""

GENDER_MISMATCHES_SQL = """
SELECT DISTINCT r.run_id, r.batch_id, r.pos, r.gender, f.gender AS requested
FROM raw_persons r LEFT JOIN fetch_runs f ON r.run_id = f.run_id
WHERE NOT coalesce(r.gender = f.gender, false)
"""

MASKING_AUDIT_SQL = r"""
SELECT id, failed FROM (
  SELECT id, list_sort(list_filter([
    CASE WHEN NOT coalesce(location_masked, false) THEN 'location_masked' END,
    CASE WHEN NOT coalesce(masked_address = '****', false) THEN 'masked_address' END,
    CASE WHEN NOT coalesce(masked_city = '****', false) THEN 'masked_city' END,
    CASE WHEN NOT coalesce(masked_contact = '****', false) THEN 'masked_contact' END,
    CASE WHEN NOT coalesce(masked_name = '****', false) THEN 'masked_name' END,
    CASE WHEN NOT coalesce(regexp_full_match(masked_zipcode, '(?s).{0,2}\*\*\*'), false) THEN 'masked_zipcode' END
  ], lambda x: x IS NOT NULL)) AS failed
  FROM persons_loaded
) WHERE len(failed) > 0
"""

AGE_LABEL_AUDIT_SQL = """
SELECT id, age, age_group, expected FROM (
  SELECT id, age, age_group,
         CASE WHEN age IS NULL THEN NULL WHEN age >= 60 THEN '[60+]'
              ELSE '[' || CAST(age - ((age % 10) + 10) % 10 AS VARCHAR) || '-'
                   || CAST(age - ((age % 10) + 10) % 10 + 9 AS VARCHAR) || ']' END AS expected
  FROM persons_loaded
) WHERE age_group IS DISTINCT FROM expected
"""

STORED_BAND_COUNTS_SQL = "SELECT age_group, count(*) AS persons FROM persons_loaded GROUP BY age_group"
AGE_HISTOGRAM_SQL = "SELECT age, count(*) AS persons FROM persons_loaded GROUP BY age"
ZIP_PREFIX_COUNTS_SQL = (
    "SELECT country, masked_zipcode, count(*) AS persons FROM persons_loaded GROUP BY country, masked_zipcode"
)

PROVIDER_MISSPELLINGS_SQL = r"""
SELECT email_provider, distance, records FROM (
  SELECT email_provider,
         levenshtein(lower(regexp_replace(email_provider, '^\s+|\s+$', '', 'g')), 'gmail.com') AS distance,
         count(*) AS records
  FROM persons_loaded WHERE email_provider IS NOT NULL GROUP BY email_provider
) WHERE distance BETWEEN 1 AND 2
"""

PROVIDER_VARIANTS_SQL = r"""
WITH p AS (
  SELECT email_provider, lower(regexp_replace(email_provider, '^\s+|\s+$', '', 'g')) AS normalized
  FROM persons_loaded WHERE email_provider IS NOT NULL
)
SELECT normalized, list_sort(list(DISTINCT email_provider)) AS spellings, count(*) AS records
FROM p GROUP BY normalized HAVING count(DISTINCT email_provider) > 1
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT run_id, (epoch_us(fetched_at) - epoch_us(min(fetched_at) OVER (PARTITION BY run_id, batch_id))) / 1e6 AS lag
  FROM raw_persons
)
SELECT run_id, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records,
       max(lag) / 3600.0 AS max_lag_hours
FROM r GROUP BY run_id
"""

COUNTRY_CODE_MISMATCHES_SQL = """
WITH p AS (
  SELECT address.country AS country, address.country_code AS country_code, count(*) AS records
  FROM raw_persons WHERE address.country IS NOT NULL AND address.country_code IS NOT NULL
  GROUP BY 1, 2
), u AS (
  SELECT country, country_code AS usual_code FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY records DESC, country_code) AS rn FROM p
  ) WHERE rn = 1
)
SELECT p.country, p.country_code, u.usual_code, p.records FROM p JOIN u USING (country)
WHERE p.country_code <> u.usual_code
"""

_VALUE_COLUMNS = [c for c in PERSON_COLUMNS if c != "id"]

STORED_VS_REBUILT_SQL = f"""
WITH s AS (SELECT * FROM persons_loaded), r AS ({ANONYMIZE_PERSONS_SQL}),
j AS (
  SELECT coalesce(s.id, r.id) AS id, s.id IS NULL AS no_s, r.id IS NULL AS no_r,
         list_sort(list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _VALUE_COLUMNS)}],
                               lambda x: x IS NOT NULL)) AS diff
  FROM s FULL OUTER JOIN r ON s.id = r.id
)
SELECT id,
       CASE WHEN no_r THEN 'only_stored' WHEN no_s THEN 'only_rebuilt' ELSE 'changed' END AS status,
       CASE WHEN no_r OR no_s THEN []::VARCHAR[] ELSE diff END AS changed
FROM j WHERE no_r OR no_s OR len(diff) > 0
"""
