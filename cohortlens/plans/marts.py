"""Email-provider adoption marts over staged adults.

Each mart has a DataFrame form taking the staging rows, so reports can run it over
any persons table, and a job form reading ``persons_loaded`` from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.rules import half_up_percent
from cohortlens.operators.ranking import top_dense_ranks, top_rows
from cohortlens.operators.shares import DEFAULT_PROVIDER, provider_share, uses_provider
from cohortlens.plans.persons import stage_persons
from cohortlens.sources.tables import materialize

DEFAULT_COUNTRY = "Germany"
SENIOR_BAND = "[61-80]"
TOP_N = 3


# ---------------------------------------------------------------------------
# DataFrame forms over staging rows.


def share_in_country(
    staging: DataFrame, country: str = DEFAULT_COUNTRY, provider: str = DEFAULT_PROVIDER, weight: str | None = None
) -> DataFrame:
    """Exactly one row for ``country``: provider users, all users, percentage (NULL
    when nobody lives there). One filtered scan, one global aggregate."""
    in_country = staging.filter(F.col("country") == F.lit(country))
    return provider_share(in_country, [], provider, weight=weight).select(
        F.lit(country).alias("country"), "gmail_users", "total_users", "gmail_percentage"
    )


def share_in_band(
    staging: DataFrame, band: str = SENIOR_BAND, provider: str = DEFAULT_PROVIDER, weight: str | None = None
) -> DataFrame:
    """Zero or one row for the staging ``band``."""
    in_band = staging.filter(F.col("age_group") == F.lit(band))
    return provider_share(
        in_band, ["age_group"], provider, total_col="total_seniors", weight=weight
    ).select("age_group", "total_seniors", "gmail_users", "gmail_percentage")


def _rows(weight: str | None):
    """Row count, or the sum of a multiplicity column for pre-counted input."""
    return (F.sum(weight) if weight else F.count(F.lit(1))).cast("long")


def country_ranks(
    staging: DataFrame,
    provider: str = DEFAULT_PROVIDER,
    n: int = TOP_N,
    weight: str | None = None,
    write_counts: bool = True,
) -> DataFrame:
    """Countries in the top ``n`` dense ranks by provider users; ties may add rows.

    The per-country counts feed both the top values and the join back, so they are
    written once (one row per country) and the staging input is scanned once.
    ``write_counts=False`` skips that when the input is already a small table.
    """
    counts = staging.filter(uses_provider(provider)).groupBy("country").agg(_rows(weight).alias("gmail_users"))
    if write_counts:
        counts = materialize(counts, "country-counts")
    return top_dense_ranks(counts, "gmail_users", n).select("country", "gmail_users", "rank")


def leaderboard_of(
    staging: DataFrame,
    provider: str = DEFAULT_PROVIDER,
    n: int = TOP_N,
    weight: str | None = None,
    write_counts: bool = True,
) -> DataFrame:
    """The numbered top ``n`` countries: by users descending, then country with NULL last."""
    ranked = country_ranks(staging, provider, n, weight, write_counts)
    order = [F.col("gmail_users").desc(), F.col("country").asc_nulls_last()]
    return top_rows(ranked, order, n).select("position", "country", "gmail_users")


def headline_percentages(
    staging: DataFrame, provider: str = DEFAULT_PROVIDER, weight: str | None = None
) -> DataFrame:
    """The two headline figures, both percentages and 0.0 when undefined, from one
    aggregation over the staging rows."""
    is_user = uses_provider(provider)
    in_country = F.coalesce(F.col("country") == F.lit(DEFAULT_COUNTRY), F.lit(False))
    in_band = F.coalesce(F.col("age_group") == F.lit(SENIOR_BAND), F.lit(False))
    w = F.col(weight) if weight else F.lit(1)

    def rows(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    one = staging.agg(
        rows(in_country & is_user).alias("cu"),
        rows(in_country).alias("ct"),
        rows(in_band & is_user).alias("bu"),
        rows(in_band).alias("bt"),
    )
    metrics = F.array(
        F.struct(
            F.lit("gmail_germany_pct").alias("metric"),
            F.coalesce(half_up_percent(F.col("cu"), F.col("ct")), F.lit(0.0)).alias("value"),
        ),
        F.struct(
            F.lit("gmail_over_60_pct").alias("metric"),
            F.coalesce(half_up_percent(F.col("bu"), F.col("bt")), F.lit(0.0)).alias("value"),
        ),
    )
    return one.select(F.inline(metrics))


def shares_by(staging: DataFrame, group_by: list[str], provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Provider users, all users and the percentage for every group of ``group_by``."""
    return provider_share(staging, group_by, provider).select(
        *group_by, "gmail_users", "total_users", "gmail_percentage"
    )


def provider_adoption(staging: DataFrame) -> DataFrame:
    """Users of every provider and their share of all staged adults.

    The per-provider counts are written once (one row per provider) so the staging
    input is scanned once; the total summed from them is one row, cross-joined as a
    broadcast scalar.
    """
    users = materialize(
        staging.groupBy("email_provider").agg(F.count(F.lit(1)).cast("long").alias("users")), "provider-counts"
    )
    total = users.agg(F.coalesce(F.sum("users"), F.lit(0)).cast("long").alias("_all"))
    return users.crossJoin(F.broadcast(total)).select(
        "email_provider", "users", half_up_percent(F.col("users"), F.col("_all")).alias("share_pct")
    )


def ranks_within(staging: DataFrame, group: str, item: str, n: int = TOP_N) -> DataFrame:
    """Per ``group``, the ``item`` values in the top ``n`` dense ranks by staged users
    (rows with a NULL provider left out)."""
    counts = (
        staging.filter(F.col("email_provider").isNotNull())
        .groupBy(group, item)
        .agg(F.count(F.lit(1)).cast("long").alias("users"))
    )
    return top_dense_ranks(counts, "users", n, partition_by=[group]).select(group, item, "users", "rank")


def counts_by(df: DataFrame, group_by: list[str], name: str = "persons") -> DataFrame:
    """Rows per group of ``group_by`` (NULL is a group of its own)."""
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).cast("long").alias(name))


# ---------------------------------------------------------------------------
# Jobs over persons_loaded.


def provider_share_in_country(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Provider users, all users and their percentage in one country (always one row)."""
    return share_in_country(stage_persons(spark, folder), country, provider)


def provider_share_in_band(
    spark: SparkSession, folder: str, band: str = SENIOR_BAND, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Provider users, all users and their percentage in one staging band (the over-60 cohort by default)."""
    return share_in_band(stage_persons(spark, folder), band, provider)


def top_countries(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER, n: int = TOP_N) -> DataFrame:
    """Countries in the top ``n`` dense ranks by users of the provider."""
    return country_ranks(stage_persons(spark, folder), provider, n)


def leaderboard(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER, n: int = TOP_N) -> DataFrame:
    """The numbered top ``n`` countries by users of the provider, as the report shows them."""
    return leaderboard_of(stage_persons(spark, folder), provider, n)


def analytics_summary(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The headline percentages: provider share in Germany and among people over 60."""
    return headline_percentages(stage_persons(spark, folder), provider)


def provider_share_by_country(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Provider share for every country value (NULL and '' are countries of their own)."""
    return shares_by(stage_persons(spark, folder), ["country"], provider)


def provider_share_by_band(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Provider share for every staging age band."""
    return shares_by(stage_persons(spark, folder), ["age_group"], provider)


def provider_share_by_country_band(spark: SparkSession, folder: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Provider share for every (country, age band) cohort."""
    return shares_by(stage_persons(spark, folder), ["country", "age_group"], provider)


def provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users of every email provider and their share of all staged adults."""
    return provider_adoption(stage_persons(spark, folder))


def top_countries_per_provider(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """For each provider, the countries in its top ``n`` dense ranks by users."""
    return ranks_within(stage_persons(spark, folder), "email_provider", "country", n)


def top_providers_per_country(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """For each country, the providers in its top ``n`` dense ranks by users."""
    return ranks_within(stage_persons(spark, folder), "country", "email_provider", n)


def band_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adults per age band."""
    return counts_by(stage_persons(spark, folder), ["age_group"])


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged adults per (country, age band, provider) combination."""
    return counts_by(stage_persons(spark, folder), ["country", "age_group", "email_provider"])


# ---------------------------------------------------------------------------
# The same marts in SQL over the stored table, used to cross-check the jobs.

_STAGING_CTE = """
WITH stg AS (
  SELECT CASE WHEN age BETWEEN 18 AND 20 THEN '[18-20]'
              WHEN age BETWEEN 21 AND 30 THEN '[21-30]'
              WHEN age BETWEEN 31 AND 40 THEN '[31-40]'
              WHEN age BETWEEN 41 AND 50 THEN '[41-50]'
              WHEN age BETWEEN 51 AND 60 THEN '[51-60]'
              WHEN age BETWEEN 61 AND 80 THEN '[61-80]' END AS age_group,
         email_provider, country
  FROM persons_loaded WHERE age BETWEEN 18 AND 80
)
"""


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN floor((20000 * {n} + {d}) / (2 * {d})) / 100.0 END"


PROVIDER_SHARE_IN_COUNTRY_SQL = (
    _STAGING_CTE
    + f"""
SELECT 'Germany' AS country,
       count(*) FILTER (WHERE email_provider = 'gmail.com') AS gmail_users,
       count(*) AS total_users,
       {_pct("count(*) FILTER (WHERE email_provider = 'gmail.com')", "count(*)")} AS gmail_percentage
FROM stg WHERE country = 'Germany'
"""
)

PROVIDER_SHARE_IN_BAND_SQL = (
    _STAGING_CTE
    + f"""
SELECT age_group, count(*) AS total_seniors,
       count(*) FILTER (WHERE email_provider = 'gmail.com') AS gmail_users,
       {_pct("count(*) FILTER (WHERE email_provider = 'gmail.com')", "count(*)")} AS gmail_percentage
FROM stg WHERE age_group = '[61-80]' GROUP BY age_group
"""
)

TOP_COUNTRIES_SQL = (
    _STAGING_CTE
    + """
SELECT country, gmail_users, rank FROM (
  SELECT country, count(*) AS gmail_users, dense_rank() OVER (ORDER BY count(*) DESC) AS rank
  FROM stg WHERE email_provider = 'gmail.com' GROUP BY country
) WHERE rank <= 3
"""
)

LEADERBOARD_SQL = (
    _STAGING_CTE
    + """
, ranked AS (
  SELECT country, gmail_users FROM (
    SELECT country, count(*) AS gmail_users, dense_rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM stg WHERE email_provider = 'gmail.com' GROUP BY country
  ) WHERE rank <= 3
)
SELECT CAST(row_number() OVER (ORDER BY gmail_users DESC, country ASC NULLS LAST) AS INTEGER) AS position,
       country, gmail_users
FROM ranked ORDER BY gmail_users DESC, country ASC NULLS LAST LIMIT 3
"""
)

ANALYTICS_SUMMARY_SQL = (
    _STAGING_CTE
    + f"""
, c AS (
  SELECT count(*) FILTER (WHERE country = 'Germany' AND email_provider = 'gmail.com') AS cu,
         count(*) FILTER (WHERE country = 'Germany') AS ct,
         count(*) FILTER (WHERE age_group = '[61-80]' AND email_provider = 'gmail.com') AS bu,
         count(*) FILTER (WHERE age_group = '[61-80]') AS bt
  FROM stg
)
SELECT 'gmail_germany_pct' AS metric, coalesce({_pct("cu", "ct")}, 0.0) AS value FROM c
UNION ALL
SELECT 'gmail_over_60_pct', coalesce({_pct("bu", "bt")}, 0.0) FROM c
"""
)

PROVIDER_SHARE_BY_COUNTRY_SQL = (
    _STAGING_CTE
    + f"""
SELECT country, count(*) FILTER (WHERE email_provider = 'gmail.com') AS gmail_users, count(*) AS total_users,
       {_pct("count(*) FILTER (WHERE email_provider = 'gmail.com')", "count(*)")} AS gmail_percentage
FROM stg GROUP BY country
"""
)

PROVIDER_SHARE_BY_BAND_SQL = (
    _STAGING_CTE
    + f"""
SELECT age_group, count(*) FILTER (WHERE email_provider = 'gmail.com') AS gmail_users, count(*) AS total_users,
       {_pct("count(*) FILTER (WHERE email_provider = 'gmail.com')", "count(*)")} AS gmail_percentage
FROM stg GROUP BY age_group
"""
)

PROVIDER_SHARE_BY_COUNTRY_BAND_SQL = (
    _STAGING_CTE
    + f"""
SELECT country, age_group, count(*) FILTER (WHERE email_provider = 'gmail.com') AS gmail_users,
       count(*) AS total_users,
       {_pct("count(*) FILTER (WHERE email_provider = 'gmail.com')", "count(*)")} AS gmail_percentage
FROM stg GROUP BY country, age_group
"""
)

PROVIDER_COUNTS_SQL = (
    _STAGING_CTE
    + f"""
SELECT email_provider, count(*) AS users,
       {_pct("count(*)", "(SELECT count(*) FROM stg)")} AS share_pct
FROM stg GROUP BY email_provider
"""
)

TOP_COUNTRIES_PER_PROVIDER_SQL = (
    _STAGING_CTE
    + """
SELECT email_provider, country, users, rank FROM (
  SELECT email_provider, country, count(*) AS users,
         dense_rank() OVER (PARTITION BY email_provider ORDER BY count(*) DESC) AS rank
  FROM stg WHERE email_provider IS NOT NULL GROUP BY email_provider, country
) WHERE rank <= 3
"""
)

TOP_PROVIDERS_PER_COUNTRY_SQL = (
    _STAGING_CTE
    + """
SELECT country, email_provider, users, rank FROM (
  SELECT country, email_provider, count(*) AS users,
         dense_rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS rank
  FROM stg WHERE email_provider IS NOT NULL GROUP BY country, email_provider
) WHERE rank <= 3
"""
)

BAND_SIZES_SQL = _STAGING_CTE + "SELECT age_group, count(*) AS persons FROM stg GROUP BY age_group"

COHORT_COUNTS_SQL = (
    _STAGING_CTE
    + "SELECT country, age_group, email_provider, count(*) AS persons FROM stg GROUP BY country, age_group, email_provider"
)
