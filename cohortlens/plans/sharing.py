"""Sharing what the masked table says without revealing anyone: which columns single people
out, and counts with noise under a privacy budget."""

from __future__ import annotations

import math
import secrets
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import persons as P
from cohortlens.operators.shares import DEFAULT_PROVIDER, uses_provider
from cohortlens.plans.marts import DEFAULT_COUNTRY
from cohortlens.plans.persons import stage_persons, stored_persons
from cohortlens.sources.tables import path_exists, work_dir

QUASI_IDENTIFIERS = ["age", "email_provider", "country", "masked_zipcode"]
# Groups of fewer people expose them.
SAFE_GROUP = 5


class BudgetExceeded(RuntimeError):
    """A release would spend more than the privacy budget; nothing was released."""


def identifying(persons: DataFrame, k: int = SAFE_GROUP, columns: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """For every subset of ``columns``: groups of equal values, people alone in theirs, and
    people in groups of fewer than ``k``. The table is read once; subsets are counted from
    the groups of all columns."""
    sets = [c for size in range(1, len(columns) + 1) for c in combinations(columns, size)]
    numbers = {sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in own): ",".join(own) for own in sets}
    finest = persons.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    groups = finest.cube(*columns).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    counts = groups.groupBy("left_out").agg(
        F.count(F.lit(1)).alias("combinations"),
        F.count_if(F.col("n") == 1).alias("unique_persons"),
        F.coalesce(F.sum(F.when(F.col("n") < k, F.col("n"))), F.lit(0)).alias("exposed_persons"),
    )
    names = persons.sparkSession.createDataFrame(list(numbers.items()), "left_out long, column_set string")
    found = ["combinations", "unique_persons", "exposed_persons"]
    return names.join(counts, "left_out", "left").select("column_set", *[F.coalesce(c, F.lit(0)).alias(c) for c in found])


def whole_noise(epsilon: float) -> int:
    """A whole number k with probability proportional to exp(-epsilon |k|).

    The difference of two geometric numbers, from the system's source of randomness.
    """
    source = secrets.SystemRandom()

    def geometric() -> int:
        return math.floor(math.log(1 - source.random()) / -epsilon)

    return geometric() - geometric()


def spend(spark: SparkSession, ledger: str, epsilon: float, budget: float | None) -> None:
    """Record a release's epsilon in ``ledger``; ``BudgetExceeded`` if that is too much in all."""
    spent = spark.read.parquet(ledger).agg(F.sum("epsilon")).first()[0] if path_exists(spark, ledger) else None
    if budget is not None and (spent or 0.0) + epsilon > budget + 1e-9:
        raise BudgetExceeded(f"{spent or 0.0} of {budget} spent; {epsilon} more is too much")
    entry = spark.range(1).select(F.lit(float(epsilon)).alias("epsilon"), F.current_timestamp().alias("released_at"))
    entry.coalesce(1).write.mode("append").parquet(ledger)


def private_counts(
    spark: SparkSession,
    folder: str,
    provider: str = DEFAULT_PROVIDER,
    countries: Sequence[str] | str = (DEFAULT_COUNTRY,),
    epsilon: float = 1.0,
    budget: float | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Staged adults with and without ``provider`` per age band and listed country, with noise.

    Everybody else counts under country NULL. Bands and countries without people have rows
    too. Each person is in one count, so a release costs ``epsilon`` once. That is recorded
    in ``ledger`` (by default in the shared work folder) before anything is counted, and a
    release beyond ``budget`` fails. One release at a time may use a ledger.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    listed = sorted(set(countries.split(",") if isinstance(countries, str) else countries))
    spend(spark, ledger or f"{work_dir(spark)}/privacy-ledger", float(epsilon), None if budget is None else float(budget))
    # Drawn here once, one pair per row of the result, so that no later action draws anew.
    cells = [(c, f"[{lo}-{hi}]", whole_noise(epsilon), whole_noise(epsilon)) for c in [*listed, None] for lo, hi in P.STAGING_BANDS]
    noise = spark.createDataFrame(cells, "country string, age_group string, users_noise long, others_noise long")
    country = F.when(F.col("country").isin(listed), F.col("country"))
    uses = uses_provider(provider)
    counts = stage_persons(spark, folder).groupBy(country.alias("_country"), F.col("age_group").alias("_band")).agg(
        F.count_if(uses).alias("users"), F.count_if(~uses).alias("others")
    )
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("age_group") == F.col("_band"))
    return noise.join(counts, same, "left").select(
        "country",
        "age_group",
        (F.coalesce("users", F.lit(0)) + F.col("users_noise")).alias("gmail_users"),
        (F.coalesce("others", F.lit(0)) + F.col("others_noise")).alias("other_users"),
    )


def identifying_columns(spark: SparkSession, folder: str, k: int = SAFE_GROUP) -> DataFrame:
    """How far each subset of the stored columns singles people out."""
    return identifying(stored_persons(spark, folder), k)


# ---------------------------------------------------------------------------
# SQL cross-check.

_SUBSETS = [c for size in range(1, len(QUASI_IDENTIFIERS) + 1) for c in combinations(QUASI_IDENTIFIERS, size)]
IDENTIFYING_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{','.join(c)}' AS column_set, count(*) AS combinations, count(*) FILTER (n = 1) AS unique_persons, "
    f"coalesce(sum(n) FILTER (n < {SAFE_GROUP}), 0) AS exposed_persons FROM (SELECT count(*) AS n FROM persons_loaded GROUP BY {', '.join(c)})"
    for c in _SUBSETS
)
