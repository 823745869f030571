"""How many people in a cohort use one email provider, and what share that is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import half_up_percent

DEFAULT_PROVIDER = "gmail.com"


def uses_provider(provider: str, column: str = "email_provider"):
    """Exact match: case-sensitive and untrimmed, NULL never matches."""
    return F.coalesce(F.col(column) == F.lit(provider), F.lit(False))


def provider_share(
    staging: DataFrame,
    group_by: Sequence[str],
    provider: str = DEFAULT_PROVIDER,
    users_col: str = "gmail_users",
    total_col: str = "total_users",
    pct_col: str = "gmail_percentage",
    weight: str | None = None,
) -> DataFrame:
    """Per group: provider users, all users and the half-up percentage, in one aggregation.

    With no ``group_by`` the result is exactly one row, even over no input. ``weight``
    names a column with the number of people that a row of ``staging`` stands for.
    """
    people = F.col(weight) if weight else F.lit(1)
    agg = staging.groupBy(*group_by).agg(
        F.coalesce(F.sum(F.when(uses_provider(provider), people)), F.lit(0)).cast("long").alias(users_col),
        F.coalesce(F.sum(people), F.lit(0)).cast("long").alias(total_col),
    )
    return agg.withColumn(pct_col, half_up_percent(F.col(users_col), F.col(total_col)))
