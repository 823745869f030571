"""Validation rules and ratio arithmetic used by the quality reports and marts.

Format rules match the whole string. Java's ``rlike`` finds substrings and its ``$``
accepts a trailing newline, so every pattern is wrapped in ``\\A(?:...)\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.persons import REDACTED

# Whole-string format patterns of the profiled fields.
PROVIDER_PATTERN = r"[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
AGE_GROUP_PATTERN = r"\[[0-9]+-[0-9]+\]|\[60\+\]"
DIGITS_PATTERN = r"[0-9]+"
# A masked postcode: at most two kept characters, then the mask.
MASKED_ZIP_PATTERN = r"(?s).{0,2}\*\*\*"

# Columns that must hold the fixed mask, and the flag that must be true.
REDACTED_COLUMNS = ["masked_name", "masked_contact", "masked_city", "masked_address"]
MASKED_ZIP_COLUMN = "masked_zipcode"
MASKED_FLAG_COLUMN = "location_masked"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(value: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; NULL for NULL input."""
    return _col(value).rlike(r"\A(?:" + pattern + r")\z")


def provider_is_valid(value: Column | str) -> Column:
    """A domain-like provider: name characters, a dot and a top-level label of two or more letters."""
    return full_match(value, PROVIDER_PATTERN)


def country_is_valid(value: Column | str) -> Column:
    """Non-empty and not made only of digits."""
    v = _col(value)
    return (F.length(v) > 0) & ~full_match(v, DIGITS_PATTERN)


def age_group_is_valid(value: Column | str) -> Column:
    """A decade label ``[lo-hi]`` or the open band ``[60+]``."""
    return full_match(value, AGE_GROUP_PATTERN)


# Field name -> rule. A field without a rule scores 0.0 for validity.
FORMAT_RULES = {
    "email_provider": provider_is_valid,
    "country": country_is_valid,
    "age_group": age_group_is_valid,
}


def passes(field: str, value: Column | str | None = None) -> Column:
    """True only when the field's rule holds; NULL, and fields without a rule, fail."""
    rule = FORMAT_RULES.get(field)
    if rule is None:
        return F.lit(False)
    return F.coalesce(rule(field if value is None else value), F.lit(False))


def masking_failures() -> dict[str, Column]:
    """Column name -> True when that column of a stored row is not masked (NULL fails)."""
    checks = {c: F.coalesce(F.col(c) == F.lit(REDACTED), F.lit(False)) for c in REDACTED_COLUMNS}
    checks[MASKED_ZIP_COLUMN] = F.coalesce(full_match(MASKED_ZIP_COLUMN, MASKED_ZIP_PATTERN), F.lit(False))
    checks[MASKED_FLAG_COLUMN] = F.coalesce(F.col(MASKED_FLAG_COLUMN), F.lit(False))
    return {c: ~ok for c, ok in checks.items()}


def is_masked() -> Column:
    """True when every masked column of a stored row has the masked shape."""
    out = None
    for fail in masking_failures().values():
        out = ~fail if out is None else out & ~fail
    return out


def ratio(n: Column, d: Column) -> Column:
    """``n / d`` as a double, 0.0 when ``d`` is 0."""
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def half_up_percent(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded half up to two decimals in exact integer arithmetic.

    ``floor((20000 n + d) / (2 d)) / 100``; NULL when ``d`` is 0. Rounding a double
    directly differs between engines for values such as 1.005.
    """
    n = n.cast("long")
    d = d.cast("long")
    scaled = (F.lit(20000) * n + d).cast("long")
    return F.when(d > 0, F.call_function("div", scaled, F.lit(2) * d) / F.lit(100.0)).otherwise(F.lit(None).cast("double"))


__all__ = [
    "AGE_GROUP_PATTERN",
    "PROVIDER_PATTERN",
    "FORMAT_RULES",
    "age_group_is_valid",
    "country_is_valid",
    "full_match",
    "half_up_percent",
    "is_masked",
    "masking_failures",
    "passes",
    "provider_is_valid",
    "ratio",
]
