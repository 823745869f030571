"""Column expressions that derive and mask person fields.

All are built from Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value written in place of every fully masked field.
REDACTED = "****"
# Suffix appended to the kept postcode prefix.
ZIP_MASK = "***"
# Characters of the postcode that survive masking.
ZIP_PREFIX_CHARS = 2
# Age from which the stored decade label becomes the open band.
OPEN_BAND_FROM = 60
OPEN_BAND_LABEL = "[60+]"
# Staging age bands, both ends inclusive, youngest first.
STAGING_BANDS = [(18, 20), (21, 30), (31, 40), (41, 50), (51, 60), (61, 80)]
STAGING_MIN_AGE = 18
STAGING_MAX_AGE = 80
DEFAULT_AS_OF = dt.date(2027, 1, 1)
BIRTHDAY_FORMAT = "yyyy-MM-dd"
BIRTHDAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The load date as a literal; ``None`` means the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def birth_date(birthday: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; malformed text gives NULL (see ``bad_birthday``).

    The pattern keeps out signs, which the date format would accept before the year.
    """
    text = _col(birthday)
    return F.when(text.rlike(BIRTHDAY_PATTERN), F.try_to_date(text, BIRTHDAY_FORMAT))


def bad_birthday(birthday: Column | str) -> Column:
    """True for non-NULL text that is not a valid ``yyyy-MM-dd`` date."""
    b = _col(birthday)
    return b.isNotNull() & birth_date(b).isNull()


def age_in_years(birthday: Column | str, as_of: dt.date | str | None = DEFAULT_AS_OF) -> Column:
    """Year of ``as_of`` minus year of birth; month and day are ignored. NULL stays NULL."""
    return (F.year(as_of_date(as_of)) - F.year(birth_date(birthday))).cast("int")


def fail_on_bad_birthday(age: Column | str, bad: Column | str) -> Column:
    """Pass ``age`` through, failing the job where the birthday text was malformed."""
    return F.when(_col(bad), F.raise_error(F.lit("birthday is not a valid yyyy-MM-dd date"))).otherwise(
        _col(age)
    ).cast("int")


def decade_band(age: Column | str) -> Column:
    """``[lo-hi]`` with ``lo`` the decade start, ``[60+]`` from 60; NULL stays NULL.

    Integer arithmetic throughout: ``lo = age - pmod(age, 10)``, so -3 gives ``[-10--1]``.
    """
    a = _col(age)
    lo = a - F.pmod(a, F.lit(10))
    label = F.concat(F.lit("["), lo.cast("string"), F.lit("-"), (lo + 9).cast("string"), F.lit("]"))
    return F.when(a.isNull(), F.lit(None).cast("string")).when(a >= OPEN_BAND_FROM, F.lit(OPEN_BAND_LABEL)).otherwise(label)


def shifted_band(age: Column | str) -> Column:
    """The legacy label ``[age-(age+9)]`` below 60, ``[60+]`` from 60; NULL stays NULL."""
    a = _col(age)
    label = F.concat(F.lit("["), a.cast("string"), F.lit("-"), (a + 9).cast("string"), F.lit("]"))
    return F.when(a.isNull(), F.lit(None).cast("string")).when(a >= OPEN_BAND_FROM, F.lit(OPEN_BAND_LABEL)).otherwise(label)


def staging_band(age: Column | str, bands: list[tuple[int, int]] = STAGING_BANDS) -> Column:
    """Label of the inclusive band holding ``age``, or NULL outside every band."""
    a = _col(age)
    expr = None
    for lo, hi in bands:
        cond = (a >= lo) & (a <= hi)
        label = F.lit(f"[{lo}-{hi}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def email_domain(email: Column | str) -> Column:
    """Text after the first ``@`` up to the next ``@`` or the end; ``''`` without ``@``.

    Case and spaces are kept: ``GMAIL.COM`` is a different provider from ``gmail.com``.
    """
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


def redact() -> Column:
    """The fixed mask for names, contacts, cities and street addresses."""
    return F.lit(REDACTED)


def mask_prefix(value: Column | str, keep: int = ZIP_PREFIX_CHARS) -> Column:
    """First ``keep`` characters then ``***``; a NULL value masks to ``***``."""
    return F.concat_ws("", F.left(_col(value), F.lit(keep)), F.lit(ZIP_MASK))


def address_field(address: Column | str, name: str) -> Column:
    """A member of the nested address; NULL when the address itself is NULL."""
    return _col(address).getField(name)
