"""Keep one row per key.

The survivor is the row with the smallest ordering tuple. It is found with a
``min(struct(order..., payload...))`` aggregation rather than a ``row_number`` window:
the aggregate is combined map-side before the shuffle, so a key that holds a large
share of all rows (a service's fallback id, say) reaches the reducer as one row per
input partition instead of all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SURVIVOR = "_survivor"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key of its own), taken from the row
    with the smallest ``order`` tuple; returns ``keys + order + payload`` columns.

    Rows equal in ``order`` must be equal in ``payload`` (exact copies) for the
    result to be deterministic.
    """
    carried = list(order) + [c for c in payload if c not in order]
    return df.groupBy(*keys).agg(F.min(F.struct(*carried)).alias(_SURVIVOR)).select(
        *keys, *[F.col(f"{_SURVIVOR}.{c}").alias(c) for c in carried]
    )
