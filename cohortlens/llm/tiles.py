"""Compare all rows of a group with each other, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 16_384


def deal_pairs(rows: DataFrame, key: str, id_column: str = "id", part_rows: int = PART_ROWS) -> DataFrame:
    """Bring rows with the same ``key`` together, sorted, for comparison with each other.

    A group of more than ``part_rows`` rows is split into parts, and each pair of parts is
    a group of its own. Adds ``own`` (the row's part) and ``pair``; rows that share ``key``
    and ``pair`` lie side by side in one partition.
    """
    large = rows.groupBy(key).count().filter(F.col("count") > part_rows).select(key, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = F.expr(f"pmod(hash({id_column}), parts)")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs)
    dealt = rows.join(large, key, "left").select(*rows.columns, F.coalesce(own, F.lit(0)).cast("long").alias("own"), F.explode(pairs.cast("array<long>")).alias("pair"))
    return dealt.repartition(key, "pair").sortWithinPartitions(key, "pair")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole groups from sorted batches, with the first and last row of each group."""

    def changes(table: pa.Table) -> np.ndarray:
        columns = [table.column(c).to_numpy() for c in (key, "pair")]
        return np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1

    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        joint = pa.concat_tables([held[-1].slice(held[-1].num_rows - 1), new]) if held else new
        cuts = changes(joint) - bool(held)
        if not len(cuts):
            held.append(new)
            continue
        table = pa.concat_tables([*held, new.slice(0, int(cuts[-1]))])
        held = [new.slice(int(cuts[-1]))]
        bounds = np.r_[0, changes(table), table.num_rows].tolist()
        yield table, list(zip(bounds, bounds[1:]))
    if held:
        table = pa.concat_tables(held)
        yield table, [(0, table.num_rows)]
