"""Whitening of embeddings: leading principal components at unit variance.

Entries become whole numbers, so sums over any number of vectors are exact. Spark adds up
the covariance of the distinct vectors; its leading eigenpairs come from ``spectrum``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.spectrum import leading_eigenpairs
from cohortlens.sources.tables import materialize

COMPONENTS = 16
# Whole numbers per unit, and what is added to keep them positive.
STEPS = 64
OFFSET = 1_000_000
# Entries from this size on are treated like infinite ones; below, sums of a batch fit in a long.
TOO_LARGE = 2.0**40
WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitener:
    """What is known of the distinct vectors of one length."""

    n: int
    sums: np.ndarray  # whole numbers of any size
    values: np.ndarray | None = None  # eigenvalues, falling
    vectors: np.ndarray | None = None  # unit eigenvectors as columns
    trace: float = 0.0
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, rounded only once."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return (x - whole.astype(np.int64)).astype(float) - rest.astype(float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of ``(n x - sums)²`` over the entries of each vector."""
        near = x - (self.sums // self.n).astype(np.int64)
        rest = self.sums % self.n
        if len(x) and self.n * (int(np.abs(near).max()) + 1) < (2**62 // x.shape[1]) ** 0.5:
            return pa.array(((self.n * near - rest.astype(np.int64)) ** 2).sum(axis=1)).cast(WHOLE)
        return pa.array([Decimal(d) for d in ((self.n * near.astype(object) - rest) ** 2).sum(axis=1)], WHOLE)


def whole_entries(column: str) -> Column:
    """Embedding entries as whole numbers."""
    return F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)


def is_usable(column: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return (F.size(column) > 0) & F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < TOO_LARGE))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of equal length as one matrix, with their row numbers."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list] = {}
    for batch in batches:
        for rows, x in _by_length(batch.column(0)):
            known = totals.setdefault(x.shape[1], [0, 0])
            known[0] += len(rows)
            known[1] += x.sum(axis=0).astype(object)
    for length, (n, sums) in totals.items():
        columns = [pa.array([length] * length), pa.array(range(length)), pa.array([n] * length), pa.array([Decimal(s) for s in sums], WHOLE)]
        yield pa.record_batch(columns, names=["length", "place", "n", "total"])


def _multiply(batches: Iterator[pa.RecordBatch], models: dict[int, Whitener], whitened: bool) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _by_length(batch.column(0)):
            model = models[x.shape[1]]
            centred = model.whitened(x) if whitened else model.centred(x)
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + centred.T @ centred
    for length, products in totals.items():
        places = np.arange(products.size)
        yield pa.record_batch([pa.array(np.full(products.size, length)), pa.array(places), pa.array(products.ravel())], names=["length", "place", "total"])


def _covariances(fit: DataFrame, models: dict[int, Whitener], whitened: bool = False) -> dict[int, np.ndarray]:
    """Covariance matrix of the vectors of each length; one number per pair of entries is collected."""
    parts = fit.mapInArrow(partial(_multiply, models=models, whitened=whitened), "length long, place long, total double")
    found: dict[int, dict[int, float]] = {}
    for row in parts.groupBy("length", "place").agg(F.sum("total").alias("total")).toLocalIterator():
        found.setdefault(row.length, {})[row.place] = row.total
    result = {}
    for length, totals in found.items():
        side = round(len(totals) ** 0.5)
        result[length] = np.array([totals[i] for i in range(side * side)]).reshape(side, side) / models[length].n
    return result


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitener]:
    """Learn from the distinct arrays of whole numbers in the only column of ``vectors``.

    Arrays of different lengths are apart: each length has a whitener of its own. Only
    sums leave Spark, one number per pair of entries, however many vectors there are.
    """
    fit = materialize(vectors.distinct(), "distinct-vectors")
    sums = fit.mapInArrow(_sum_up, "length long, place long, n long, total decimal(38,0)")
    models: dict[int, Whitener] = {}
    for row in sums.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        model = models.setdefault(row.length, Whitener(row.n, np.zeros(row.length, object)))
        model.sums[row.place] = int(row.total)
    for length, covariance in _covariances(fit, models).items():
        model = models[length]
        model.trace = float(np.trace(covariance))
        model.values, model.vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    varied = {length: m for length, m in models.items() if len(m.values)}
    kept = fit.filter(F.size(fit.columns[0]).isin(list(varied)))
    for length, covariance in _covariances(kept, varied, whitened=True).items():
        models[length].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return models


def _apply(batches: Iterator[pa.RecordBatch], models: dict[int, Whitener], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, x in _by_length(batch.column(1)):
            model = models[x.shape[1]]
            count = len(model.values)
            if not count:
                continue
            each = np.repeat(np.arange(len(rows)), count)
            columns = [
                batch.column(0).take(pa.array(rows[each])).cast(key_type),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.n)),
                model.deviations(x).take(pa.array(each)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.values / model.trace, len(rows))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.record_batch(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(docs: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` whitened coordinates of every vector, one row each.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors
    learned from), ``deviation`` (exact, ``sum((n x - sums)²)``), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the covariance
    of the whitened vectors is from the identity, at most).

    Vectors that are null, empty, or hold a null, infinite or immense entry have no rows.
    Repeated ids, null ids and repeated vectors keep theirs. Vectors of different lengths
    are whitened apart. Components without variance are left out, so a table with a
    single distinct vector gives no rows.
    """
    whole = docs.filter(is_usable(vector_column)).select(F.col(id_column).alias("id"), whole_entries(vector_column).alias("x"))
    models = fit_whitener(whole.select("x"), components)
    id_type = docs.schema[id_column].dataType
    run = partial(_apply, models=models, key_type=to_arrow_type(id_type))
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return whole.mapInArrow(run, f"id {id_type.simpleString()}, {columns}").withColumnRenamed("id", id_column)
