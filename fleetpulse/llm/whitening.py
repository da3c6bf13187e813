"""Whitening of embedding vectors: uncorrelated components of variance one, largest first.

Spark sums entries and products over all vectors; what reaches the driver is one covariance matrix,
whose size depends on the vectors' length alone. Entries are whole steps of a grid, so that sums are
exact and reruns agree whatever the order of rows. See :mod:`fleetpulse.llm.spectrum` for the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.spectrum import leading_eigenpairs

_LARGEST_ENTRY = 2.0**40
_LARGEST_LONG = 9.2e18


class Whitening(NamedTuple):
    """Fitted on ``n`` vectors with these entry ``sums``; ``axes`` has a unit column per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def grid_vectors(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", steps: int = 64, offset: int = 1_000_000
) -> DataFrame:
    """``key, entries``: each entry as the whole number of ``1 / steps`` in it, plus ``offset``.

    Vectors that are null or empty, or that hold null, non-finite or huge (2**40 and more) entries, are
    left out. Other columns are not carried; repeated keys stay.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST_ENTRY))
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))
    return embeddings.filter(usable & (F.size(vector) > 0)).select(key, entries.alias("entries"))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def _summed(vectors: DataFrame, length: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of every two of their ``values``, as a matrix."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = values(_matrix(batch.column(0), length))
            total = found.T @ found + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (i, j, total[i, j])], ["i", "j", "product"])

    parts = vectors.select("entries").mapInArrow(products, "i long, j long, product double")
    rows = parts.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    size = int(rows.i.max()) + 1
    total = np.zeros((size, size))
    total[rows.i, rows.j] = total[rows.j, rows.i] = rows["product"]
    return total


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all ``vectors`` (``entries``) of the commonest length, the longest among equals.

    Components without variance are left out. No vectors give None.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths):
                of = _matrix(batch.column(0).filter(pa.array(lengths == length)), length)
                columns = [np.full(length, length), np.arange(length), np.full(length, len(of)), of.sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "i", "n", "s"])

    parts = vectors.select("entries").mapInArrow(sums, "length long, i long, n long, s long")
    by_length = parts.groupBy("length", "i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).groupBy("length").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "s"))).s.alias("sums")
    )
    best = by_length.orderBy(F.desc("n"), F.desc("length")).first()
    if best is None:
        return None
    n, total = best.n, np.array(best.sums, np.int64)
    near = (2 * total + n) // (2 * n)  # the mean to the nearest whole number
    rest = (total - n * near) / n
    same = vectors.filter(F.size("entries") == best.length)
    centred = _summed(same, best.length, lambda entries: (entries - near).astype(np.float64))
    covariance = centred / n - np.outer(rest, rest)
    variances, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, total, axes, variances, float(np.trace(covariance)))


def _from_mean(entries: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times the distance of every entry from its mean, exactly."""
    return model.n * entries - model.sums


def _whitened(entries: np.ndarray, model: Whitening) -> np.ndarray:
    return (_from_mean(entries, model) / model.n) @ model.axes / np.sqrt(model.variances)


def whitened_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened`` (an entry per component) instead of ``entries``.

    ``deviation`` is the squared distance from the mean times ``n`` squared, exact, or null beyond a
    long's range. Vectors of another length than the fitted ones are left out.
    """
    length = len(model.sums)
    same = vectors.filter(F.size("entries") == length)
    key = same.columns[0]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _matrix(batch.column(1), length)
            distance = _from_mean(entries, model)
            large = (distance.astype(np.float64) ** 2).sum(axis=1) > _LARGEST_LONG
            found = _whitened(entries, model)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array((distance**2).sum(axis=1), mask=large),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel())),
                ],
                [key, "deviation", "whitened"],
            )

    schema = StructType([same.schema[key], *StructType.fromDDL("deviation long, whitened array<double>").fields])
    return same.select(key, "entries").mapInArrow(apply, schema)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over all of them."""
    length = len(model.sums)
    same = vectors.filter(F.size("entries") == length)
    covariance = _summed(same, length, lambda entries: _whitened(entries, model)) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(embeddings: DataFrame, components: int = 32, key: str = "vec_id") -> DataFrame:
    """A row per usable vector and component: ``key, component, n, deviation, whitened, explained, identity_error``.

    ``component`` counts from 1, ``explained`` is its share of the total variance. Fewer than two
    different vectors have no components, and so no rows.
    """
    vectors = grid_vectors(embeddings, key)
    model = fit_whitening(vectors, components)
    schema = f"{key} {embeddings.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v)) for v in model.variances / model.total_variance])
    rows = whitened_vectors(vectors, model).select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
