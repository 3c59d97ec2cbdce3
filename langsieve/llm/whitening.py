"""Whiten embedding vectors with exact covariances from polarised variances.

Entries are rounded down to a grid, so every sum is a whole number. One pass over
the distinct vectors adds up the squares of each dimension and of the sum of each
pair of dimensions, all centred near the mean. The covariances follow from
differences of variances, cov(i, j) = (var(i + j) - var(i) - var(j)) / 2, in exact
integer arithmetic. Tasks send only these totals; the driver gets one number per
pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.session import written

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16


class Whitening(NamedTuple):
    """A fitted transform: ``n`` distinct vectors with totals ``sums`` per dimension.

    ``variances`` holds the leading components' variances in falling order,
    ``directions`` their unit vectors as columns, ``total`` the variance of all
    dimensions together.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    @property
    def scales(self) -> np.ndarray:
        """One over each component's deviation; NaN for components without variance."""
        noise = self.total * len(self.sums) * np.finfo(float).eps
        return np.where(self.variances > noise, 1 / np.sqrt(np.maximum(self.variances, noise or 1)), np.nan)


def on_grid(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The id and whole numbers ``x = floor(STEPS * c) + SHIFT`` for the entries c of ``column``.

    Rows whose vector is null, empty, or holds a null or non-finite entry are dropped.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return vectors.where((F.size(column) > 0) & finite).select(id_column, x.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Every batch that has rows, with its vectors as rows of a matrix."""
    for batch in batches:
        if len(batch):
            x = batch.column("x")
            yield batch, x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values``, as Python integers where adding ``terms`` squares of them could overflow."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest**2 * terms < 2**63 else values.astype(object)


def squares(distinct: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Sum of (x_i - c_i)^2 under (i, i), and of (x_i - c_i + x_j - c_j)^2 under (i, j)."""
    first, second = np.triu_indices(len(centre))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(first), object)
        for _, x in _matrices(batches):
            x = _exact(x - centre, 4 * len(x))
            for i in range(x.shape[1]):
                pairs = x[:, i:] + x[:, i : i + 1]
                pairs[:, 0] = x[:, i]
                totals[first == i] += (pairs * pairs).sum(axis=0)
        sums = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()), sums], ["i", "j", "total"])

    partial = distinct.select("x").mapInArrow(add_up, "i int, j int, total decimal(38,0)")
    return {(r.i, r.j): int(r.total) for r in partial.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of ``distinct`` (x), each row counted once; None without rows.

    Raises ValueError when vectors differ in width.
    """
    sizes = distinct.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("x")).alias("low"), F.max(F.size("x")).alias("high")).first()
    if not sizes.n:
        return None
    if sizes.low != sizes.high:
        raise ValueError(f"vectors must be equally wide, found {sizes.low} to {sizes.high} entries")
    n, dims = sizes.n, range(sizes.high)
    sums = [int(s) for s in distinct.agg(*[F.sum(F.col("x")[i]).alias(f"s{i}") for i in dims]).first()]
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    total = squares(distinct, np.array(centre, np.int64))

    variance = [n * total[i, i] - rest[i] ** 2 for i in dims]  # times n^2, as whole numbers
    covariance = np.diag([v / n**2 for v in variance])
    for i in dims:
        for j in range(i + 1, len(dims)):
            pair = n * total[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (pair - variance[i] - variance[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    leading = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, np.array(sums, np.int64), np.maximum(values[leading], 0), vectors[:, leading], sum(variance) / n**2)


def _whitened(x: np.ndarray, fit: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """n * x - S as exact whole numbers, and the whitened components."""
    widest = int(np.abs(x).max(initial=0)) * fit.n
    scaled = (x if widest < 2**62 else x.astype(object)) * fit.n - fit.sums
    return scaled, (scaled / fit.n).astype(float) @ fit.directions * fit.scales


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest entry of the whitened vectors' measured covariance minus the identity.

    Components without variance are left out.
    """
    used = np.flatnonzero(np.isfinite(fit.scales))
    if not len(used):
        return 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((len(used), len(used))), np.zeros(len(used))
        for _, x in _matrices(batches):
            values = _whitened(x, fit)[1][:, used]
            products += values.T @ values
            sums += values.sum(axis=0)
        flat = np.concatenate([products.ravel(), sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat)], ["at", "total"])

    totals = distinct.select("x").mapInArrow(add_up, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    flat = np.array([r.total for r in totals.orderBy("at").collect()]) / fit.n
    means = flat[-len(used) :]  # zero but for rounding, as the vectors are centred
    covariance = flat[: -len(used)].reshape(len(used), -1) - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(used))).max())


def apply_whitening(grid: DataFrame, fit: Whitening) -> DataFrame:
    """``grid`` (an id and x) with ``deviation`` and ``whitened`` instead of x.

    ``deviation`` is the exact sum of (n * x - S)^2 over the dimensions, as
    decimal(38,0). ``whitened`` holds one double per component, null where the
    component has no variance.
    """
    id_field = grid.schema[0]

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            scaled, values = _whitened(x, fit)
            scaled = _exact(scaled, scaled.shape[1])
            deviation = pa.array([Decimal(int(d)) for d in (scaled * scaled).sum(axis=1)], pa.decimal128(38, 0))
            starts = pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32())
            whitened = pa.ListArray.from_arrays(starts, pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, whitened], [id_field.name, "deviation", "whitened"])

    schema = f"`{id_field.name}` {id_field.dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return grid.mapInArrow(whiten_batches, schema)


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its place on the component in units of deviation.

    Returns the id, component (from 1, by falling variance), n distinct vectors,
    deviation, whitened, explained (the component's share of the variance) and
    identity_error. Rows that repeat a vector are all returned, but count once in the
    fit. A component without variance has null in ``whitened``. A table without usable
    vectors gives no rows.
    """
    grid = on_grid(vectors, id_column, column)
    distinct = written(grid.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    error = identity_error(distinct, fit) if fit else None
    if fit is None:
        fit = Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    explained = F.array(*[F.lit(float(v / fit.total) if fit.total else None) for v in fit.variances]).cast("array<double>")
    rows = apply_whitening(grid, fit).select(id_column, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        id_column,
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
