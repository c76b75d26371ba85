"""Whitening of embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance come from subspace iteration.  Each
pass sends a thin block of directions to the tasks, which multiply their
centred rows with it and back, so the covariance itself is never built and a
task holds only a batch of rows.  Between the Rayleigh-Ritz steps a Chebyshev
polynomial of the covariance is applied, which damps all directions with small
eigenvalues at once.  The iteration ends when the residuals certify the wanted
eigenvectors.

Entries are turned into whole numbers first (steps of 1/64), so that counts,
sums and squared distances from the mean are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored

STEPS = 64
SHIFT = 1_000_000
#: Extra directions that are carried along to speed up the wanted ones.
SPARE = 24
#: Degree of the polynomial between two Rayleigh-Ritz steps.
DEGREE = 12
#: Largest residual of a certified eigenvector, as a part of the largest eigenvalue.
RESIDUAL = 1e-14
#: Residuals below this that no longer halve are rounding.
ROUNDING = 1e-11


@dataclass(frozen=True)
class Whitening:
    """What a fit found: the exact mean as sums over ``n`` rows, and the components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (n x - S) squared, in whole numbers."""
        apart = rows * self.n - self.sums
        return (apart * apart).sum(axis=1)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - S / n from whole numbers, so that the large common part cancels before anything is rounded."""
    whole, rest = np.divmod(sums, n)
    return (rows - whole) - rest / n


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def whole_numbers(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Stored rows (key, x) of the usable vectors, every entry c as floor(64 c) + 1000000.

    Left out are vectors that are null, empty, or hold a null or non-finite
    entry, and those of another length than most.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = table.filter(F.coalesce((F.size(vector) > 0) & finite, F.lit(False)))
    rows = stored(usable.select(F.col(key).alias("key"), F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT).alias("x")), "whole-numbers")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("x") == usual["length"]) if usual else rows


class Covariance:
    """The covariance of stored rows, known only by what it does to a block of directions."""

    def __init__(self, rows: DataFrame):
        places = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
        totals = places.orderBy("at").collect()
        self.rows = rows.select("x")
        self.dimensions = len(totals)
        self.n = totals[0]["n"] if totals else 0
        self.sums = np.array([r["total"] for r in totals], dtype=np.int64)
        self.trace = 0.0

    def times(self, block: np.ndarray) -> np.ndarray:
        """One pass over the rows: each task centres its rows, multiplies them with ``block`` and back, and adds up."""
        shared = self.rows.sparkSession.sparkContext.broadcast((self.n, self.sums, block))

        def multiplied(batches):
            n, sums, directions = shared.value
            total, squares = np.zeros(directions.shape), 0.0
            for batch in batches:
                apart = centred(_matrix(batch.column(0), len(sums)), n, sums)
                total += apart.T @ (apart @ directions)
                squares += float((apart * apart).sum())
            cells = np.append(total.ravel(), squares)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["at", "part"])

        parts = self.rows.mapInArrow(multiplied, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).toPandas()
        cells = np.zeros(block.size + 1)
        cells[parts["at"].to_numpy()] = parts["part"].to_numpy() / self.n
        shared.unpersist()
        self.trace = float(cells[-1])
        return cells[:-1].reshape(block.shape)

    def filtered(self, block: np.ndarray, edge: float, top: float) -> np.ndarray:
        """A Chebyshev polynomial of the covariance times ``block``: below one on [0, edge], one at ``top``."""
        half = max(edge, top * 1e-6) / 2
        first = scale = half / (top - half)
        before, now = block, (self.times(block) - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            after = (self.times(now) - half * now) * (2 * following / half) - scale * following * before
            before, now, scale = now, after, following
        return now


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Fits the leading components on ``rows`` of :func:`whole_numbers`; None without rows.

    A component without variance cannot be scaled to one and is left out.
    """
    covariance = Covariance(rows)
    if not covariance.n:
        return None
    wanted, width = (min(covariance.dimensions, c) for c in (components, components + SPARE))
    block, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((covariance.dimensions, width)))
    least = np.inf
    while True:
        image = covariance.times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = float(values[0])
        if top <= 0:
            return Whitening(covariance.n, covariance.sums, values[:0], block[:, :0], covariance.trace, 0.0)
        residual = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max()) / top
        # once rounding is all that is left, another round cannot gain a digit
        if residual < RESIDUAL or (residual < ROUNDING and residual > least / 2):
            break
        least = min(least, residual)
        block, _ = np.linalg.qr(covariance.filtered(block, float(values[-1]), top))
    real = values[:wanted] > top * 1e-12
    values, vectors = values[:wanted][real], block[:, :wanted][:, real]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max())
    return Whitening(covariance.n, covariance.sums, values, vectors, covariance.trace, error)


def whiten(rows: DataFrame, fit: Whitening | None) -> DataFrame:
    """One row per vector and component: key, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the exact sum over dimensions of (n x - S) squared, where S
    is the sum over all rows; ``whitened`` the centred vector's part along the
    component, scaled to unit variance; ``explained`` the component's part of
    all variance; ``identity_error`` how far the whitened covariance is from the
    identity, at most.
    """
    kind = rows.schema["key"].dataType.simpleString()
    out = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.values):
        return rows.sparkSession.createDataFrame([], out)
    shared = rows.sparkSession.sparkContext.broadcast(fit)

    def projected(batches):
        model = shared.value
        count = len(model.values)
        for batch in batches:
            x = _matrix(batch.column(1), len(model.sums))
            white = centred(x, model.n, model.sums) @ (model.vectors / np.sqrt(model.values))
            each = np.repeat(np.arange(len(x)), count)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(x)[each]),
                pa.array(white.ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("key", "x").mapInArrow(projected, out)
