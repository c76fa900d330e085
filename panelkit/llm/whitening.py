"""Whitening of vectors: principal components by spectral divide-and-conquer over polar decompositions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import for_tasks, materialised
from panelkit.llm.vector_blocks import matrix, usable


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become their signs.

    Dynamically weighted Halley iterations, each by one QR decomposition.
    ``low`` is a lower bound of the singular values and drives the weights;
    it reaches 1 after six or seven steps, however small it starts.
    """
    x, eye, low = a / np.linalg.norm(a), np.eye(len(a)), 1e-16
    for _ in range(12):
        if low > 1 - 1e-15:
            break
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        p = (1 + d) ** 0.5 + 0.5 * (8 - 4 * d + 8 * (2 - low**2) / (low**2 * (1 + d) ** 0.5)) ** 0.5
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack((r**0.5 * x, eye)))[0]
        x = q / r * x + (p - q / r) / r**0.5 * basis[: len(a)] @ basis[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def divided(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix; the first has the larger eigenvalues.

    The polar factor of the matrix less a shift turns into the projector on the
    eigenvectors above the shift.  A shift too near an eigenvalue gives no
    projector, and the next one is tried.
    """
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / n**0.5
    for shift in (np.median(np.diag(a)), mean, *(mean + sign * part * spread for part in (0.05, 0.11, 0.23, 0.37, 0.53, 0.71) for sign in (1, -1))):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(projector))
        if 0 < size < n and np.linalg.norm(projector @ projector - projector) < 1e-12 * n:
            basis = np.linalg.qr(projector @ np.random.default_rng(size).normal(size=(n, size)))[0]
            whole = np.linalg.qr(projector @ basis, mode="complete")[0]
            return whole[:, :size], whole[:, size:]
    raise ArithmeticError("no shift separates the eigenvalues")


def components(a: np.ndarray, most: int, same: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that hold some of them are divided further.  Eigenvalues
    closer than ``same`` aren't told apart: any basis of their space will do.
    """
    n = len(a)
    same = 4e-16 * n * np.linalg.norm(a) if same is None else same
    if n == 1 or np.linalg.norm(a - np.trace(a) / n * np.eye(n)) <= same:
        return np.diag(a)[:most], np.eye(n)[:, :most]
    values, vectors = [], []
    for basis in divided(a):
        if most > sum(map(len, values)):
            inner = basis.T @ a @ basis
            value, vector = components((inner + inner.T) / 2, most - sum(map(len, values)), same)
            values.append(value)
            vectors.append(basis @ vector)
    value, vector = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-value, kind="stable")
    return value[order], vector[:, order]


@dataclass(frozen=True)
class Whitening:
    """How to whiten whole-number vectors: ``size`` distinct ones with sums ``sums``; components and their eigenvalues.

    ``explained`` is each component's part of the whole variance, and
    ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    size: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.sums, float) / self.size) @ self.directions / np.sqrt(self.eigenvalues)


def _totals(vectors: DataFrame, amounts: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sums over all vectors: ``amounts`` turns a block of them into a matrix of ``width`` columns, which Spark adds up row by row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = amounts(matrix(pa.chunked_array([batch.column("vector")])))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], ["row", "amounts"])

    parts = vectors.select("vector").mapInArrow(run, f"row int, amounts array<{kind}>")
    rows = parts.groupBy("row").agg(F.array(*(F.sum(F.col("amounts")[i]) for i in range(width))).alias("amounts")).collect()
    return np.array([r["amounts"] for r in sorted(rows, key=lambda r: r["row"])])


def fit_whitening(whole: DataFrame, most: int) -> Whitening | None:
    """Learn from each distinct vector of ``whole (vector array<long>)`` once; None without any.

    Tasks add up centred products, so the driver sees one matrix whose size is
    that of a vector squared.  Components without variance are left out.
    """
    distinct = materialised(whole.select("vector").distinct())
    first = distinct.first()
    if first is None:
        return None
    width = len(first["vector"])
    *sums, size = _totals(distinct, lambda x: np.append(x.sum(0), len(x))[None], width + 1, "long")[0].tolist()
    mean = np.array(sums, float) / size
    covariance = _totals(distinct, lambda x: (x - mean).T @ (x - mean), width, "double") / size
    value, vector = components((covariance + covariance.T) / 2, most)
    whole_variance = max(float(np.trace(covariance)), 1e-300)
    some = value > 1e-12 * whole_variance
    fitted, found = Whitening(size, sums, vector[:, some], value[some], value[some] / whole_variance), int(some.sum())
    if not found:
        return fitted
    *check, left = _totals(distinct, lambda x: np.vstack(((w := fitted.apply(x)).T @ w, w.sum(0))), found, "double") / size
    return replace(fitted, identity_error=float(np.abs(np.array(check) - np.outer(left, left) - np.eye(found)).max()))


def whitened(vectors: DataFrame, most: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for up to ``most`` principal components.

    Vector entries count as ``floor(scale * x)``.  ``whitened`` has mean 0 and
    variance 1 over the ``n`` distinct vectors, and components are
    uncorrelated.  ``deviation`` is the exact sum of ``(n * x - sum)^2`` over
    all entries, a measure of how far the vector lies from the mean.

    Vectors that are null or hold null or non-finite entries take no part, nor
    do null ids and vectors of another length than most.  Repeated rows are
    returned each time.  Without variance there are no components and no rows.
    """
    rows = usable(vectors, id_column, vector_column, zero_too=True).select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    fitted = fit_whitening(rows, most)
    kind = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.eigenvalues):
        return rows.sparkSession.createDataFrame([], kind)
    sent, found = for_tasks(rows, fitted), len(fitted.eigenvalues)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = matrix(pa.chunked_array([part.column("vector")]))
                # Python's integers, since squares can exceed 64 bits.
                far = ((x.astype(object) * model.size - np.array(model.sums, object)) ** 2).sum(1)
                each = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), model.size)),
                        pa.array(far[each].tolist(), pa.decimal128(38, 0)),
                        pa.array(model.apply(x).ravel()),
                        pa.array(np.tile(model.explained, len(x))),
                        pa.array(np.full(len(each), model.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(run, kind)
