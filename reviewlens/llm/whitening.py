"""Whitening of vectors by the leading eigenvectors of their covariance.

The eigenvectors are found by the Jacobi-Davidson method without ever forming the
covariance: all it asks for are products of the covariance with a few directions,
each a pass over the centred vectors on the executors. The driver holds a small
subspace of directions, takes the best approximations within it (Rayleigh-Ritz),
and widens it by one correction per open component. Corrections solve the
covariance equation, projected off the directions found so far, with a few steps of
MINRES; all open components share each pass. Components whose residual is at the
level of rounding are locked and take no further part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import materialise
from reviewlens.operators.joins import spread

COMPONENTS = 32
INNER_STEPS = 8
OUTER_STEPS = 60
PRECISION = 1e-14  # of a residual, by the largest eigenvalue and the square root of the dimensions
LARGEST_LONG = 9.2e18

Product = Callable[[np.ndarray], np.ndarray]


def _solve(product: Product, shift: np.ndarray, found: np.ndarray, rhs: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for ``(covariance - shift) x = rhs`` off the directions ``found``, all columns at once."""
    def off(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    x, step, step_before = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    before, now = np.zeros_like(rhs), off(rhs)
    size = np.linalg.norm(now, axis=0)
    rest, cos, sin, cos_before, sin_before = size.copy(), np.ones(len(size)), np.zeros(len(size)), np.ones(len(size)), np.zeros(len(size))
    goal, now, link = size * 0.05, now / np.where(size > 0, size, 1), np.zeros(len(size))
    for _ in range(steps):
        # One Lanczos step, then a rotation that keeps the tridiagonal system triangular.
        new = off(product(now) - shift * now) - link * before
        diagonal = np.sum(now * new, axis=0)
        new -= diagonal * now
        next_link = np.linalg.norm(new, axis=0)
        far, near = sin_before * link, cos_before * link
        upper, pivot = cos * near + sin * diagonal, cos * diagonal - sin * near
        length = np.hypot(pivot, next_link)
        length = np.where(length > 0, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, pivot / length, next_link / length
        step_before, step = step, (now - upper * step - far * step_before) / length
        x = x + cos * rest * step
        rest = -sin * rest
        before, now, link = now, new / np.where(next_link > 0, next_link, 1), next_link
        if (np.abs(rest) <= goal).all():
            break
    return off(x)


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` that ``basis`` lacks."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    new = left[:, sizes > 1e-10]
    new = new - basis @ (basis.T @ new)
    return np.linalg.qr(new)[0]


def leading_eigenvectors(product: Product, dims: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix known by its products.

    ``RuntimeError`` if some residual never comes down to rounding.
    """
    most = min(dims, 4 * count)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, min(dims, count + 4))))[0]
    images = product(basis)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    for _ in range(OUTER_STEPS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        open_count = count - len(values)
        vectors = basis @ turn[:, :open_count]
        residuals = images @ turn[:, :open_count] - ritz[:open_count] * vectors
        largest = max(values.max(initial=0), abs(ritz[0]), np.finfo(float).tiny)
        done = np.linalg.norm(residuals, axis=0) <= PRECISION * np.sqrt(dims) * largest
        leading = open_count if done.all() else int(np.argmin(done))  # lock in order, so none is passed over
        if leading:
            locked, values = np.hstack([locked, vectors[:, :leading]]), np.concatenate([values, ritz[:leading]])
            basis, images = basis @ turn[:, leading:], images @ turn[:, leading:]
            vectors, residuals, ritz = vectors[:, leading:], residuals[:, leading:], ritz[leading:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if not leading and basis.shape[1] + locked.shape[1] == dims:
            # The subspace is the whole space: only the products' own rounding is left, so take them anew.
            basis = basis @ turn
            basis = _added(locked, basis)
            images = product(basis)
            continue
        if basis.shape[1] + vectors.shape[1] > most:
            kept = min(basis.shape[1], 2 * (count - len(values)))
            basis, images = (basis, images) if leading else (basis @ turn, images @ turn)
            basis, images = basis[:, :kept], images[:, :kept]
        found = np.hstack([locked, vectors])
        wider = _added(np.hstack([locked, basis]), _solve(product, ritz[:vectors.shape[1]], found, -residuals, INNER_STEPS))
        basis, images = np.hstack([basis, wider]), np.hstack([images, product(wider)])
    raise RuntimeError(f"{count - len(values)} of {count} components did not converge")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Sum over all rows of ``part``, which turns a block of vectors into one array of ``shape``.

    Each task adds up its own blocks, and the tasks' sums are added cell by cell, so
    the driver gets one number per cell however many rows and tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = rows.select(column).mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else float)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(shape)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of ``vectors`` (vec_id, vector) along their leading components, with unit covariance.

    ``vector`` holds whole numbers, so sums are exact in any order. Returns one row per
    vector and component, numbered from 1 by falling variance: vec_id, component, n (the
    vectors in the fit, all of them), deviation (squared distance of ``n * vector`` from
    the sum of all vectors; null beyond the range of a long), whitened, explained (the
    component's share of the variance) and identity_error (the largest difference
    between the covariance of all coordinates and the identity).

    Vectors that are null, empty or hold a null take no part, nor do those whose length
    is not the commonest. Repeated rows count as often as they occur. Directions without
    variance have no coordinates: fewer different vectors give fewer components. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    whole = materialise(spread(whole.where(F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0))), "vectors")
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], schema)
    dims, n = sizes[0]["size"], sizes[0]["count"]
    rows = spread(whole.where(F.size("vector") == dims))
    sums = _total(rows, "vector", lambda x: x.sum(axis=0), (dims,), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # the difference of whole numbers is exact

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            away = centred(x)
            return away.T @ (away @ directions)
        return _total(rows, "vector", part, directions.shape) / n

    trace = float(_total(rows, "vector", lambda x: np.square(centred(x)).sum(axis=0), (dims,)).sum()) / n
    if trace == 0:
        return spark.createDataFrame([], schema)
    values, directions = leading_eigenvectors(product, dims, min(components, dims))
    real = values > values[0] * dims * 1e-13
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * _matrix(batch.column("vector")) - sums
            rough = np.square(away.astype(float)).sum(axis=1)
            deviation = np.square(away).sum(axis=1)
            for i in np.flatnonzero(rough > LARGEST_LONG / 4):
                deviation[i] = min(sum(int(a) ** 2 for a in away[i]), 2 ** 63 - 1)
            found = (away / n) @ scaled
            flat = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(deviation, mask=deviation == 2 ** 63 - 1), "coordinates": flat})

    out = materialise(rows.mapInArrow(project, "vec_id long, deviation long, coordinates array<double>"), "whitened")
    size = len(values)
    mean = _total(out, "coordinates", lambda w: w.sum(axis=0), (size,)) / n
    covariance = _total(out, "coordinates", lambda w: (w - mean).T @ (w - mean), (size, size)) / n
    error = float(np.abs(covariance - np.eye(size)).max())
    shares = F.array(*(F.lit(float(v) / trace) for v in values))
    flat = out.select("vec_id", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
    return flat.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))
