"""Whitening of vectors along the leading eigenvectors of their covariance.

The covariance matrix is never built.  A block Jacobi-Davidson solver asks for its products
with a few vectors at a time, and Spark adds each product up over all rows.  Every round
expands a subspace by approximate solutions of the projected correction equations, found by
a few steps of MINRES, and takes the best eigenpairs in it.  Pairs whose residual has reached
double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import work_table

# Entries are counted in whole steps of 1 / STEPS, which makes sums of them exact.
STEPS = 256
# Steps of MINRES in a correction equation: each is a pass over the rows.
INNER_STEPS = 3
# Residuals up to so many rounding errors of the trace count as none.
ROUNDINGS = 8
_EPS, _TINY = np.finfo(np.float64).eps, np.finfo(np.float64).tiny

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system for every column, all with the same products."""
    size = np.linalg.norm(right, axis=0)
    now, before = right / np.maximum(size, _TINY), np.zeros_like(right)
    way, way_before, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta, rest = size, size
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(0)
        image = image - alpha * now - beta * before
        after = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        pivot = np.maximum(np.hypot(diagonal, after), _TINY)
        upper, top = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, cos, sin_before, sin = cos, diagonal / pivot, sin, after / pivot
        way_before, way = way, (now - top * way_before - upper * way) / pivot
        found = found + cos * rest * way
        rest = -sin * rest
        before, now, beta = now, image / np.maximum(after, _TINY), after
    return found


def _new_directions(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``found`` outside of the orthonormal columns ``known``."""
    for _ in range(2):  # the second pass removes what rounding leaves of the first
        found = found - known @ (known.T @ found)
        found, size, _ = np.linalg.svd(found / np.maximum(np.linalg.norm(found, axis=0), _TINY), full_matrices=False)
        found = found[:, size > 1e-8]
    return found[:, : known.shape[0] - known.shape[1]]


def leading_eigenpairs(apply: Product, size: int, count: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semi-definite operator, and unit eigenvectors.

    ``apply`` multiplies a block of columns; ``trace`` scales the precision asked for.  The start
    is fixed, so equal products give equal results.
    """
    count = min(count, size)
    width, most = min(size, 4 * count), 24 * count
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(size, width)))
    image, values, locked = apply(basis), np.zeros(0), np.zeros((size, 0))
    last = np.full(width, np.inf)
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        kept = most // 2 if len(ritz) > most else len(ritz)
        ritz, turn = ritz[::-1][:kept], turn[:, ::-1][:, :kept]
        basis, image = basis @ turn, image @ turn
        residual = image[:, :width] - basis[:, :width] * ritz[:width]
        residual -= locked @ (locked.T @ residual)
        left = np.linalg.norm(residual, axis=0) / (_EPS * trace)
        # Sums over very many rows may round more: a small residual that no longer falls is done too.
        done = (left <= ROUNDINGS) | ((left <= 1000 * ROUNDINGS) & (left > last[: len(left)] / 2))
        if basis.shape[1] + locked.shape[1] == size:
            done[:] = True  # the subspace is the whole space
        new = min(int(np.cumprod(done).sum()), count - len(values))
        values, locked = np.append(values, ritz[:new]), np.hstack([locked, basis[:, :new]])
        if len(values) == count:
            return values, locked
        last = np.append(left[new:], np.full(width, np.inf))
        basis, image, shift, residual = basis[:, new:], image[:, new:], ritz[new:width], residual[:, new:]
        near = np.hstack([locked, basis[:, : len(shift)]])

        def corrected(x: np.ndarray, near: np.ndarray = near, shift: np.ndarray = shift) -> np.ndarray:
            x = apply(x) - x * shift
            return x - near @ (near.T @ x)

        found = minres(corrected, near @ (near.T @ residual) - residual, INNER_STEPS)
        found = _new_directions(found, np.hstack([locked, basis]))
        if found.shape[1]:
            basis, image = np.hstack([basis, found]), np.hstack([image, apply(found)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _add_up(part: Callable[[np.ndarray], np.ndarray], width: int, kind: pa.DataType):
    """Task that sums ``part`` over its rows; gives one row for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            columns = [pa.array(x.tolist(), kind) for x in total.T]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), *columns], ["dimension", *(f"c{i}" for i in range(width))]
            )

    return run


def _sums(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, exact: bool = False) -> list:
    """Sums over all rows, one list for each dimension; only these reach the driver."""
    kind, name = (pa.decimal128(38), "decimal(38,0)") if exact else (pa.float64(), "double")
    columns = [f"c{i}" for i in range(width)]
    schema = "dimension int, " + ", ".join(f"{c} {name}" for c in columns)
    found = rows.mapInArrow(_add_up(part, width, kind), schema).groupBy("dimension").agg(*(F.sum(c).alias(c) for c in columns))
    return [list(r)[1:] for r in sorted(found.collect())]


def _whole_sums(x: np.ndarray) -> np.ndarray:
    safe = np.abs(x.astype(np.float64)).max(initial=0) * len(x) < 2**62
    return (x if safe else x.astype(object)).sum(0)[:, None]


def _fit(rows: DataFrame, n: int, components: int) -> dict:
    """Sums, components, their variances and shares, and how far whitened rows are from white."""
    sums = [int(r[0]) for r in _sums(rows, _whole_sums, 1, exact=True)]
    centre = np.array([s / n for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - centre
            return x.T @ (x @ block)

        return np.array(_sums(rows, part, block.shape[1])) / n

    trace = sum(r[0] for r in _sums(rows, lambda x: ((x - centre) ** 2).sum(0)[:, None], 1)) / n
    if not trace:
        return {}
    values, axes = leading_eigenpairs(product, len(sums), components, trace)
    real = values > len(sums) * _EPS * trace  # what is left has no variance to scale by
    scaled = axes[:, real] / np.sqrt(values[real])
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(real.sum())).max())
    return {"n": n, "sums": sums, "centre": centre, "scaled": scaled, "explained": values[real] / trace, "error": error}


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact squared distances of ``n`` times each row from the sums; null from 10^38 on."""
    widest = n * float(np.abs(x.astype(np.float64)).max()) + max(map(abs, sums))
    kind = np.int64 if widest**2 * len(sums) < 2**62 else object
    found = ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(1).tolist()
    return [v if v < 10**38 else None for v in found]


def _project(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model["scaled"].shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _matrix(batch.column("x")), batch.num_rows
            each = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model["n"])),
                    pa.array(_deviations(x, model["n"], model["sums"]), pa.decimal128(38)).take(each),
                    pa.array(((x - model["centre"]) @ model["scaled"]).ravel()),
                    pa.array(np.tile(model["explained"], rows)),
                    pa.array(np.full(rows * count, model["error"])),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _whole_steps(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c * STEPS))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors on their leading principal components, scaled to unit variance.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are null or empty, or
    hold a null, NaN or infinite entry, are left out.  Entries are rounded down to steps of 1/256.
    Each distinct vector counts once in means and covariance, so copies don't pull the axes;
    vectors of different lengths are whitened apart from each other.

    Returns one row per vector and component (1 is the one with the most variance): ``vec_id``,
    ``component``, ``n`` (distinct vectors), ``deviation`` (exact squared distance from the mean, in
    steps and times ``n`` squared), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (the largest deviation of the whitened covariance from the
    identity).  Directions without variance can't be scaled and give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    sound = rows.where(finite & (F.size("embedding") > 0)).select("vec_id", _whole_steps(F.col("embedding")).alias("x"))
    found = vectors.sparkSession.createDataFrame([], _SCHEMA)
    with work_table(sound.select("x").distinct(), "distinct-vectors") as fitted:
        for length, n in sorted(fitted.groupBy(F.size("x")).count().collect()):
            model = _fit(fitted.where(F.size("x") == length), n, components)
            if model:
                found = found.union(sound.where(F.size("x") == length).mapInArrow(_project(model), _SCHEMA))
    return found


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """First four whitened components of the ``embeddings`` table in ``folder``.

    ``deviation`` is a long here, and null where it is too large for one.
    """
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
