"""Whitening of embeddings by spectral divide and conquer.

Spark reduces the vectors to their covariance, a small matrix. The polar factor of the shifted
covariance is +1 on the eigenvectors above the shift and -1 on those below, which gives the
projectors on both invariant subspaces. Splitting each part again leaves single
components. The polar factor comes from the QR-based, dynamically weighted Halley iteration (QDWH),
which needs no inverse and takes at most six or seven steps.

Vectors are quantised to integers, so that equal ones are recognised and sums are exact. Each
different vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.workspace import fresh_dir

SCALE = 256          # steps of the quantised entries in a unit
COMPONENTS = 4
BLOCK_ROWS = 4096
PARTIAL_SUMS = 32    # matrices that reach the driver for each sum, at most
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without an eigenvalue at 0."""
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.norm(np.linalg.pinv(x)), EPS)   # at most the smallest singular value
    eye = np.eye(len(a))
    for _ in range(50):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        stacked = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * stacked[:len(a)] @ stacked[len(a):].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        done = np.linalg.norm(new - x) <= 1e-10 and 1 - low < 1e-8   # the order of convergence is three
        x = new
        if done:
            break
    return x


def split_subspace(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces of larger and of smaller eigenvalues."""
    spread = np.sort(np.diag(a))
    radius = np.linalg.norm(a - np.eye(len(a)) * np.trace(a) / len(a))
    # The mean lies strictly between the extreme eigenvalues; the other shifts serve if it hits one.
    shifts = [np.trace(a) / len(a), np.median(spread), *(np.trace(a) / len(a) + radius * np.array([1e-3, -1e-3, 0.03, -0.03]) / len(a))]
    best = None
    for shift in shifts:
        sign = polar_factor(a - shift * np.eye(len(a)))
        above = round((len(a) + np.trace(sign)) / 2)
        if not 0 < above < len(a):
            continue
        projector = (np.eye(len(a)) + sign) / 2
        order = np.argsort(-np.diag(projector))
        basis = np.linalg.qr(projector[:, order[:above]])[0]
        for _ in range(2):   # subspace iteration with the projector, then its complement
            basis = np.linalg.qr(projector @ basis)[0]
        full = np.linalg.qr(np.hstack([basis, np.eye(len(a)) - basis @ basis.T]))[0]
        upper, lower = full[:, :above], full[:, above:len(a)]
        error = np.linalg.norm(lower.T @ a @ upper)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= 20 * EPS * len(a) * radius:
            break
    if best is None:
        raise ArithmeticError("no shift separates the eigenvalues")
    return best[1], best[2]


def components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    Only the parts that hold wanted components are split further.
    """
    scale = np.linalg.norm(a)
    waiting, values, vectors = [np.eye(len(a))], [], []
    while waiting and len(values) < wanted:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if np.linalg.norm(part - mean * np.eye(len(part))) <= 4 * EPS * scale:   # one eigenvalue: any basis will do
            values += [mean] * len(part)
            vectors += list(basis.T)
        else:
            upper, lower = split_subspace(part)
            waiting += [basis @ lower, basis @ upper]
    order = np.argsort(-np.array(values), kind="stable")[:wanted]
    return np.array(values)[order], np.array(vectors).T.reshape(len(a), -1)[:, order]


def quantised(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are whole vectors of the given width, and floor(256 * entry) for those, within 63 bits."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    entries = vectors.flatten()
    finite = np.isfinite(pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    bad = np.concatenate(([0], np.cumsum(~finite)))
    good = (lengths == width) & (bad[ends] == bad[ends - lengths])
    kept = np.repeat(good, lengths)
    values = pc.fill_null(entries, 0).to_numpy(zero_copy_only=False)[kept].reshape(-1, width)
    return good, np.clip(np.floor(values * SCALE), -2.0**62, 2.0**62).astype(np.int64)


def distinct_vectors(embeddings: DataFrame, column: str, width: int) -> DataFrame:
    """Each different quantised vector once, as bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = quantised(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], ["x"])

    return embeddings.select(column).mapInArrow(encode, "x binary").distinct()


def blocks_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.column(0).slice(start, BLOCK_ROWS)
            yield np.frombuffer(b"".join(rows.to_pylist()), np.int64).reshape(-1, width)


def column_sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for x in blocks_of(batches, width):
            rows += len(x)
            high += (x >> 32).sum(axis=0)   # in two halves, which cannot overflow
            low += (x & 0xFFFFFFFF).sum(axis=0)
        sums = [rows, *((int(h) << 32) + int(v) for h, v in zip(high, low, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, width), pa.int32()), pa.array(sums, pa.decimal128(38, 0))], ["i", "total"])

    parts = vectors.mapInArrow(add, "i int, total decimal(38,0)")
    total = {r.i: int(r.total) for r in parts.groupBy("i").agg(F.sum("total").alias("total")).collect()}
    return total.get(-1, 0), [total.get(i, 0) for i in range(width)]


def matrix_sum(vectors: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray], side: int) -> np.ndarray:
    """Sum over all vectors of a square matrix with ``side`` rows; ``term`` gives that of a block.

    Tasks send one matrix each. These are added up by a few tasks, so that few reach the driver.
    """
    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["m"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(sum((term(x) for x in blocks_of(batches, width)), np.zeros((side, side))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(sum((np.frombuffer(m.as_py()).reshape(side, side) for b in batches for m in b.column(0)), np.zeros((side, side))))

    parts = vectors.mapInArrow(partial, "m binary").repartition(PARTIAL_SUMS).mapInArrow(merge, "m binary")
    return sum((np.frombuffer(r.m).reshape(side, side) for r in parts.collect()), np.zeros((side, side)))


def centred(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """x minus the mean as doubles, and its exact parts: x less the whole part, and the rest over n."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.float64)
    return (x - whole) - rest / n, x - whole, rest


def deviations(offset: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over dimensions of (n * x - S)**2; NULL where it does not fit into 64 bits.

    Integers wrap around, so any sum that fits is exact whatever its terms are.
    """
    rest = np.array([s % n for s in sums], np.int64)
    exact = ((offset * np.int64(n) - rest) ** 2).sum(axis=1)
    size = ((offset * float(n) - rest) ** 2).sum(axis=1)
    return pa.array(exact, mask=size >= 2.0**63)


def whiten(embeddings: DataFrame, count: int = COMPONENTS, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the ``count`` strongest components.

    One row per vector and component: the key, component (from 1, strongest first), n (different vectors in
    the fit), deviation (exact squared distance from the mean, times n squared; NULL beyond 64 bits),
    whitened, explained (the component's part of the variance) and identity_error (how far the covariance
    of the whitened fit vectors is from the identity, at most).

    Vectors that are NULL, or hold NULL or a number that isn't finite, are left out. So are those of
    another length than most (of equally frequent lengths, the greater counts). Repeated rows and
    rows without key are kept, other columns are ignored. A component without variance has whitened
    NULL and explained 0. No vectors give an empty result.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col(key).cast("long").alias("key"), F.col(column).cast("array<double>").alias("vector"))
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    schema = "key long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    width = common.width
    folder = fresh_dir(spark, "whitening")
    distinct_vectors(vectors, "vector", width).write.parquet(f"{folder}/distinct")
    stored = spark.read.parquet(f"{folder}/distinct")
    n, sums = column_sums(stored, width)
    if n == 0:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)

    def scatter(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)[0]
        return c.T @ c

    covariance = matrix_sum(stored, width, scatter, width) / n
    trace = float(np.trace(covariance))
    values, axes = components(covariance, min(count, width))
    varied = values > 8 * EPS * width * trace
    factors = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)

    def whitened_scatter(x: np.ndarray) -> np.ndarray:
        y = centred(x, n, sums)[0] @ axes * factors
        return y.T @ y

    error = np.abs(matrix_sum(stored, width, whitened_scatter, len(values)) / n - np.diag(varied.astype(float)))
    error, explained = float(error.max()), np.where(varied, values / (trace or 1), 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            good, x = quantised(batch.column(1), width)
            y, offset, _ = centred(x, n, sums)
            rows = len(x)
            keys = batch.column(0).filter(pa.array(good))
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays(
                [keys.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                 deviations(offset, n, sums).take(each),
                 pa.array((y @ axes * factors).ravel(), mask=~np.tile(varied, rows)),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                [c.split()[0] for c in schema.split(", ")])

    return vectors.mapInArrow(project, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embeddings table on its four strongest components, whitened."""
    return whiten(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
