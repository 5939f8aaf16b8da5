"""Whitens embeddings: uncorrelated components of equal variance.

Entries are put on a grid of 1/64 and become whole numbers, so that equal
vectors are found exactly and each counts once in the fit.  The leading
eigenvectors of the fit's covariance come from Chebyshev-filtered subspace
iteration.  Spark multiplies the covariance with a thin block of vectors, one
pass over the centred rows at a time; a polynomial of it, built by a three-term
recurrence, damps the unwanted end of the spectrum.  QR and a Rayleigh-Ritz
step then turn the block towards the eigenvectors, until what they leave over
is within rounding.  The covariance itself is never formed, and the driver
holds only blocks of dimensions x ``BLOCK`` numbers.

Vectors that are null or hold null, NaN or infinite entries are left out.
Shorter vectors count as padded with zeros.  Entries beyond +-2**40 count as that.
Repeated rows are whitened one by one.  Components without variance have no
whitened value, so one vector, or none, gives no components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.session import work_folder
from clicktide.worker import ship_by_value

ship_by_value(__name__)

GRID = 64
SHIFT = 1_000_000
LIMIT = 2.0**40
COMPONENTS = 16
#: Vectors multiplied at a time; those beyond the wanted ones speed up convergence.
BLOCK = 48
#: Passes between two Rayleigh-Ritz steps.
DEGREE = 15
#: What an eigenvector may leave over, relative to the largest eigenvalue.
TOLERANCE = 1e-13
MAX_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """A fit over ``n`` different vectors: per-dimension ``sums``, ``components`` in columns and their ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean; whole numbers are subtracted first, so nothing is rounded away."""
        near = self.sums // max(self.n, 1)
        return (x - near) - (self.sums - self.n * near) / max(self.n, 1)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)**2 per row, exact; None where it takes over 64 bits."""
        apart = [self.n * int(m) for m in np.abs(x - self.sums // self.n).max(axis=0, initial=0) + 1]
        if sum(a * a for a in apart) < 1 << 63:
            apart = self.n * x - self.sums
            return np.einsum("ij,ij->i", apart, apart).tolist()
        sums = self.sums.tolist()
        exact = [sum((self.n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
        return [e if e < 1 << 63 else None for e in exact]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def grid_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """id and x (whole numbers, as bytes of 64-bit integers) of every row with a finite vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                np.floor(GRID * np.clip(np.array(v, np.float64), -LIMIT, LIMIT)).astype(np.int64) + SHIFT
                for v in batch["v"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x.tobytes() for x in made], pa.binary())], ["id", "x"])

    v = F.col("v")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("v"))
    kind = vectors.schema[id_column].dataType.simpleString()
    return rows.where(v.isNotNull() & finite).mapInArrow(run, f"id {kind}, x binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a batch as one matrix, padded to ``size`` columns."""
    padding = np.full(size, SHIFT, np.int64).tobytes()
    data = b"".join([x + padding[len(x) :] for x in column.to_pylist()])
    return np.frombuffer(data, np.int64).reshape(len(column), size)


def _added(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of`` over all batches of ``rows``; of many tasks, some add up the others' sums first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed([of(_matrix(batch["x"], size)) for batch in batches if len(batch)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed([np.frombuffer(b, kind) for batch in batches for b in batch["part"].to_pylist() if b])

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        data = sum(parts[1:], parts[0]).tobytes() if parts else b""
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["part"])

    zero = of(np.full((1, size), SHIFT, np.int64))
    kind, tasks = zero.dtype, rows.rdd.getNumPartitions()
    parts = rows.select("x").mapInArrow(run, "part binary")
    if tasks > 256:
        parts = parts.repartition(math.isqrt(tasks)).mapInArrow(merge, "part binary")
    found = [np.frombuffer(r.part, kind).reshape(zero.shape) for r in parts.collect() if r.part]
    return sum(found, np.zeros_like(zero))


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int = BLOCK, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, and their unit eigenvectors in columns.

    ``multiply`` gives the product of the covariance and a block of columns.
    """
    wanted = min(wanted, size)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, max(block, 2 * wanted)))))[0]
    best = math.inf
    for _ in range(MAX_ROUNDS):
        product = multiply(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        left = np.linalg.norm((product - q * values)[:, :wanted], axis=0).max() / max(values[0], 1e-300)
        # Once within a few roundings, another round can't improve it.
        if values[0] <= 0 or left <= TOLERANCE or (left <= 100 * TOLERANCE and left > best / 2):
            return values[:wanted], q[:, :wanted]
        best = min(best, left)
        # T_DEGREE on [0, smallest value of the block], scaled to 1 at the largest eigenvalue.
        centre = half = max(values[-1], values[0] * 1e-12) / 2
        first = half / (values[0] - centre)
        scale, before, now = first, q, (product - centre * q) * (first / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, 2 * following / half * (multiply(now) - centre * now) - scale * following * before
            scale = following
        q = np.linalg.qr(now / np.maximum(np.linalg.norm(now, axis=0), 1e-300))[0]
    raise ArithmeticError(f"eigenvectors leave {best:.1e} of the largest eigenvalue after {MAX_ROUNDS} rounds")


def fit(rows: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """The whitening of ``rows`` (x, from ``grid_vectors``), and how far its result is from uncorrelated.

    That is the largest absolute entry of the whitened vectors' covariance minus
    the identity.
    """
    spark = rows.sparkSession
    folder = work_folder(spark, "different-vectors")
    rows.select("x").distinct().write.parquet(folder)
    different = spark.read.parquet(folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, longest = different.agg(F.count("*"), F.max(F.octet_length("x"))).first()
        size = (longest or 0) // 8
        if not size:
            return Whitening(n, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
        sums = _added(different, size, lambda x: (x - SHIFT).sum(axis=0)) + n * SHIFT
        plain = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        total = float(_added(different, size, lambda x: np.square(plain.centred(x)).sum(axis=0)).sum() / n)

        def multiply(block: np.ndarray) -> np.ndarray:
            def product(x: np.ndarray) -> np.ndarray:
                centred = plain.centred(x)
                return centred.T @ (centred @ block)

            return _added(different, size, product) / n

        values, vectors = leading_eigenvectors(multiply, size, components)
        real = values > 1e-10 * values[0] if total > 0 else np.zeros(len(values), bool)
        made = Whitening(n, sums, vectors[:, real], values[real], total)
        if not real.any():
            return made, 0.0

        def moments(x: np.ndarray) -> np.ndarray:
            white = made.whitened(x)
            return np.vstack([white.T @ white, white.sum(axis=0)])

        found = _added(different, size, moments) / n
        error = found[:-1] - np.outer(found[-1], found[-1]) - np.eye(real.sum())
        return made, float(np.abs(error).max())
    finally:
        different.unpersist()


def whiten(vectors: DataFrame, id_column: str, column: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """id, deviation and whitened (an array, largest variance first) per finite vector; the fit; its error."""
    rows = grid_vectors(vectors, id_column, column)
    made, error = fit(rows, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], len(made.sums))
            whitened = pa.array(list(made.whitened(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(made.deviation(x), pa.int64()), whitened], ["id", "deviation", "whitened"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>"), made, error


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened, one row per vector and component."""
    rows, made, error = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    share = [float(v) / made.total_variance for v in made.variances]
    exploded = rows.select("id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
    return exploded.select(
        F.col("id").alias("vec_id"),
        (F.col("nth") + 1).alias("component"),
        F.lit(made.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        (F.get(F.lit(share), "nth") if share else F.lit(None).cast("double")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
