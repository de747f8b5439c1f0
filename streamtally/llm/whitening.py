"""Whitening of embeddings by shifted Cholesky QR.

Entries become integers, so that sums are exact and rows can be centred without rounding.  Each pass reads all centred
rows, divides them by the triangular factors found so far, and adds up one Gram matrix.  The Cholesky factor of that
matrix joins the others; a small shift keeps the factorisation possible where columns depend on each other.  After
three passes the rows are orthonormal, so the singular values and right singular vectors of the product of all factors
are the spreads and axes of the data.  Only sums as wide as one embedding reach the driver, however many rows there are.

- Vectors that are null, empty, or hold a null or non-finite entry are left out.  Repeated vectors all count.
- Directions without any spread give no component, so a table of equal vectors, like an empty one, gives no rows.
- All vectors must have the same length, and entries of at most ``LARGEST``; otherwise the job fails and says so.
- Only the id and vector columns are read, whatever others are called.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import table

SCALE, OFFSET = 1024, 100_000
LARGEST = 1e10
PASSES = 3
SHIFT = 1e-14
FLAT = 1e-12
COMPONENTS = 8


@dataclass
class Centre:
    """The exact mean of ``n`` integer vectors, as their column sums."""

    n: int
    sums: list[int]

    def spread(self, rows: np.ndarray) -> np.ndarray:
        """``n * rows - sums``, exactly; Python's integers are used where 64 bits might overflow."""
        fits = self.n * int(np.abs(rows).max(initial=0)) < 1 << 61
        return self.n * rows.astype(np.int64 if fits else object) - np.array(self.sums, np.int64 if fits else object)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.spread(rows).astype(float) / self.n

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The exact sum of squares of each row of :meth:`spread`."""
        spread = self.spread(rows)
        fits = int(np.abs(spread).max(initial=0)) ** 2 * rows.shape[1] < 1 << 63
        return (spread.astype(np.int64 if fits else object) ** 2).sum(axis=1)


def usable_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is whole and finite."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return df.select(df[id_column].alias("vec_id"), df[vector_column].cast("array<double>").alias("vector")) \
        .filter((F.size("vector") > 0) & finite)


def integer_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of integers ``floor(1024 c) + 100000``."""
    if len(set(vectors.value_lengths().to_pylist())) > 1:
        raise ValueError("embeddings differ in length")
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    if np.abs(entries).max(initial=0) > LARGEST:
        raise ValueError(f"an embedding has an entry beyond {LARGEST:g}")
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def add_up(vectors: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> list:
    """The sum of ``part(rows)`` over all batches of rows, position by position; empty without rows."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = part(integer_rows(batch.column(0))).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = (vectors.select("vector").mapInArrow(parts, f"at long, value {kind}")
            .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)" if kind == "long" else kind)).alias("value")))
    return [row["value"] for row in sorted(sums.collect())]


def find_centre(vectors: DataFrame) -> Centre | None:
    """Row count and column sums of all vectors; None if there are none."""
    found = [int(x) for x in add_up(vectors, "long", lambda rows: np.append(rows.sum(axis=0), len(rows)))]
    return Centre(found[-1], found[:-1]) if found else None


def triangular_factor(vectors: DataFrame, centre: Centre, passes: int = PASSES) -> np.ndarray:
    """The upper triangular ``R`` for which the centred rows are orthonormal rows times ``R``."""
    width = len(centre.sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        q = centre.centred(rows).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q @ q.T

    for _ in range(passes):
        g = np.array(add_up(vectors, "double", gram)).reshape(width, width)
        shift = SHIFT * max(np.trace(g), np.finfo(float).tiny / SHIFT)
        factors.append(np.linalg.cholesky((g + g.T) / 2 + shift * np.eye(width)).T)
    product = np.eye(width)
    for r in factors:
        product = r @ product
    return product


def whiten(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened values of all usable vectors; one row per vector and component, largest variance first.

    ``deviation`` is the exact squared distance from the mean times the squared row count.  ``explained`` is the
    component's share of all variance.  ``identity_error`` is measured on the result: the largest difference between
    its covariance and the identity matrix.
    """
    vectors = usable_vectors(df, id_column, vector_column)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, deviation string, whitened array<double>"
    centre = find_centre(vectors)
    if centre is None:
        axes, shares, error = np.zeros((0, 0)), np.zeros(0), 0.0
        centre = Centre(0, [])
    else:
        _, spreads, turned = np.linalg.svd(triangular_factor(vectors, centre))
        variances = spreads ** 2 / centre.n
        used = np.flatnonzero(variances > FLAT * max(variances[0], FLAT))[:components]
        axes, shares = turned[used].T / np.sqrt(variances[used]), variances[used] / variances.sum()
        square = np.array(add_up(vectors, "double", lambda rows: (w := centre.centred(rows) @ axes).T @ w)).reshape(len(used), len(used))
        error = float(np.abs(square / centre.n - np.eye(len(used))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = integer_rows(batch.column(1))
                values = pa.array(list(centre.centred(rows) @ axes), pa.list_(pa.float64()))
                deviations = pa.array([str(x) for x in centre.deviations(rows).tolist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations, values], ["vec_id", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(x)) for x in shares]).cast("array<double>")
    return vectors.mapInArrow(project, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of all embeddings; deviations beyond 64 bits are null."""
    return whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
