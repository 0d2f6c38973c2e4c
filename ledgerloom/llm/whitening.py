"""Whitening of embeddings: projection on the leading principal components, each scaled to variance 1.

Means and covariances are summed in Spark over all vectors; only matrices of the vectors' width
reach the driver, where their leading eigenpairs are found by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import matrix
from ledgerloom.llm.spectrum_slicing import leading_eigenpairs

#: Components become whole numbers: steps of 1/STEPS, moved up by SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Larger components don't fit the sums of whole numbers.
LARGEST = float(2**31)
#: Partial sums that one task adds up first.
FAN_IN = 64


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: sums by dimension, and components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN on components without variance."""
        scale = np.where(self.variances > 1e-12 * self.total_variance, self.variances, np.nan)
        return (x - self.sums / self.n) @ (self.components / np.sqrt(scale)[:, None]).T


def usable(column: str) -> Column:
    """Is a vector neither null nor holding null, non-finite or enormous entries?"""
    return F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))


def grid(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """The vectors in whole steps."""
    return np.floor(STEPS * matrix(batch.column(column), width)).astype(np.int64) + SHIFT


def _sum_of_squares(vectors: DataFrame, width: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of outer products of ``centred`` rows over all vectors, added up in two steps."""

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            c = centred(batch)
            total += c.T @ c
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "v"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(table.column("v").to_pylist(), axis=0)
        return pa.table({"row": table.column("row")[:1], "v": pa.array([total], pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(partial, "row int, v array<double>").withColumn("slice", F.spark_partition_id() % FAN_IN)
    sliced = parts.groupBy("row", "slice").applyInArrow(add, "row int, v array<double>")
    rows = sliced.groupBy("row").applyInArrow(add, "row int, v array<double>").orderBy("row").collect()
    return np.array([r.v for r in rows]) if rows else np.zeros((width, width))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn a whitening from all usable vectors; None if there are none. Shorter vectors end in zeros."""
    vectors = vectors.where(usable(column)).select(column)
    n, width = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    if not n or not width:
        return None
    step = F.floor(F.col("c").cast("double") * STEPS) + SHIFT
    found = {r.i: r.s for r in vectors.select(F.posexplode(column).alias("i", "c")).groupBy("i")
             .agg((F.sum(step) + SHIFT * (F.lit(n) - F.count("*"))).alias("s")).collect()}
    sums = np.array([found[i] for i in range(width)], dtype=np.int64)
    covariance = _sum_of_squares(vectors, width, lambda b: grid(b, column, width) - sums / n) / n
    values, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, values, axes, float(np.trace(covariance)))


def _deviation(x: np.ndarray, fitted: Whitening) -> list[int]:
    """Exact squared distances from the mean, times n squared."""
    d = fitted.n * x - fitted.sums
    if float(np.abs(d).max(initial=0)) ** 2 * d.shape[1] < 2**62:
        return (d * d).sum(1).tolist()
    return [sum(int(e) ** 2 for e in row) for row in d.tolist()]


def whiten(vectors: DataFrame, fitted: Whitening | None, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector.

    Left out are null vectors and those with null or non-finite entries, or entries of 2**31 and more; vectors
    longer than the fitted ones are cut to their width, and shorter ones end in zeros. Returns the id, ``whitened``
    (one number a component, null on those without variance) and ``deviation``, the exact sum of
    ``(n * x - sum)**2``, null beyond 38 digits. Rows may repeat ids or have none. Other columns are ignored.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, whitened array<double>, deviation string"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).select(
            F.col("id").alias(id_column), "whitened", F.col("deviation").cast("decimal(38,0)").alias("deviation"))

    def run(batches):
        for batch in batches:
            x = grid(batch, "v", fitted.width)
            flat = pa.array(fitted.apply(x).ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(fitted.variances))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, flat),
                                              pa.array(map(str, _deviation(x, fitted)), pa.string())], ["id", "whitened", "deviation"])

    rows = vectors.where(usable(column)).select(F.col(id_column).alias("id"), F.col(column).alias("v"))
    return rows.mapInArrow(run, schema).select(F.col("id").alias(id_column), "whitened",
                                               F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, over components with variance."""
    values = lambda batch: np.nan_to_num(matrix(batch.column("whitened"), components))
    rows = whitened.select("whitened")
    means = np.array(rows.agg(*(F.avg(F.coalesce(F.col("whitened")[i], F.lit(0.0))) for i in range(components))).first(), dtype=float)
    covariance = _sum_of_squares(rows, components, lambda b: values(b) - means) / max(1, rows.count())
    alive = np.flatnonzero(np.diag(covariance) > 0)
    return float(np.abs(covariance[np.ix_(alive, alive)] - np.eye(len(alive))).max(initial=0))
