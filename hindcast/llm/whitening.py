"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are scaled to whole numbers, so that equal ones are found and sums are
exact. Each distinct vector counts once for the mean and the covariance, however
many copies there are. Tasks add up centred products of their own vectors, and
only one matrix, as wide as a vector, reaches the driver. Its leading eigenvectors
go back to all tasks, which project every vector.

Null vectors, those that hold null or non-finite components or any beyond
``LARGEST`` after scaling, and those of another length than most, take no part.
Components without variance cannot be whitened and are left out. Repeated rows
are returned as often as they are there. Without vectors there are no rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm.eigen import EPS, leading_eigen
from hindcast.session import job_dir

LARGEST = 2**31
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_vectors(embeddings: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``values``: every component times ``scale``, rounded down, plus ``shift``."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Comparisons with null or NaN do not hold, so such vectors go as well.
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    good = embeddings.where(fits & (F.size("embedding") > 0))
    return good.select("vec_id", F.transform(scaled, lambda x: F.floor(x) + shift).alias("values"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(block)``, a matrix, over all blocks of vectors.

    Each task adds up its own blocks; rows of the matrix are then added up apart
    from one another, so no task holds more than some rows of all others.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column("values")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": pa.array(list(total))})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if len(batch) else ()):
                totals[line] = totals[line] + sums if line in totals else sums
        if totals:
            yield pa.RecordBatch.from_pydict({"line": pa.array(list(totals), pa.int32()), "sums": pa.array(list(totals.values()))})

    schema = f"line int, sums array<{kind}>"
    lines = vectors.select("values").mapInArrow(within, schema).repartition("line").mapInArrow(between, schema).collect()
    return np.array([r["sums"] for r in sorted(lines, key=lambda r: r["line"])])


def whiten(vectors: DataFrame, k: int = 16) -> DataFrame:
    """Up to ``k`` whitened components of every row of ``vec_id``, ``values`` (array<long>).

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance
    from their mean times n squared (null where it passes a long), ``explained`` the
    component's part of the variance, and ``identity_error`` how far the covariance
    of the whitened vectors is from the identity at most.
    """
    spark = vectors.sparkSession
    length = F.size("values")
    usual = vectors.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    vectors = vectors.where(length == usual["length"])
    path = os.path.join(job_dir(spark, "whitening"), "distinct")
    vectors.select("values").distinct().write.parquet(path)
    fit = spark.read.parquet(path)

    n = fit.count()
    sums = _total(fit, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _total(fit, lambda x: centred(x).T @ centred(x), "double") / n
    values, components = leading_eigen((covariance + covariance.T) / 2, k)
    trace = float(np.trace(covariance))
    keep = values > len(covariance) * EPS * trace
    if not keep.any():
        return spark.createDataFrame([], RESULT)
    explained = values[keep] / trace
    projection = components[:, keep] / np.sqrt(values[keep])
    k = len(explained)

    def products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return white.T @ white

    error = float(np.abs(_total(fit, products, "double") / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("values"))
            apart = n * x - sums
            if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
                deviation = pa.array((apart**2).sum(axis=1))
            else:
                exact = (apart.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), n)),
                    "deviation": deviation.take(pa.array(each)),
                    "whitened": pa.array((centred(x) @ projection).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), error)),
                }
            )

    return vectors.mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))
