"""Exact search for the vectors with the largest inner products.

The score of a vector is a sum over its components, so each component gives a
list of all vectors sorted by what they add. The lists are read from their best
ends in step, without looking up single vectors. What is still unread of a list
adds at most the value where reading stopped, which bounds every score from
above; the best vectors so far bound what a result must reach. Once hardly any
vector can still qualify, reading stops and the scores of those few are
resolved. No result is approximate.

Reading serves many queries at once: a list read from its upper end serves
positive weights, from its lower end negative ones, and the bounds of all
queries are two matrix products. Vectors and queries are dealt out in blocks of
bounded size, and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024
# Parts of the lists read before the bounds are looked at.
DEPTHS = (0.5, 0.75, 0.9, 1.0)
# Reading stops when at most this share of the pairs can still qualify.
FEW = 0.02


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors for each query: query ids, vector ids and scores.

    Ties go to the smaller id. A vector with the query's own id takes no part.
    """
    n, width = vectors.shape
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float32 if largest < 2**24 else np.float64
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    gains, losses = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    from_top, from_bottom = np.empty((n, width), kind), np.empty((n, width), kind)
    columns = np.arange(width)
    own = query_ids[:, None] == ids[None, :]
    reach = np.full(len(queries), -np.inf)
    few = max(4 * k, int(FEW * n))
    for depth in DEPTHS:
        read = max(1, int(np.ceil(depth * n)))
        from_top[:] = ranked[n - read]
        from_top[order[n - read :], columns] = ranked[n - read :]
        from_bottom[:] = ranked[read - 1]
        from_bottom[order[:read], columns] = ranked[:read]
        most = gains @ from_top.T + losses @ from_bottom.T
        most[own] = -np.inf
        if n > k:
            # The scores of any k vectors bound what a result must reach.
            first = np.argpartition(most, n - k, axis=1)[:, n - k :]
            scores = np.einsum("qd,qkd->qk", queries, vectors[first]).astype(float)
            scores[np.take_along_axis(own, first, axis=1)] = -np.inf
            reach = np.maximum(reach, scores.min(axis=1))
        possible = (most >= reach[:, None]) & ~own
        if possible.sum() <= few * len(queries):
            break
    found = []
    for q in range(len(queries)):
        at = np.flatnonzero(possible[q])
        scores = vectors[at] @ queries[q]
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[at[best]], scores[best]))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found))


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of one block, a list of (id, values)."""
    values = column.field("values")
    return column.field("id").to_numpy(), values.flatten().to_numpy().reshape(len(column), -1)


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Deal vectors out by a hash of their id into blocks of about ``size``; also the number of blocks."""
    number = max(1, -(-vectors.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    return vectors.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "values")).alias(name)), number


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``values`` (array<long>, all of one
    length, without nulls). Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id. A query's own id is no match.
    Fewer vectors than ``k`` are all returned; without vectors or queries
    there are no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_rows, vector_rows in zip(batch.column(0), batch.column(1)):
                found = search_block(*_matrix(query_rows.values), *_matrix(vector_rows.values), k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    query_blocks, number = _blocks(queries, QUERY_BLOCK, "queries")
    vector_blocks, _ = _blocks(vectors, VECTOR_BLOCK, "vectors")
    every = vector_blocks.withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
    work = every.join(query_blocks, "queries_block").select("queries", "vectors", "queries_block", "vectors_block")
    # One row is a piece of work; they are spread over all tasks.
    spread = work.repartition("queries_block", "vectors_block").select("queries", "vectors")
    found = spread.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``id`` and whole-number ``values``: each component times ``scale``, rounded down.

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(good & (F.size("embedding") > 0)).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"),
    )


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = scaled_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return best_matches(vectors.where("id % 20 = 0"), vectors)
