"""Keys of documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_keys(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``doc_id`` (a key, never null), ``text`` and ``row`` (all columns of a document); whether keys are unique.

    The key is the document's own id. If any id is missing or repeated, a hash of id
    and text takes its place everywhere, so that only equal documents share a key.
    """
    odd = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id is null or rows > 1")
    unique = odd.isEmpty()
    key = F.col("doc_id").cast("long") if unique else F.xxhash64("doc_id", "text")
    return docs.select(key.alias("doc_id"), "text", F.struct("*").alias("row")), unique


# Hash buckets of ids that every task can hold.
BUCKETS = 1 << 17


def bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def without_ids(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is not in ``gone`` (a stored table with that column).

    Only rows that share a bucket with an id to drop are moved to be compared with it.
    The fewer ids go, the fewer texts move.
    """
    near = F.broadcast(gone.select(bucket("doc_id").alias("bucket")).distinct())
    shares = bucket("doc_id") == F.col("bucket")
    return rows.join(near, shares, "left_anti").union(rows.join(near, shares, "left_semi").join(gone, "doc_id", "left_anti"))
