"""A growing store of dated snapshots that stays quick to read.

::

    <root>/data/month=2029-06-01/part=<token>/*.parquet    rows, with their snapshot_date
    <root>/lists/v=<n>/*.parquet                           which file holds which snapshot

A write adds a part to the months it touches and then a new list. Readers follow the
newest complete list alone: they see the store before or after a write, never a
mixture, and files of a failed write are in no list. Neither writing nor reading
lists the folders of other months. One writer at a time may work on a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hindcast.sources import files as io


def current_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest list in snapshot order, or None.

    One row per snapshot and file: ``month``, ``snapshot_date``, ``part``, ``file``, ``rows_count``.
    """
    path = io.latest_version(spark, f"{root}/lists")
    return spark.read.parquet(path).orderBy("snapshot_date", "file") if path else None


def store_snapshots(rows: DataFrame, root: str, dates: Sequence = ()) -> None:
    """Add the snapshots in ``rows``, told apart by ``snapshot_date``; stored ones of these dates are replaced.

    ``dates`` names snapshots that are replaced even if ``rows`` holds nothing for them.
    """
    spark, part, data = rows.sparkSession, f"p{uuid.uuid4().hex}", f"{root}/data"
    dated = rows.withColumns({"month": F.trunc("snapshot_date", "month"), "part": F.lit(part)})
    by_month = dated.hint("rebalance", "month").sortWithinPartitions("month", "part", "snapshot_date")
    by_month.write.mode("append").partitionBy("month", "part").parquet(data)

    folders = io.matching_paths(spark, f"{data}/month=*/part={part}")
    lists = []
    if folders:
        written = spark.read.option("basePath", data).parquet(*folders)
        file = F.col("_metadata.file_path").alias("file")
        lists.append(written.groupBy("month", "snapshot_date", "part", file).agg(F.count(F.lit(1)).alias("rows_count")))
    before = current_files(spark, root)
    if before is not None:
        kept = before.filter(~F.col("snapshot_date").isin(*dates)) if dates else before
        lists.append(kept.join(lists[0], "snapshot_date", "left_anti").select(before.columns) if folders else kept)
    if lists:
        io.write_version(lists[0].unionByName(lists[1]) if len(lists) > 1 else lists[0], spark, f"{root}/lists")


def read_snapshots(spark: SparkSession, root: str, schema: StructType, months: Sequence | None = None) -> DataFrame:
    """Rows of all current snapshots (or those of some months), duplicates kept, with their ``snapshot_date``.

    No snapshot at all is an error. Only the names of the files pass through the driver.
    """
    current = current_files(spark, root)
    if current is not None and months is not None:
        current = current.filter(F.col("month").isin(*months))
    files = [] if current is None else [r.file for r in current.select("file").distinct().collect()]
    if not files:
        raise FileNotFoundError(f"no snapshot under {root}")
    full = StructType(
        [*schema.fields, StructField("snapshot_date", DateType()), StructField("month", DateType()), StructField("part", StringType())]
    )
    rows = spark.read.schema(full).option("basePath", f"{root}/data").parquet(*files)
    # A file may also hold snapshots that have been replaced since.
    held = current.select("snapshot_date", "part").distinct()
    return rows.join(held, ["snapshot_date", "part"], "left_semi").select(*schema.fieldNames(), "snapshot_date")


def compact_snapshots(spark: SparkSession, root: str, schema: StructType) -> list:
    """Fold the snapshots of every month that lies in several parts into one; returns these months.

    A month that is one part already is left alone, so compacting again changes nothing.
    """
    current = current_files(spark, root)
    if current is None:
        return []
    parts = current.groupBy("month").agg(F.count_distinct("part").alias("parts"))
    months = sorted(r.month for r in parts.filter("parts > 1").collect())
    if months:
        store_snapshots(read_snapshots(spark, root, schema, months), root)
    return months


def months_stored(snapshots: DataFrame) -> DataFrame:
    """What a store holds, counted from its rows: one row per month with a snapshot."""
    return snapshots.groupBy(F.trunc("snapshot_date", "month").alias("landed_month")).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("snapshots_count"),
        F.count(F.lit(1)).alias("rows_count"),
    )
