"""Readers for the landed feeds: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hindcast.schemas import FEEDS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a feed by name with its declared schema.

    Columns are selected by name, so the scan reads only the declared
    columns, and later projections prune further at the Parquet reader.
    """
    schema = FEEDS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


class Tables:
    """Lazy access to the feeds of one folder: ``Tables(spark, d).forecast_feed``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
