"""Relational database tables over JDBC: whole-table reads and keyed upserts.

A table is read in parallel, split on a numeric or date column when one is
given. An upsert never rewrites the target from Spark: the batch is
written in parallel to a staging table and one MERGE statement, run in a
single transaction by the database, applies it, so a failure leaves the
target unchanged. A database only the job's own process can reach is not
part of this library; callers pass a JDBC URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.operators.history import upsert_last_wins


def scan_database(
    spark: SparkSession,
    url: str | None,
    table: str,
    columns: Sequence[str],
    date_columns: Sequence[str] = (),
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame | None:
    """Read a whole table, keeping ``columns`` and typing ``date_columns``.

    No URL, or a failing read, is the absent outcome (None), distinct from
    an empty table.
    """
    if not url:
        return None
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    try:
        df = reader.load()
        lower = {c.lower(): c for c in df.columns}
        out = df.select(
            *[
                (F.to_date(F.col(lower[c.lower()])) if c in date_columns else F.col(lower[c.lower()])).alias(c)
                for c in columns
            ]
        )
        out.schema  # resolve now, so a missing table or column is reported here
        return out
    except Exception:
        return None


@dataclass
class UpsertOutcome:
    table: str
    rows: int
    ok: bool
    error: str | None = None


def merge_statement(target: str, staging: str, key: Sequence[str], columns: Sequence[str]) -> str:
    """A MERGE that updates matched keys (leaving created_at alone) and
    inserts new keys stamped with the current time."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    update = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    insert_cols = ", ".join([*columns, "created_at"])
    insert_vals = ", ".join([*(f"s.{c}" for c in columns), "CURRENT_TIMESTAMP"])
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    )


def _execute(spark: SparkSession, url: str, statements: Sequence[str], properties: dict) -> None:
    """Run statements in one transaction through the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_database(
    spark: SparkSession,
    batches: Sequence[tuple[DataFrame, str, Sequence[str]]],
    url: str | None,
    properties: dict | None = None,
    best_effort: bool = True,
) -> list[UpsertOutcome]:
    """Insert or update each (batch, table, key) by primary key, all tables in
    one transaction, keeping the first insert time of existing rows.

    Duplicate keys inside a batch are first reduced to the last arrival. An
    empty batch is skipped. Without a URL nothing is written. With
    ``best_effort`` a failure is returned in the outcomes; otherwise it is
    raised.
    """
    props = dict(properties or {})
    if not url:
        return [UpsertOutcome(t, 0, False, "no database configured") for _, t, _ in batches]
    outcomes: list[UpsertOutcome] = []
    statements: list[str] = []
    try:
        for df, table, key in batches:
            order = "ingest_seq" if "ingest_seq" in df.columns else None
            batch = upsert_last_wins(None, df, key, order)
            if batch.isEmpty():
                outcomes.append(UpsertOutcome(table, 0, True, "empty batch skipped"))
                continue
            staging = f"{table}_staging"
            cols = [c for c in batch.columns if c not in ("ingest_seq", "created_at")]
            batch.select(*cols).write.format("jdbc").options(url=url, dbtable=staging, **props).mode("overwrite").save()
            statements.append(merge_statement(table, staging, key, cols))
            outcomes.append(UpsertOutcome(table, batch.count(), True))
        if statements:
            _execute(spark, url, statements, props)
        return outcomes
    except Exception as e:
        if not best_effort:
            raise
        return [UpsertOutcome(t, 0, False, str(e)[:500]) for _, t, _ in batches]
