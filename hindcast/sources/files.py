"""File sources and sinks: dated Parquet snapshots, history CSVs, untidy exports.

Paths are always arguments, and nothing a writer finds is overwritten or
deleted. Every write goes to a new version folder; a marker written after
the job commits makes it visible, and readers take the newest committed
version. A rerun therefore replaces its output for every reader, and a
failed write is never read, without removing any earlier file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructField, StructType

ABSENT = None  # the outcome of reading a table that does not exist


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    p, fs = _fs_path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (left as it is when it exists)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


# Versioned tables ----------------------------------------------------------------


def io_versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in list_dir(spark, root) if n.startswith("v=")]
    return sorted(names, key=lambda n: int(n[2:]))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    done = [n for n in io_versions(spark, root) if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return f"{root}/{done[-1]}" if done else None


def new_version_path(spark: SparkSession, root: str) -> str:
    """A version folder under ``root`` that does not exist yet."""
    names = io_versions(spark, root)
    return f"{root}/v={int(names[-1][2:]) + 1 if names else 0}"


def write_version(df: DataFrame, spark: SparkSession, root: str) -> str:
    """Write ``df`` as the next version of a table and return its path.

    A table is never overwritten in place (reading a Parquet path while
    overwriting it loses the data); readers take the newest complete
    version, so a failed write leaves the previous one current.
    """
    path = new_version_path(spark, root)
    df.write.mode("errorifexists").parquet(path)
    return path


# Versioned partitions ------------------------------------------------------------------
#
# Layout: <root>/<column>=<value>/v=<n>/part-*.parquet and an empty marker
# <root>/_committed/v=<n> written after the job that produced version n has
# committed. Readers take, per partition value, the newest committed version.


def _committed(spark: SparkSession, root: str) -> set[int]:
    return {int(n[2:]) for n in list_dir(spark, f"{root}/_committed") if n.startswith("v=")}


def _next_version(spark: SparkSession, root: str) -> int:
    seen = set(_committed(spark, root))
    for part in list_dir(spark, root):
        if "=" in part and not part.startswith("_"):
            seen |= {int(v[2:]) for v in list_dir(spark, f"{root}/{part}") if v.startswith("v=")}
    return max(seen, default=-1) + 1


def write_partition(df: DataFrame, root: str, column: str, value, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of partition ``column=value`` of ``root``."""
    spark = df.sparkSession
    version = _next_version(spark, root)
    path = f"{root}/{column}={value}/v={version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    touch(spark, f"{root}/_committed/v={version}")
    return path


def write_partitions(df: DataFrame, root: str, column: str) -> int:
    """Write every value of ``column`` in ``df`` as a new version, in one job."""
    spark = df.sparkSession
    version = _next_version(spark, root)
    (
        df.withColumn("v", F.lit(version))
        .hint("rebalance", column)
        .write.mode("append")
        .partitionBy(column, "v")
        .parquet(root)
    )
    touch(spark, f"{root}/_committed/v={version}")
    return version


def current_partitions(spark: SparkSession, root: str, column: str, values=None) -> dict[str, str]:
    """Partition value -> folder of its newest committed version.

    One glob lists every version folder of every partition, so the cost
    does not grow with one file-system call per partition.
    """
    done = _committed(spark, root)
    wanted = None if values is None else {str(v) for v in values}
    pattern, fs = _fs_path(spark, f"{root}/{column}=*/v=*")
    found = fs.globStatus(pattern) or []
    best: dict[str, int] = {}
    for status in found:
        path = status.getPath()
        version = str(path.getName())[2:]
        value = str(path.getParent().getName()).split("=", 1)[1]
        if not version.isdigit() or int(version) not in done or (wanted is not None and value not in wanted):
            continue
        best[value] = max(best.get(value, -1), int(version))
    return {value: f"{root}/{column}={value}/v={v}" for value, v in sorted(best.items())}


def read_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    column: str,
    column_type: DataType,
    values=None,
) -> DataFrame:
    """Current rows of the chosen partitions, with the partition column."""
    full = StructType([*schema.fields, StructField(column, column_type), StructField("v", IntegerType())])
    paths = list(current_partitions(spark, root, column, values).values())
    if not paths:
        return spark.createDataFrame([], full).drop("v")
    return spark.read.schema(full).option("basePath", root).parquet(*paths).drop("v")


# Dated snapshots ---------------------------------------------------------------


def write_snapshot(df: DataFrame, root: str, as_of) -> str:
    """Write one run's rows as snapshot ``snapshot_date=<as_of>`` of ``root``.

    A rerun writes a newer version of that date, which readers then take;
    other dates are not touched. Returns the version folder.
    """
    return write_partition(df, root, "snapshot_date", as_of)


def snapshot_folder(spark: SparkSession, root: str, as_of) -> str | None:
    """Folder of the current version of one dated snapshot."""
    return current_partitions(spark, root, "snapshot_date", [as_of]).get(str(as_of))


def read_snapshot(spark: SparkSession, root: str, as_of, schema: StructType) -> DataFrame:
    """Read back one dated snapshot, with its date as a column."""
    return read_partitions(spark, root, schema, "snapshot_date", DateType(), [as_of])


def scan_snapshots(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Union of the current version of every snapshot under ``root``, duplicates kept, in date order.

    The snapshot date is kept as a column so that callers can deduplicate by
    it. No snapshot at all is an error.
    """
    if not current_partitions(spark, root, "snapshot_date"):
        raise FileNotFoundError(f"no snapshot under {root}")
    return read_partitions(spark, root, schema, "snapshot_date", DateType()).orderBy("snapshot_date")


# Month-partitioned tables ---------------------------------------------------------


def read_months(spark: SparkSession, root: str, schema: StructType, months=None) -> DataFrame:
    """The current rows of a month-partitioned table (optionally some months)."""
    return read_partitions(spark, root, schema, "month", DateType(), months).drop("month")


def upsert_months(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key,
    month_of,
    order: str | None = "ingest_seq",
    batch_unique: bool = False,
) -> list[str]:
    """Fold ``batch`` into a table stored as versioned folders per month.

    Only the months the batch touches are read and rewritten, all in one
    job, as a new version (the latest arrival per key wins, whole rows;
    without ``order`` the batch row wins). Untouched months keep their
    folders. The month list of one batch is a handful of dates. With
    ``batch_unique`` (one row per key already) and nothing stored for those
    months, the batch is written as it is, without a shuffle. Returns the
    months written.
    """
    from hindcast.operators.history import upsert_last_wins

    months = sorted(str(r[0]) for r in batch.select(month_of).distinct().collect())
    if not months:
        return []
    current = current_partitions(spark, root, "month", months)
    old = spark.read.schema(batch.schema).parquet(*current.values()) if current else None
    if old is None and batch_unique:
        merged = batch
    else:
        merged = upsert_last_wins(old, batch, key, order, batch_first=False)
    write_partitions(merged.withColumn("month", month_of), root, "month")
    return months


# CSV ------------------------------------------------------------------------


def export_sorted_csv(df: DataFrame, path: str, sort: Sequence[str]) -> str:
    """Export ``df`` as CSV text with a header, in ascending order of the sort
    columns present, nulls last; dates as yyyy-mm-dd, null as an empty cell.

    The export is written in parallel: rows are rendered as CSV lines,
    range-partitioned on the sort key and sorted within each part, and the
    header line sorts before every row, so it opens the first part only.
    The part files, taken in name order, are one CSV file (concatenate them,
    or let HDFS join them without copying); no task handles the whole
    export. Returns the new version folder under ``path``.
    """
    path = new_version_path(df.sparkSession, path)
    cols = df.columns
    out = df
    for name, dtype in df.dtypes:
        if dtype == "date":
            out = out.withColumn(name, F.date_format(name, "yyyy-MM-dd"))
    lines = out.select(
        F.lit(1).alias("_part"),
        *[F.col(c) for c in sort if c in cols],
        F.to_csv(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("value"),
    )
    header = df.sparkSession.createDataFrame([(",".join(cols),)], "value string").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(dict(out.dtypes)[c]).alias(c) for c in sort if c in cols], "value"
    )
    keys = [F.asc("_part"), *[F.asc_nulls_last(c) for c in sort if c in cols]]
    header.unionByName(lines).orderBy(*keys).select("value").write.mode("errorifexists").text(path)
    return path


def read_exported_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export written by ``export_sorted_csv`` back as text cells.

    Lines are numbered in file order (header excluded) and each line is
    parsed with the CSV rules into string columns; empty cells stay empty.
    """
    numbered = number_lines(spark.read.text(path))
    schema = ", ".join(f"`{c}` string" for c in columns)
    body = numbered.filter(F.col("line_no") > 1)
    parsed = body.select(
        (F.col("line_no") - 1).alias("line_no"),
        F.from_csv("value", schema, {"nullValue": "\u0000", "emptyValue": ""}).alias("_r"),
    )
    return parsed.select("line_no", *[F.coalesce(F.col(f"_r.`{c}`"), F.lit("")).alias(c) for c in columns])


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: the position of each row in its files, counting from 1.

    Rows are ordered by part number, file name, block offset and position within the
    block. Counts per block are a small table; their running totals give
    each block's first number, joined back without moving the rows' data
    more than one shuffle.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")  # from 100,000 on, names sort differently
    w = Window.orderBy(part, "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file block: the window over them is small.
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    j = tagged.join(blocks.select("_file", "_block", "_first", "_offset"), ["_file", "_block"])
    line = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return j.withColumn("line_no", line.cast("bigint")).drop("_file", "_block", "_row", "_first", "_offset")


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None, multiline: bool = False) -> DataFrame:
    """Read CSV with a header into string columns bound by header name."""
    r = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("nullValue", None)
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
    )
    df = r.csv(path)
    if columns is None:
        return df
    have = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in have else F.lit(None).cast("string").alias(c) for c in columns])


def scan_history_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Read a stored history CSV by header name and type its columns.

    Columns bind by name whatever their order in the file; dates must be
    yyyy-mm-dd. A missing file is the absent outcome (None), not an empty
    table.
    """
    if not path_exists(spark, path):
        return ABSENT
    text = read_csv_text(spark, path, schema.fieldNames())
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            cols.append(F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date")).alias(f.name))
        elif isinstance(f.dataType, IntegerType):
            cols.append(c.try_cast("int").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


def scan_lenient_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an untidy CSV export into trimmed string columns.

    Handles a byte-order mark, CRLF line ends, doubled quotes and quoted
    newlines (so each file is read whole, in one task per file), short rows
    (missing cells become empty) and long rows (extra cells are ignored).
    Rows whose cells are all empty are dropped; rows keep file order. Line
    breaks inside a quoted cell stay as they are.
    """
    from hindcast.functions.columns import unicode_trim

    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # A byte-order mark may survive in the first header name.
    renamed = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    have = set(renamed.columns)
    cells = [
        F.coalesce(unicode_trim(F.col(f"`{c}`")), F.lit("")).alias(c) if c in have else F.lit("").alias(c)
        for c in columns
    ]
    out = renamed.select(*cells)
    any_cell = F.lit(False)
    for c in columns:
        any_cell = any_cell | (F.col(c) != "")
    return out.filter(any_cell)
