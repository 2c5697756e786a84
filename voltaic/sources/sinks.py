"""Writing tables: appends, versioned snapshots and compaction.

Parquet folders have no transactions, so every table change here is either one
Spark write job (whose commit publishes all files at once) or a new folder that
readers switch to through a small pointer file written after the folder is
complete. Nothing here deletes a folder it was given.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.schemas import TELEMETRY_COLUMNS, schema_of

DATE_COLUMN = "recorded_date"
POINTER_FILE = "_CURRENT"


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of ``recorded_at``, the telemetry partition column."""
    return df.withColumn(DATE_COLUMN, utc_date("recorded_at"))


def by_event_date(df: DataFrame) -> DataFrame:
    """Add the event date and group rows by it before a partitioned write.

    The REBALANCE hint lets adaptive execution merge small date groups and split
    a heavy date into several tasks, so each date folder gets few, reasonably
    sized files instead of one small file per writing task.
    """
    return with_event_date(df).hint("rebalance", DATE_COLUMN)


def append_telemetry(rows: DataFrame, table_path: str) -> None:
    """Append readings to a telemetry table folder partitioned by UTC event date.

    One write job, so the new files become visible together when it commits.
    """
    (by_event_date(rows.select(*TELEMETRY_COLUMNS))
     .write.mode("append").partitionBy(DATE_COLUMN).parquet(table_path))


def read_telemetry_table(spark: SparkSession, table_path: str, dates: list | None = None) -> DataFrame:
    """Read a date-partitioned telemetry folder this library wrote, with the declared schema.

    With ``dates``, only the folders of these UTC event dates are read.
    """
    names = schema_of("telemetry").fieldNames()
    with_date = schema_of("telemetry").add(DATE_COLUMN, "date")
    rows = spark.read.schema(with_date).parquet(table_path)
    return (rows if dates is None else rows.where(F.col(DATE_COLUMN).isin(dates))).select(*names)


def copy_table(df: DataFrame, path: str, partition_by_date: bool = False) -> str:
    """Write ``df`` as a new Parquet folder (never into an existing one)."""
    writer = (by_event_date(df) if partition_by_date else df).write.mode("errorifexists")
    if partition_by_date:
        writer = writer.partitionBy(DATE_COLUMN)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Write a side table (status, report, quarantine) to a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_version(spark: SparkSession, table_root: str, version: str) -> None:
    """Point ``table_root`` at a complete version folder.

    Each publish adds a new pointer file named by time (written under a
    temporary name, then renamed), and readers take the newest one, so they see
    the old version or the new one, never a half-written table. No file is
    overwritten or removed.
    """
    fs, root = _fs(spark, table_root)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(root, f".{POINTER_FILE}-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    target = jvm.org.apache.hadoop.fs.Path(root, f"{POINTER_FILE}.{time.time_ns():020d}.{uuid.uuid4().hex[:8]}")
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {version} under {table_root}")


def current_version(spark: SparkSession, table_root: str) -> str:
    """Folder of the version a table root currently points at (its newest pointer)."""
    fs, root = _fs(spark, table_root)
    jvm = spark.sparkContext._jvm
    names = sorted(st.getPath().getName() for st in fs.listStatus(root)
                   if st.getPath().getName().startswith(f"{POINTER_FILE}."))
    if not names:
        raise FileNotFoundError(f"no published version under {table_root}")
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, names[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    name = reader.readLine()
    reader.close()
    return f"{table_root.rstrip('/')}/{name}"


def write_version(df: DataFrame, table_root: str, partition_by_date: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and publish it.

    The previous version stays readable; only the pointer moves.
    """
    name = f"v-{uuid.uuid4().hex[:12]}"
    copy_table(df, f"{table_root.rstrip('/')}/{name}", partition_by_date)
    publish_version(df.sparkSession, table_root, name)
    return f"{table_root.rstrip('/')}/{name}"


def compact_telemetry(telemetry: DataFrame, table_root: str, target_file_rows: int = 2_000_000) -> str:
    """Rewrite telemetry by UTC event date, each date's files sorted by vehicle and time.

    Rows are range-partitioned on (date, vehicle, time), so one busy vehicle is
    split over several files instead of landing in one task, and each file holds
    a narrow vehicle range that Parquet min/max statistics can skip. The new
    version is published only after it is completely written.
    """
    n_rows = telemetry.count()
    n_parts = max(1, -(-n_rows // target_file_rows))
    laid_out = (with_event_date(telemetry)
                .repartitionByRange(n_parts, DATE_COLUMN, "vehicle_id", "recorded_at")
                .sortWithinPartitions(DATE_COLUMN, "vehicle_id", "recorded_at"))
    name = f"v-{uuid.uuid4().hex[:12]}"
    path = f"{table_root.rstrip('/')}/{name}"
    laid_out.write.mode("errorifexists").partitionBy(DATE_COLUMN).parquet(path)
    publish_version(telemetry.sparkSession, table_root, name)
    return path

