"""Typed reads of the stored tables, request logs and training CSV files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import FEATURES, TARGET, schema_of


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared column types."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Nullability is not part of the contract of a Parquet column.
    return a.simpleString() == b.simpleString()


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema, binding columns by name.

    The file footers are checked first: a missing column or a column of another
    type stops the job instead of being cast silently. Extra columns are dropped.
    """
    declared = schema_of(table)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"{f.name}: missing")
        elif not _same_type(found[f.name], f.dataType):
            problems.append(f"{f.name}: {found[f.name].simpleString()} instead of "
                            f"{f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table} at {path} does not match its declared schema: "
                             + "; ".join(problems))
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored telemetry table with its declared types and nothing else."""
    return read_table(spark, path, "telemetry")


class FleetTables:
    """The fleet's tables under one folder, one ``<name>.parquet`` per table, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def vehicles(self) -> DataFrame:
        return self.read("vehicles")

    @cached_property
    def telemetry(self) -> DataFrame:
        return self.read("telemetry")

    @cached_property
    def telemetry_requests(self) -> DataFrame:
        return self.read("telemetry_requests")

    @cached_property
    def telemetry_reads(self) -> DataFrame:
        return self.read("telemetry_reads")

    @cached_property
    def signup_requests(self) -> DataFrame:
        return self.read("signup_requests")

    @cached_property
    def vehicle_requests(self) -> DataFrame:
        return self.read("vehicle_requests")

    @cached_property
    def health_samples(self) -> DataFrame:
        return self.read("health_samples")


class MissingColumns(ValueError):
    """A training file lacks required columns."""


TRAINING_COLUMNS = (*FEATURES, TARGET)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training CSV by header names, in any column order.

    All fields are read as text and cast by name, so a file with reordered
    columns is never bound by position. Extra columns are ignored; an ``id``
    column is kept when present. When required columns are missing the job
    fails with one error naming all of them, features first, then the target.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("enforceSchema", "false").option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    missing = [c for c in TRAINING_COLUMNS if c not in present]
    if missing:
        raise MissingColumns("Missing required columns: " + ", ".join(missing))
    id_col = F.col("id").cast("string") if "id" in present else F.lit(None).cast("string")
    return raw.select(id_col.alias("id"),
                      *[F.col(c).try_cast("double").alias(c) for c in TRAINING_COLUMNS])
