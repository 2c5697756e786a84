"""Integrity jobs: key report and enforcement, cascading removal, compaction, removal of resent readings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import integrity
from voltaic.session import new_run_dir
from voltaic.sources.sinks import (compact_telemetry, copy_table, current_version, publish_version, read_telemetry_table,
                                   write_table, write_version)
from voltaic.sources.tables import FleetTables, read_table

CHECK_KEYS_SQL = """
SELECT 'users' AS table_name, 'primary_key' AS rule, id AS key_value, count(*) AS row_count
FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'vehicles', 'primary_key', id, count(*) FROM vehicles GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'telemetry', 'primary_key', id, count(*) FROM telemetry GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'unique_email', lower(email), count(*) FROM users GROUP BY lower(email)
          HAVING count(*) > 1
UNION ALL SELECT 'vehicles', 'unique_vin', upper(vin), count(*) FROM vehicles GROUP BY upper(vin)
          HAVING count(*) > 1
UNION ALL SELECT 'vehicles', 'fk_vehicle_user', user_id, count(*) FROM vehicles
          WHERE user_id NOT IN (SELECT id FROM users) GROUP BY user_id
UNION ALL SELECT 'telemetry', 'fk_telemetry_user', user_id, count(*) FROM telemetry
          WHERE user_id NOT IN (SELECT id FROM users) GROUP BY user_id
UNION ALL SELECT 'telemetry', 'fk_telemetry_vehicle', vehicle_id, count(*) FROM telemetry
          WHERE vehicle_id NOT IN (SELECT id FROM vehicles) GROUP BY vehicle_id
"""

COMPACT_TELEMETRY_SQL = "SELECT * FROM telemetry"


def check_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rule-breaking key values; the report is written as a table."""
    t = FleetTables(spark, base_dir)
    path = write_table(integrity.check_keys(t.users, t.vehicles, t.telemetry),
                       f"{new_run_dir(spark, 'check-keys')}/report")
    return spark.read.parquet(path)


def cascade_delete_tables(spark: SparkSession, t: FleetTables, removed_user_ids: DataFrame) -> DataFrame:
    """Remove users with everything hanging on them; write the three remaining tables.

    Returns per-table counts before and after.
    """
    run_dir = new_run_dir(spark, "cascade")
    kept = integrity.cascade_delete(t.users, t.vehicles, t.telemetry, removed_user_ids)
    after = {}
    for name, df in zip(("users", "vehicles", "telemetry"), kept):
        after[name] = read_table(spark, write_table(df, f"{run_dir}/{name}"), name)
    before = {"users": t.users, "vehicles": t.vehicles, "telemetry": t.telemetry}
    return integrity.cascade_counts(before, after)


def compact_telemetry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite telemetry by event date, sorted by vehicle and time; read the new version back."""
    t = FleetTables(spark, base_dir)
    root = f"{new_run_dir(spark, 'compact')}/telemetry"
    compact_telemetry(t.telemetry, root)
    return read_telemetry_table(spark, current_version(spark, root))


ENFORCE_KEYS_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY lower(email) ORDER BY created_at, id) AS claim FROM users),
loaded_users AS (SELECT id FROM u WHERE claim = 1),
v AS (SELECT *, user_id IN (SELECT id FROM loaded_users) AS has_user FROM vehicles),
claims AS (SELECT *, row_number() OVER (PARTITION BY has_user, upper(vin) ORDER BY created_at, id) AS claim FROM v),
loaded_vehicles AS (SELECT id FROM claims WHERE has_user AND claim = 1),
t AS (SELECT id, count(*) AS n, any_value(user_id) IN (SELECT id FROM loaded_users) AS has_user,
             any_value(vehicle_id) IN (SELECT id FROM loaded_vehicles) AS has_vehicle FROM telemetry GROUP BY id)
SELECT 'users' AS table_name, id, 'duplicate_email' AS reason, 1 AS rejected_rows FROM u WHERE claim > 1
UNION ALL SELECT 'vehicles', id, CASE WHEN has_user THEN 'duplicate_vin' ELSE 'missing_user' END, 1
          FROM claims WHERE claim > 1 OR NOT has_user
UNION ALL SELECT 'telemetry', id, CASE WHEN NOT has_user THEN 'missing_user' WHEN NOT has_vehicle THEN 'missing_vehicle'
                 ELSE 'duplicate_id' END, CASE WHEN has_user AND has_vehicle THEN n - 1 ELSE n END
          FROM t WHERE n > 1 OR NOT has_user OR NOT has_vehicle
"""

REMOVE_RESENT_READINGS_SQL = """
SELECT DISTINCT * FROM telemetry
QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY user_id, vehicle_id, recorded_at, battery_percentage, voltage_v,
    current_a, speed_kph, motor_temperature_c, ambient_temperature_c, distance_km)
"""


def load_with_keys(spark: SparkSession, t: FleetTables, root: str) -> str:
    """Load users, vehicles and telemetry under the key rules; returns the folder of the new version.

    The version holds ``users``, ``vehicles`` and ``telemetry`` as loaded and, below ``rejected``,
    the rows set aside with their reason. The three tables refer to each other, so one pointer
    publishes them together once all are written; earlier versions stay readable.
    """
    version = f"v-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{version}"

    def split(judged: DataFrame, name: str) -> DataFrame:
        judged = spark.read.parquet(write_table(judged, f"{path}/judged/{name}"))
        write_table(judged.where("reason is not null"), f"{path}/rejected/{name}")
        return read_table(spark, write_table(judged.where("reason is null").drop("reason"), f"{path}/{name}"), name)

    users = split(integrity.judge_users(t.users), "users")
    vehicles = split(integrity.judge_vehicles(t.vehicles, users), "vehicles")
    # Written first: by its size Spark can tell that the readings need no shuffle to meet this short list.
    missing = spark.read.parquet(write_table(integrity.missing_references(t.telemetry, users, vehicles), f"{path}/judged/references"))
    readings = spark.read.parquet(write_table(integrity.judge_telemetry(t.telemetry, missing), f"{path}/judged/telemetry"))
    write_table(integrity.rejected_readings(readings), f"{path}/rejected/telemetry")
    copy_table(readings.where("reason is null").drop("reason", "copies"), f"{path}/telemetry", partition_by_date=True)
    publish_version(spark, root, version)
    return path


def enforce_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the exported tables under the key rules; lists what was rejected, by table and id."""
    root = f"{new_run_dir(spark, 'enforce-keys')}/fleet"
    load_with_keys(spark, FleetTables(spark, base_dir), root)
    rejected = f"{current_version(spark, root)}/rejected"
    parts = [spark.read.parquet(f"{rejected}/{name}").select(
        F.lit(name).alias("table_name"), "id", "reason", F.lit(1).cast("long").alias("rejected_rows")) for name in ("users", "vehicles")]
    readings = spark.read.parquet(f"{rejected}/telemetry").select(
        F.lit("telemetry").alias("table_name"), "id", "reason", F.col("copies").alias("rejected_rows"))
    return parts[0].unionByName(parts[1]).unionByName(readings)


def remove_resent_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite telemetry without readings that client retries stored again; reads the new version back."""
    root = f"{new_run_dir(spark, 'without-resent')}/telemetry"
    cleaned = integrity.without_resent_readings(FleetTables(spark, base_dir).telemetry)
    return read_telemetry_table(spark, write_version(cleaned, root, partition_by_date=True))
