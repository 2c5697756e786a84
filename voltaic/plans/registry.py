"""Registry jobs: decide sign-ups and vehicle requests, publish new snapshots.

A snapshot is written to a new version folder and published by moving the
table's pointer, so the previous registry stays readable throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import registry
from voltaic.session import new_run_dir
from voltaic.sources.sinks import current_version, write_table, write_version
from voltaic.sources.tables import FleetTables


@dataclass(frozen=True)
class RegistryRun:
    status: str
    snapshot_root: str


def apply_signups(spark: SparkSession, signups: DataFrame, users: DataFrame, run_dir: str) -> RegistryRun:
    """Decide sign-ups, write their status table and publish the new users snapshot."""
    decided_path = write_table(registry.register_users(signups, users), f"{run_dir}/signup_decisions")
    decided = spark.read.parquet(decided_path)
    status = write_table(decided.select("request_id", "seq", "status", "email"), f"{run_dir}/signup_status")
    root = f"{run_dir}/users"
    write_version(registry.users_snapshot(users, decided), root)
    return RegistryRun(status, root)


def apply_vehicle_requests(spark: SparkSession, requests: DataFrame, users: DataFrame, vehicles: DataFrame,
                           run_dir: str) -> RegistryRun:
    """Decide registrations, updates and deletes; write statuses; publish the new registry."""
    posts_path = write_table(registry.register_vehicles(requests, users, vehicles), f"{run_dir}/posts")
    changes_path = write_table(registry.decide_vehicle_changes(requests, users, vehicles), f"{run_dir}/changes")
    posts, changes = spark.read.parquet(posts_path), spark.read.parquet(changes_path)
    status = write_table(
        posts.select("request_id", "seq", F.lit(None).cast("string").alias("vehicle_id"), "status",
                     F.lit("POST").alias("method"))
        .unionByName(changes.select("request_id", "seq", "vehicle_id", "status", "method")),
        f"{run_dir}/vehicle_status")
    root = f"{run_dir}/vehicles"
    write_version(registry.vehicles_snapshot(vehicles, posts, changes), root)
    return RegistryRun(status, root)


LOOKUP_USERS_SQL = """
WITH sent AS (
  SELECT request_id, json_extract_string(body, '$.email') AS email
  FROM signup_requests
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR'
             ELSE false END
), stored AS (
  SELECT email, arg_min(id, id) AS user_id, arg_min(is_active, id) AS is_active FROM users GROUP BY email
)
SELECT s.request_id, st.user_id, st.is_active
FROM sent s LEFT JOIN stored st ON st.email = lower(s.email)
"""

VALIDATE_USERS_SQL = r"""
WITH parsed AS (
  SELECT request_id, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(body) THEN json_type(body, '$.email') END AS email_type,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.email') END AS email,
         CASE WHEN json_valid(body) THEN json_type(body, '$.full_name') END AS name_type,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.full_name') END AS full_name,
         CASE WHEN json_valid(body) THEN json_type(body, '$.password_hash') END AS hash_type
  FROM signup_requests
), errors AS (
  SELECT request_id,
         CASE WHEN NOT is_object THEN ['body']
              ELSE list_sort(list_filter([
                CASE WHEN NOT coalesce(email_type = 'VARCHAR'
                                       AND regexp_full_match(email, '[^@\s]+@[^@\s.]+(\.[^@\s.]+)+'), false)
                     THEN 'email' END,
                CASE WHEN name_type IS NOT NULL AND name_type <> 'NULL'
                          AND NOT coalesce(name_type = 'VARCHAR' AND length(full_name) <= 255, false)
                     THEN 'full_name' END,
                CASE WHEN NOT coalesce(hash_type = 'VARCHAR', false) THEN 'password_hash' END], lambda x: x IS NOT NULL))
         END AS errors
  FROM parsed
)
SELECT request_id, len(errors) = 0 AS valid, errors FROM errors
"""


def validate_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up bodies with the sorted names of broken fields."""
    return registry.validate_users(FleetTables(spark, base_dir).signup_requests)


def register_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-up decisions; also writes the status table and a new users snapshot."""
    t = FleetTables(spark, base_dir)
    run = apply_signups(spark, t.signup_requests, t.users, new_run_dir(spark, "signups"))
    return spark.read.parquet(run.status)


def users_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users registry after all accepted sign-ups, published as a new version."""
    t = FleetTables(spark, base_dir)
    run = apply_signups(spark, t.signup_requests, t.users, new_run_dir(spark, "signups"))
    return spark.read.parquet(current_version(spark, run.snapshot_root))


def lookup_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored user for each sign-up email, found the way login finds it."""
    t = FleetTables(spark, base_dir)
    return registry.signup_lookup(t.signup_requests, t.users)


def validate_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration bodies with the sorted names of broken fields."""
    return registry.validate_vehicles(FleetTables(spark, base_dir).vehicle_requests)


def validate_vehicle_patches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update bodies: fields sent and fields breaking a rule."""
    return registry.validate_vehicle_patches(FleetTables(spark, base_dir).vehicle_requests)


def _vehicle_run(spark: SparkSession, base_dir: str) -> RegistryRun:
    t = FleetTables(spark, base_dir)
    return apply_vehicle_requests(spark, t.vehicle_requests, t.users, t.vehicles,
                                  new_run_dir(spark, "vehicle-requests"))


def register_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration decisions with the stored (upper-cased) VIN of accepted ones; writes the
    status table and a new vehicle snapshot."""
    run = _vehicle_run(spark, base_dir)
    posts = spark.read.parquet(f"{run.snapshot_root.rsplit('/', 1)[0]}/posts")
    return posts.select("request_id", "seq", "status", "vin")


def patch_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every vehicle update, judged in arrival order together with deletes."""
    t = FleetTables(spark, base_dir)
    return (registry.decide_vehicle_changes(t.vehicle_requests, t.users, t.vehicles)
            .where(F.col("method") == "PUT").select("request_id", "seq", "vehicle_id", "status"))


def soft_delete_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every vehicle delete, judged in arrival order together with updates."""
    t = FleetTables(spark, base_dir)
    return (registry.decide_vehicle_changes(t.vehicle_requests, t.users, t.vehicles)
            .where(F.col("method") == "DELETE").select("request_id", "seq", "vehicle_id", "status"))


def vehicles_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vehicle registry after all vehicle requests; writes statuses and a new version."""
    run = _vehicle_run(spark, base_dir)
    return spark.read.parquet(current_version(spark, run.snapshot_root))
