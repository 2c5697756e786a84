"""Read-side jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import access, reads
from voltaic.sources.tables import FleetTables, scan_table

# Reference SQL (DuckDB dialect) for the flagship read, over views named after the tables.
RECENT_TELEMETRY_SQL = """
WITH reachable AS (
  SELECT v.id AS vehicle_id, v.user_id
  FROM vehicles v JOIN users u ON u.id = v.user_id AND u.is_active
  WHERE v.is_active
), ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.vehicle_id, t.user_id
                                 ORDER BY t.recorded_at DESC, t.ingested_at DESC, t.id DESC) AS rank
  FROM telemetry t SEMI JOIN reachable r ON r.vehicle_id = t.vehicle_id AND r.user_id = t.user_id
)
SELECT user_id, vehicle_id, CAST(rank AS INTEGER) AS rank, id,
       CAST(battery_percentage AS DOUBLE) AS battery_percentage, CAST(voltage_v AS DOUBLE) AS voltage_v,
       CAST(current_a AS DOUBLE) AS current_a, CAST(speed_kph AS DOUBLE) AS speed_kph,
       CAST(motor_temperature_c AS DOUBLE) AS motor_temperature_c,
       CAST(ambient_temperature_c AS DOUBLE) AS ambient_temperature_c,
       CAST(distance_km AS DOUBLE) AS distance_km, recorded_at, ingested_at
FROM ranked WHERE rank <= 50
"""

PUBLIC_TELEMETRY_SQL = """
SELECT id, user_id, vehicle_id,
       CAST(battery_percentage AS DOUBLE) AS battery_percentage, CAST(voltage_v AS DOUBLE) AS voltage_v,
       CAST(current_a AS DOUBLE) AS current_a, CAST(speed_kph AS DOUBLE) AS speed_kph,
       CAST(motor_temperature_c AS DOUBLE) AS motor_temperature_c,
       CAST(ambient_temperature_c AS DOUBLE) AS ambient_temperature_c,
       CAST(distance_km AS DOUBLE) AS distance_km, recorded_at, ingested_at
FROM telemetry
"""

SCAN_TABLE_SQL = "SELECT * FROM telemetry"

ME_PROFILES_SQL = """
SELECT id, email, full_name, is_active, created_at, updated_at FROM users WHERE is_active
"""

LIST_VEHICLES_SQL = """
SELECT v.user_id,
       CAST(row_number() OVER (PARTITION BY v.user_id ORDER BY v.created_at DESC, v.id DESC) AS INTEGER) AS rank,
       v.id, v.vin, v.nickname, v.make, v.model, v.year,
       CAST(v.battery_capacity_kwh AS DOUBLE) AS battery_capacity_kwh,
       CAST(v.odometer_km AS DOUBLE) AS odometer_km, v.is_active, v.created_at, v.updated_at
FROM vehicles v JOIN users u ON u.id = v.user_id AND u.is_active
WHERE v.is_active
"""

VEHICLE_TOTALS_SQL = """
SELECT u.id AS user_id, count(v.id) AS total,
       coalesce(list(v.id ORDER BY v.created_at DESC, v.id DESC) FILTER (WHERE v.id IS NOT NULL),
                []::VARCHAR[]) AS vehicle_ids
FROM users u LEFT JOIN vehicles v ON v.user_id = u.id AND v.is_active
WHERE u.is_active
GROUP BY u.id
"""

ACTIVE_USER_GATE_SQL = """
WITH calls AS (
  SELECT 'telemetry_requests' AS request_log, request_id, user_id FROM telemetry_requests
  UNION ALL SELECT 'telemetry_reads', request_id, user_id FROM telemetry_reads
  UNION ALL SELECT 'vehicle_requests', request_id, user_id FROM vehicle_requests
)
SELECT c.request_log, c.request_id,
       coalesce(EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id AND u.is_active), false) AS admitted
FROM calls c
"""

OWNED_VEHICLE_GATE_SQL = """
WITH calls AS (
  SELECT 'telemetry_requests' AS request_log, request_id, user_id, vehicle_id FROM telemetry_requests
  UNION ALL SELECT 'telemetry_reads', request_id, user_id, vehicle_id FROM telemetry_reads
  UNION ALL SELECT 'vehicle_requests', request_id, user_id, vehicle_id FROM vehicle_requests
            WHERE method IN ('PUT', 'DELETE')
)
SELECT c.request_log, c.request_id,
       EXISTS (SELECT 1 FROM vehicles v WHERE v.id = c.vehicle_id AND v.user_id = c.user_id
               AND v.is_active) AS admitted
FROM calls c
WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id AND u.is_active)
"""

TELEMETRY_READ_STATUS_SQL = """
WITH checked AS (
  SELECT r.request_id, r.seq, r.limit_param,
         EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id AND u.is_active) AS caller_ok,
         EXISTS (SELECT 1 FROM vehicles v WHERE v.id = r.vehicle_id AND v.user_id = r.user_id
                 AND v.is_active) AS vehicle_ok,
         CASE WHEN r.limit_param IS NULL THEN 50
              WHEN regexp_full_match(trim(r.limit_param), '[+-]?[0-9]{1,9}')
                   AND CAST(trim(r.limit_param) AS INTEGER) BETWEEN 1 AND 500
              THEN CAST(trim(r.limit_param) AS INTEGER) END AS lim
  FROM telemetry_reads r
)
SELECT request_id, seq,
       CASE WHEN NOT caller_ok THEN 'unauthorized' WHEN lim IS NULL THEN 'invalid'
            WHEN NOT vehicle_ok THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN caller_ok AND lim IS NOT NULL AND vehicle_ok THEN lim END AS effective_limit
FROM checked
"""


def recent_telemetry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 newest readings of every active vehicle with an active owner."""
    t = FleetTables(spark, base_dir)
    return reads.recent_telemetry(t.telemetry, t.users, t.vehicles, reads.DEFAULT_LIMIT)


def public_telemetry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored readings in outward form: decimals returned as doubles."""
    return reads.public_telemetry(FleetTables(spark, base_dir).telemetry)


def scan_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored telemetry table with its declared types, refusing mismatched files."""
    return scan_table(spark, FleetTables(spark, base_dir).path("telemetry"))


def me_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public profile of every active user, without the password hash."""
    return reads.me_profiles(FleetTables(spark, base_dir).users)


def list_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active user's active vehicles, newest registration first."""
    t = FleetTables(spark, base_dir)
    return reads.list_vehicles(t.users, t.vehicles)


def vehicle_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active user's number of active vehicles and their ids in list order."""
    t = FleetTables(spark, base_dir)
    return reads.vehicle_totals(t.users, t.vehicles)


def _caller_logs(t: FleetTables) -> dict[str, DataFrame]:
    return {"telemetry_requests": t.telemetry_requests, "telemetry_reads": t.telemetry_reads,
            "vehicle_requests": t.vehicle_requests}


def active_user_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each caller-carrying call passes the active-caller check."""
    t = FleetTables(spark, base_dir)
    return access.active_user_gate(_caller_logs(t), t.users)


def owned_vehicle_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each vehicle-scoped call of an admitted caller reaches its own active vehicle."""
    t = FleetTables(spark, base_dir)
    return access.owned_vehicle_gate(_caller_logs(t), t.users, t.vehicles)


def telemetry_read_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and applied limit of every logged read call."""
    t = FleetTables(spark, base_dir)
    return reads.telemetry_read_status(t.telemetry_reads, t.users, t.vehicles).select(
        "request_id", "seq", "status", "effective_limit")


TELEMETRY_READ_ROWS_SQL = """
WITH checked AS (
  SELECT r.request_id, r.user_id, r.vehicle_id, r.received_at,
         EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id AND u.is_active) AS caller_ok,
         EXISTS (SELECT 1 FROM vehicles v WHERE v.id = r.vehicle_id AND v.user_id = r.user_id
                 AND v.is_active) AS vehicle_ok,
         CASE WHEN r.limit_param IS NULL THEN 50
              WHEN regexp_full_match(trim(r.limit_param), '[+-]?[0-9]{1,9}')
                   AND CAST(trim(r.limit_param) AS INTEGER) BETWEEN 1 AND 500
              THEN CAST(trim(r.limit_param) AS INTEGER) END AS lim
  FROM telemetry_reads r
), ok AS (
  SELECT * FROM checked WHERE caller_ok AND vehicle_ok AND lim IS NOT NULL
), ranked AS (
  SELECT ok.request_id, ok.lim, t.*,
         row_number() OVER (PARTITION BY ok.request_id
                            ORDER BY t.recorded_at DESC, t.ingested_at DESC, t.id DESC) AS rank
  FROM ok JOIN telemetry t
    ON t.vehicle_id = ok.vehicle_id AND t.user_id = ok.user_id AND t.ingested_at <= ok.received_at
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, vehicle_id,
       CAST(battery_percentage AS DOUBLE) AS battery_percentage, CAST(voltage_v AS DOUBLE) AS voltage_v,
       CAST(current_a AS DOUBLE) AS current_a, CAST(speed_kph AS DOUBLE) AS speed_kph,
       CAST(motor_temperature_c AS DOUBLE) AS motor_temperature_c,
       CAST(ambient_temperature_c AS DOUBLE) AS ambient_temperature_c,
       CAST(distance_km AS DOUBLE) AS distance_km, recorded_at, ingested_at
FROM ranked WHERE rank <= lim
"""


def telemetry_read_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings each accepted read call saw when it arrived."""
    t = FleetTables(spark, base_dir)
    decided = reads.telemetry_read_status(t.telemetry_reads, t.users, t.vehicles)
    return reads.telemetry_read_rows(decided, t.telemetry)


LOOKUP_USERS_BY_ID_SQL = """
WITH calls AS (SELECT user_id, received_at FROM telemetry_requests UNION ALL SELECT user_id, received_at FROM telemetry_reads
               UNION ALL SELECT user_id, received_at FROM vehicle_requests)
SELECT user_id AS caller_id, bool_or(u.id IS NOT NULL) AS found, any_value(email) AS email, any_value(full_name) AS full_name,
       any_value(is_active) AS is_active, count(*) AS calls, max(received_at) AS last_call_at
FROM calls LEFT JOIN users u ON u.id = calls.user_id WHERE user_id IS NOT NULL GROUP BY user_id
"""


def lookup_users_by_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who calls: the stored user behind every caller id of the request logs, and how often it called."""
    t = FleetTables(spark, base_dir)
    return access.lookup_users_by_id({log: t.read(log) for log in access.CALLER_LOGS}, t.users)
