"""Declared schemas of the stored tables and the request logs.

Stored readings are two-place decimals; they leave the service as doubles.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The seven sensor readings, in the fixed order the health model uses them.
READINGS = (
    "battery_percentage",
    "voltage_v",
    "current_a",
    "speed_kph",
    "motor_temperature_c",
    "ambient_temperature_c",
    "distance_km",
)

# Stored precision of each reading: decimal(p, 2).
READING_PRECISION = {
    "battery_percentage": 5,
    "voltage_v": 10,
    "current_a": 10,
    "speed_kph": 10,
    "motor_temperature_c": 6,
    "ambient_temperature_c": 6,
    "distance_km": 12,
}

TARGET = "battery_health"
FEATURES = READINGS


USERS_DDL = (
    "id string, email string, full_name string, password_hash string, is_active boolean, "
    "created_at timestamp, updated_at timestamp"
)
VEHICLES_DDL = (
    "id string, user_id string, vin string, nickname string, make string, model string, year int, "
    "battery_capacity_kwh decimal(10,2), odometer_km decimal(12,2), is_active boolean, "
    "created_at timestamp, updated_at timestamp"
)
TELEMETRY_DDL = (
    "id string, user_id string, vehicle_id string, battery_percentage decimal(5,2), "
    "voltage_v decimal(10,2), current_a decimal(10,2), speed_kph decimal(10,2), "
    "motor_temperature_c decimal(6,2), ambient_temperature_c decimal(6,2), "
    "distance_km decimal(12,2), recorded_at timestamp, ingested_at timestamp"
)
TELEMETRY_REQUESTS_DDL = (
    "request_id string, seq bigint, received_at timestamp, user_id string, vehicle_id string, body string"
)
TELEMETRY_READS_DDL = (
    "request_id string, seq bigint, received_at timestamp, user_id string, vehicle_id string, "
    "limit_param string"
)
SIGNUP_REQUESTS_DDL = "request_id string, seq bigint, received_at timestamp, body string"
VEHICLE_REQUESTS_DDL = (
    "request_id string, seq bigint, received_at timestamp, user_id string, vehicle_id string, "
    "method string, body string"
)
HEALTH_SAMPLES_DDL = (
    "id string, battery_percentage double, voltage_v double, current_a double, speed_kph double, "
    "motor_temperature_c double, ambient_temperature_c double, distance_km double, "
    "battery_health double"
)

TABLE_DDL = {
    "users": USERS_DDL,
    "vehicles": VEHICLES_DDL,
    "telemetry": TELEMETRY_DDL,
    "telemetry_requests": TELEMETRY_REQUESTS_DDL,
    "telemetry_reads": TELEMETRY_READS_DDL,
    "signup_requests": SIGNUP_REQUESTS_DDL,
    "vehicle_requests": VEHICLE_REQUESTS_DDL,
    "health_samples": HEALTH_SAMPLES_DDL,
}


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a stored table or request log."""
    return T.StructType.fromDDL(TABLE_DDL[table])




def columns_of(table: str) -> tuple[str, ...]:
    """Column names of a declared table, in order (no Spark session needed)."""
    names = re.findall(r"(?:^|,\s*)([a-z_]+)\s+[a-z]", TABLE_DDL[table])
    return tuple(names)


TELEMETRY_COLUMNS = columns_of("telemetry")
VEHICLE_COLUMNS = columns_of("vehicles")
USER_COLUMNS = columns_of("users")
