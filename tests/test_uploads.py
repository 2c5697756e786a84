"""Upload parsing, validation, rounding and statuses.

Bodies below are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from voltaic.operators import uploads
from voltaic.sources.tables import FleetTables

GOOD = {"battery_percentage": 50, "voltage_v": 380.5, "current_a": -20, "speed_kph": 10,
        "motor_temperature_c": 30, "ambient_temperature_c": 20, "distance_km": 5}


def rec(**changes):
    out = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            out.pop(k, None)
        else:
            out[k] = v
    return out


def requests(spark, bodies, user="u1", vehicle="v1"):
    rows = [(f"r{i}", i, "2025-01-01 00:00:00", user, vehicle,
             b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, seq bigint, r string, user_id string, "
                                     "vehicle_id string, body string")
    return df.withColumn("received_at", F.to_timestamp("r")).drop("r")


def registries(spark):
    users = spark.createDataFrame([("u1", True), ("u2", False)], "id string, is_active boolean")
    vehicles = spark.createDataFrame([("v1", "u1", True), ("v2", "u1", False), ("v3", "u9", True)],
                                     "id string, user_id string, is_active boolean")
    return users, vehicles


def errors_of(spark, records):
    df = uploads.validate_telemetry(requests(spark, [{"records": records}]))
    return [r.errors for r in df.orderBy("position").collect()]


def test_reading_rules(spark):
    records = [rec(battery_percentage=0), rec(battery_percentage=100), rec(speed_kph=0, distance_km=0),
               rec(current_a=-500, motor_temperature_c=-40), rec(battery_percentage=-0.01),
               rec(battery_percentage=100.01), rec(voltage_v=0), rec(speed_kph=-1), rec(distance_km=...),
               rec(voltage_v="12.5"), rec(speed_kph=True), rec(current_a=None), rec(voltage_v=0.004)]
    assert errors_of(spark, records) == [[], [], [], [], ["battery_percentage"], ["battery_percentage"],
                                         ["voltage_v"], ["speed_kph"], ["distance_km"], [], ["speed_kph"],
                                         ["current_a"], []]


def test_non_finite_numbers_are_invalid(spark):
    body = '{"records": [' + ", ".join(
        json.dumps(rec()).replace('"current_a": -20', f'"current_a": {tok}') for tok in
        ("NaN", "Infinity", "-Infinity")) + "]}"
    df = uploads.validate_telemetry(requests(spark, [body]))
    assert [r.errors for r in df.orderBy("position").collect()] == [["current_a"]] * 3


def test_device_times(spark):
    records = [rec(recorded_at="2024-01-01T10:00:00Z"), rec(recorded_at="2024-01-01T12:00:00+02:00"),
               rec(recorded_at="2024-01-01T10:00:00"), rec(recorded_at=1704103200),
               rec(recorded_at=1704103200000), rec(recorded_at="1704103200"), rec(recorded_at=None),
               rec(), rec(recorded_at="yesterday")]
    parsed = uploads.parse_telemetry_batches(requests(spark, [{"records": records}])).orderBy("position")
    rows = parsed.collect()
    times = [r.recorded_at for r in rows]
    assert len(set(times[:6])) == 1 and times[6] is None and times[7] is None and times[8] is None
    assert [r.time_state for r in rows] == ["ok"] * 6 + ["null", "absent", "bad"]
    filled = uploads.fill_defaults(requests(spark, [{"records": records[:8]}])).orderBy("position").collect()
    assert filled[6].recorded_at == filled[6].ingested_at and filled[7].recorded_at == filled[7].ingested_at


def test_batch_shapes(spark):
    bodies = [{"records": [rec()]}, {"records": [rec()] * 500}, {"records": []}, {"records": [rec()] * 501},
              {"records": [rec()] * 499 + [rec(voltage_v=0)]}, {"records": {"battery_percentage": 1}},
              {"readings": []}, '{"records": [', {"records": [rec(), 5]}]
    got = {r.request_id: (r.record_count, r.valid)
           for r in uploads.validate_batches(requests(spark, bodies)).collect()}
    assert got == {"r0": (1, True), "r1": (500, True), "r2": (0, False), "r3": (501, False),
                   "r4": (500, False), "r5": (None, False), "r6": (None, False), "r7": (None, False),
                   "r8": (2, False)}
    parsed = uploads.parse_telemetry_batches(requests(spark, bodies))
    nulls = {r.request_id for r in parsed.where(F.col("position").isNull()).collect()}
    assert nulls == {"r2", "r5", "r6", "r7", "r8"}


def test_rounding_and_overflow(spark):
    records = [rec(voltage_v=0.004, speed_kph=1.005, current_a=-0.125),
               rec(motor_temperature_c=9999.994), rec(motor_temperature_c=9999.995)]
    rows = uploads.conform_types(requests(spark, [{"records": records}])).orderBy("position").collect()
    assert (rows[0].voltage_v, rows[0].speed_kph, rows[0].current_a) == (
        Decimal("0.00"), Decimal("1.01"), Decimal("-0.13"))
    assert rows[1].motor_temperature_c == Decimal("9999.99") and rows[1].storable
    assert rows[2].motor_temperature_c is None and not rows[2].storable


def test_status_order_and_whole_batches(spark):
    users, vehicles = registries(spark)
    bodies = [{"records": [rec()]}, {"records": [rec(), rec(voltage_v=0)]},
              {"records": [rec(motor_temperature_c=9999.995), rec()]}, {"records": [rec()]}]
    df = requests(spark, bodies).withColumn(
        "vehicle_id", F.when(F.col("request_id") == "r3", "v2").otherwise(F.col("vehicle_id")))
    other = requests(spark, [{"records": [rec()]}] * 3).withColumn(
        "request_id", F.concat(F.lit("x"), "request_id"))
    other = other.withColumn("user_id", F.when(F.col("request_id") == "xr0", None)
                             .when(F.col("request_id") == "xr1", "u2").otherwise("u1")) \
        .withColumn("vehicle_id", F.when(F.col("request_id") == "xr2", "v3").otherwise("v1"))
    judged = uploads.ingest_status(df.unionByName(other), users, vehicles)
    got = {r.request_id: r.status for r in judged.collect()}
    assert got == {"r0": "ok", "r1": "invalid", "r2": "unstorable", "r3": "not_found",
                   "xr0": "unauthorized", "xr1": "unauthorized", "xr2": "not_found"}
    stored = uploads.ingest_telemetry(df, users, vehicles)
    assert {r.request_id for r in stored.collect()} == {"r0"}


def test_same_body_twice_is_stored_twice_with_new_ids(spark):
    users, vehicles = registries(spark)
    rows = uploads.ingest_telemetry(requests(spark, [{"records": [rec()]}] * 2), users, vehicles).collect()
    assert len(rows) == 2 and rows[0].id != rows[1].id
    again = uploads.ingest_telemetry(requests(spark, [{"records": [rec()]}] * 2), users, vehicles).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in again)


def test_access_checks_agree_without_broadcast(spark, small_dir):
    t = FleetTables(spark, small_dir)
    direct = sorted(uploads.ingest_status(t.telemetry_requests, t.users, t.vehicles).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        narrow = uploads.ingest_status(t.telemetry_requests, t.users, t.vehicles)
        plan = narrow._jdf.queryExecution().executedPlan().toString()
        rows = sorted(narrow.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan
    assert rows == direct


def test_repeated_calls_are_judged_once_each(spark, small_dir):
    t = FleetTables(spark, small_dir)
    once = t.telemetry_requests.orderBy("seq").limit(20)
    twice = uploads.ingest_status(once.unionByName(once), t.users, t.vehicles)
    assert sorted(twice.collect()) == sorted(uploads.ingest_status(once, t.users, t.vehicles).collect() * 2)
