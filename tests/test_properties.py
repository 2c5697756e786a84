"""Property tests: bulk decisions equal one-at-a-time application for generated request logs.

The generated sign-ups are made up for the tests.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sequential_model import signup_status
from voltaic.operators import registry

LOCALS = ("ann", "bo", "cy")
DOMAINS = ("x.io", "y.example")


@st.composite
def signup_body(draw):
    kind = draw(st.sampled_from(["ok", "ok", "ok", "bad_email", "no_hash", "long_name", "not_json"]))
    local = draw(st.sampled_from(LOCALS))
    domain = draw(st.sampled_from(DOMAINS))
    email = "".join(c.upper() if draw(st.booleans()) else c for c in f"{local}@{domain}")
    body = {"email": email, "password_hash": "h"}
    if kind == "bad_email":
        body["email"] = email.replace("@", "")
    elif kind == "no_hash":
        body.pop("password_hash")
    elif kind == "long_name":
        body["full_name"] = "n" * 256
    return "{broken" if kind == "not_json" else json.dumps(body)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(signup_body(), min_size=1, max_size=12), st.integers(min_value=1, max_value=5))
def test_signups_bulk_equals_sequential(spark, bodies, partitions):
    users = spark.createDataFrame([("u0", "ann@x.io", True)], "id string, email string, is_active boolean")
    rows = [(f"s{i}", i, b) for i, b in enumerate(bodies)]
    log = (spark.createDataFrame(rows, "request_id string, seq bigint, body string")
           .withColumn("received_at", F.current_timestamp()).repartition(partitions))
    got = {r.request_id: (r.status, r.email) for r in registry.register_users(log, users).collect()}
    taken = {"ann@x.io"}
    want = {f"s{i}": signup_status({"body": b}, taken) for i, b in enumerate(bodies)}
    assert got == want


PATCHES = [{}, {"nickname": None}, {"nickname": "n1"}, {"nickname": "n2"}, {"make": ""}, {"make": "M2"},
           {"year": 2021}, {"year": 2101}, {"make": None}, {"odometer_km": 5}, {"odometer_km": 5.004},
           {"battery_capacity_kwh": 0}, {"is_active": False}, {"is_active": True}, {"is_active": "no"}]


@st.composite
def vehicle_call(draw):
    method = draw(st.sampled_from(["PUT", "PUT", "PUT", "DELETE", "POST"]))
    user = draw(st.sampled_from(["u1", "u1", "u2", None]))
    if method == "POST":
        vin = draw(st.sampled_from(["NEWVIN001", "newvin001", "VIN0000001", "SHORT"]))
        return (user, None, method, json.dumps({"vin": vin, "make": "M", "model": "X", "year": 2020,
                                                 "battery_capacity_kwh": 50}))
    vehicle = draw(st.sampled_from(["v1", "v1", "v2", "v9"]))
    body = json.dumps(draw(st.sampled_from(PATCHES))) if method == "PUT" else None
    return (user, vehicle, method, body)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(vehicle_call(), min_size=1, max_size=14))
def test_vehicle_requests_bulk_equals_sequential(spark, calls):
    from datetime import datetime, timezone

    from tests.sequential_model import change_status, post_status
    users = spark.createDataFrame([("u1", True), ("u2", True)], "id string, is_active boolean")
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    stored = [("v1", "u1", "VIN0000001", "nick", "Make", "Model", 2020, "50.00", "10.00", True),
              ("v2", "u2", "VIN0000002", None, "Make", "Model", 2020, "50.00", "10.00", False)]
    vehicles = (spark.createDataFrame(stored, "id string, user_id string, vin string, nickname string, make string, "
                                              "model string, year int, c string, o string, is_active boolean")
                .withColumn("battery_capacity_kwh", F.col("c").cast("decimal(10,2)"))
                .withColumn("odometer_km", F.col("o").cast("decimal(12,2)"))
                .withColumn("created_at", F.lit(base)).withColumn("updated_at", F.lit(base)).drop("c", "o"))
    rows = [(f"q{i}", i, datetime(2025, 1, 1, 0, 0, i, tzinfo=timezone.utc), u, v, m, b)
            for i, (u, v, m, b) in enumerate(calls)]
    log = spark.createDataFrame(rows, "request_id string, seq bigint, received_at timestamp, user_id string, "
                                      "vehicle_id string, method string, body string")
    posts = registry.register_vehicles(log, users, vehicles)
    changes = registry.decide_vehicle_changes(log, users, vehicles)
    got = {r.request_id: r.status for r in posts.select("request_id", "status").unionByName(
        changes.select("request_id", "status")).collect()}
    model_users = {"u1": {"is_active": True}, "u2": {"is_active": True}}
    model_vehicles = {r.id: r.asDict() for r in vehicles.collect()}
    vins = {v["vin"] for v in model_vehicles.values()}
    want = {}
    for rid, seq, at, u, v, m, b in rows:
        call = {"request_id": rid, "seq": seq, "received_at": at, "user_id": u, "vehicle_id": v, "method": m,
                "body": b}
        want[rid] = post_status(call, model_users, vins)[0] if m == "POST" else change_status(
            call, model_users, model_vehicles)
    assert got == want
    snap = {r.id: r.asDict() for r in registry.apply_vehicle_changes(vehicles, changes).collect()}
    for vid, v in model_vehicles.items():
        for k in ("nickname", "make", "year", "battery_capacity_kwh", "odometer_km", "is_active"):
            assert snap[vid][k] == v[k], (vid, k)
        assert snap[vid]["updated_at"].astimezone(timezone.utc) == v["updated_at"].astimezone(timezone.utc)


def test_reads_do_not_depend_on_partitioning(spark, small_dir):
    from voltaic.operators import reads
    from voltaic.sources.tables import FleetTables
    t = FleetTables(spark, small_dir)
    base = reads.recent_telemetry(t.telemetry, t.users, t.vehicles)
    decided = reads.telemetry_read_status(t.telemetry_reads, t.users, t.vehicles)
    base_rows = reads.telemetry_read_rows(decided, t.telemetry)
    for n in (1, 3, 7):
        shuffled = t.telemetry.repartition(n).orderBy(F.rand(n))
        again = reads.recent_telemetry(shuffled, t.users, t.vehicles)
        assert again.exceptAll(base).count() == 0 and base.exceptAll(again).count() == 0
        rows = reads.telemetry_read_rows(decided.repartition(n), shuffled)
        assert rows.exceptAll(base_rows).count() == 0 and base_rows.exceptAll(rows).count() == 0
