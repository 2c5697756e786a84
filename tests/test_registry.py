"""Sign-ups and vehicle requests: bulk decisions equal one-at-a-time application.

Request bodies below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.sequential_model import change_status, post_status, signup_status
from voltaic.operators import registry
from voltaic.sources.tables import FleetTables


def signups(spark, bodies):
    rows = [(f"s{i}", i, "2025-01-01 00:00:00", b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, seq bigint, r string, body string") \
        .withColumn("received_at", F.to_timestamp("r")).drop("r")


def vehicle_calls(spark, calls):
    rows = [(f"q{i}", i, f"2025-01-01 00:00:{i:02d}", user, vid, method,
             None if body is None else (body if isinstance(body, str) else json.dumps(body)))
            for i, (user, vid, method, body) in enumerate(calls)]
    return spark.createDataFrame(rows, "request_id string, seq bigint, r string, user_id string, "
                                       "vehicle_id string, method string, body string") \
        .withColumn("received_at", F.to_timestamp("r")).drop("r")


def stored(spark):
    users = spark.createDataFrame(
        [("u1", "taken@x.io", None, "h", True, "2024-01-01 00:00:00"),
         ("u2", "Other@X.io", None, "h", True, "2024-01-01 00:00:00"),
         ("u3", "off@x.io", None, "h", False, "2024-01-01 00:00:00")],
        "id string, email string, full_name string, password_hash string, is_active boolean, t string") \
        .withColumn("created_at", F.to_timestamp("t")).withColumn("updated_at", F.to_timestamp("t")).drop("t")
    vehicles = spark.createDataFrame(
        [("v1", "u1", "VIN00000001", "nick", "Make", "Model", 2020, "50.00", "100.00", True),
         ("v2", "u2", "GONE0000001", None, "Make", "Model", 2020, "50.00", "0.00", False)],
        "id string, user_id string, vin string, nickname string, make string, model string, year int, "
        "c string, o string, is_active boolean") \
        .withColumn("battery_capacity_kwh", F.col("c").cast("decimal(10,2)")) \
        .withColumn("odometer_km", F.col("o").cast("decimal(12,2)")) \
        .withColumn("created_at", F.to_timestamp(F.lit("2024-01-01 00:00:00"))) \
        .withColumn("updated_at", F.col("created_at")).drop("c", "o")
    return users, vehicles


CAR = {"vin": "NEWVIN0001", "make": "Make", "model": "Model", "year": 2020, "battery_capacity_kwh": 60}


def car(**changes):
    out = dict(CAR)
    for k, v in changes.items():
        if v is ...:
            out.pop(k)
        else:
            out[k] = v
    return out


def test_user_rules_and_duplicates(spark):
    users, _ = stored(spark)
    bodies = [{"email": "A@example.com", "password_hash": "h"}, {"email": "a@example.com", "password_hash": "h"},
              {"email": "TAKEN@x.io", "password_hash": "h"}, {"email": "other@x.io", "password_hash": "h"},
              {"email": "no-at.example.com", "password_hash": "h"}, {"email": "b@example", "password_hash": "h"},
              {"email": "c@example.com"}, {"email": "d@example.com", "password_hash": "h", "full_name": "x" * 256},
              {"email": "e@example.com", "password_hash": "h", "full_name": None}, "{not json",
              {"email": 5, "password_hash": "h"}]
    decided = registry.register_users(signups(spark, bodies), users)
    got = {r.request_id: (r.status, r.email) for r in decided.collect()}
    assert got == {"s0": ("ok", "a@example.com"), "s1": ("duplicate", None), "s2": ("duplicate", None),
                   "s3": ("ok", "other@x.io"), "s4": ("invalid", None), "s5": ("invalid", None),
                   "s6": ("invalid", None), "s7": ("invalid", None), "s8": ("ok", "e@example.com"),
                   "s9": ("invalid", None), "s10": ("invalid", None)}
    errs = {r.request_id: r.errors for r in registry.validate_users(signups(spark, bodies)).collect()}
    assert errs["s9"] == ["body"] and errs["s6"] == ["password_hash"] and errs["s7"] == ["full_name"]
    snap = registry.users_snapshot(users, decided)
    assert snap.count() == 3 + 3 and snap.where("is_active").count() == 5


def test_vehicle_registration_order(spark):
    users, vehicles = stored(spark)
    calls = [("u1", None, "POST", car(vin="FRESH0001", year=1989)), ("u1", None, "POST", car(vin="FRESH0001")),
             ("u1", None, "POST", car(vin="fresh0001")), ("u1", None, "POST", car(vin="gone0000001")),
             ("u1", None, "POST", car(vin="SHORT7X")), ("u1", None, "POST", car(vin="X" * 33)),
             ("u1", None, "POST", car(vin="Y" * 32, year=2100)), ("u1", None, "POST", car(vin=12345678)),
             ("u1", None, "POST", car(vin="ODOMNULL01", odometer_km=None)),
             ("u1", None, "POST", car(vin="CAP0000001", battery_capacity_kwh="1e9")),
             ("u1", None, "POST", car(vin="STRASSEß" * 2 + "X" * 16)),
             ("u3", None, "POST", car(vin="ABCDEFGH01")), (None, None, "POST", car(vin="ABCDEFGH02"))]
    decided = registry.register_vehicles(vehicle_calls(spark, calls), users, vehicles)
    got = [r.status for r in decided.orderBy("seq").collect()]
    assert got == ["invalid", "ok", "duplicate", "duplicate", "invalid", "invalid", "ok", "invalid", "invalid",
                   "unstorable", "unstorable", "unauthorized", "unauthorized"]
    new = registry.new_vehicles(decided).orderBy("vin").collect()
    assert [r.vin for r in new] == ["FRESH0001", "Y" * 32]
    assert new[0].odometer_km == Decimal("0.00") and new[0].is_active


def test_patches_and_deletes(spark):
    users, vehicles = stored(spark)
    calls = [("u1", "v1", "PUT", {}), ("u1", "v1", "PUT", {"nickname": None}), ("u1", "v1", "PUT", {"make": ""}),
             ("u1", "v1", "PUT", {"make": None, "year": 2021}), ("u1", "v1", "PUT", {"odometer_km": 5}),
             ("u2", "v1", "PUT", {"year": 2022}), ("u1", "v1", "PUT", {"year": 2101}),
             ("u1", "v1", "DELETE", None), ("u1", "v1", "PUT", {"is_active": True}), ("u1", "v1", "DELETE", None),
             ("u2", "v2", "DELETE", None), (None, "v1", "DELETE", None)]
    decided = registry.decide_vehicle_changes(vehicle_calls(spark, calls), users, vehicles)
    got = [r.status for r in decided.orderBy("seq").collect()]
    assert got == ["ok", "ok", "ok", "unstorable", "ok", "not_found", "invalid", "ok", "not_found", "not_found",
                   "not_found", "unauthorized"]
    snap = {r.id: r for r in registry.apply_vehicle_changes(vehicles, decided).collect()}
    v1 = snap["v1"]
    assert (v1.nickname, v1.make, v1.year, v1.odometer_km, v1.is_active) == (None, "", 2020, Decimal("5.00"), False)
    assert v1.updated_at.replace(tzinfo=None).second == 7
    sets = {r.request_id: r.set_fields for r in registry.validate_vehicle_patches(
        vehicle_calls(spark, [("u1", "v1", "PUT", {"make": None, "year": 2020, "color": "red"})])).collect()}
    assert sets == {"q0": ["make", "year"]}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bulk_equals_one_at_a_time(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    t = FleetTables(spark, base)
    users = {r.id: r.asDict() for r in t.users.collect()}
    vehicles = {r.id: r.asDict() for r in t.vehicles.collect()}
    emails = {u["email"] for u in users.values()}
    want = {r.request_id: signup_status(r.asDict(), emails)
            for r in sorted(t.signup_requests.collect(), key=lambda r: r.seq)}
    got = {r.request_id: (r.status, r.email) for r in registry.register_users(t.signup_requests, t.users).collect()}
    assert got == want
    vins = {v["vin"] for v in vehicles.values()}
    want = {}
    for r in sorted(t.vehicle_requests.collect(), key=lambda r: r.seq):
        call = r.asDict()
        want[r.request_id] = (post_status(call, users, vins)[0] if call["method"] == "POST"
                              else change_status(call, users, vehicles))
    posts = registry.register_vehicles(t.vehicle_requests, t.users, t.vehicles)
    changes = registry.decide_vehicle_changes(t.vehicle_requests, t.users, t.vehicles)
    got = {r.request_id: r.status for r in posts.select("request_id", "status").unionByName(
        changes.select("request_id", "status")).collect()}
    assert got == want
    snap = {r.id: r.asDict() for r in registry.apply_vehicle_changes(t.vehicles, changes).collect()}
    for vid, v in vehicles.items():
        for k in ("nickname", "make", "model", "year", "battery_capacity_kwh", "odometer_km", "is_active"):
            assert snap[vid][k] == v[k], (vid, k)
        assert snap[vid]["updated_at"].astimezone(timezone.utc) == v["updated_at"].astimezone(timezone.utc)
