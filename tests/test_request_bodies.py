"""Request bodies at the edge of what counts as valid. All bodies are made up for these tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from voltaic.functions.jsonish import event_time
from voltaic.operators.registry import register_vehicles, validate_users, validate_vehicle_patches, validate_vehicles
from voltaic.operators.uploads import conform_types, fill_defaults, validate_batches

READING = {"battery_percentage": 50, "voltage_v": 350, "current_a": 1, "speed_kph": 10, "motor_temperature_c": 40,
           "ambient_temperature_c": 20, "distance_km": 5}


def test_upload_shapes(spark):
    good = json.dumps({"records": [READING]})
    bodies = {
        "plain": (good, True),
        "line break first": ("\n\t" + good, True),
        "time without seconds": (json.dumps({"records": [READING | {"recorded_at": "2024-01-01T10:00"}]}), True),
        "list in a string": (json.dumps({"records": json.dumps([READING])}), False),
        "object in a string": (json.dumps({"records": [json.dumps(READING)]}), False),
        "one object in a string": (json.dumps({"records": [READING, json.dumps(READING)]}), False),
        "text after": (good + " x", False),
        "two objects": (good + good, False),
        "two objects with a comma": (good + "," + good, False),
        "null record": (json.dumps({"records": [READING, None]}), False),
    }
    requests = spark.createDataFrame([(k, "v", body) for k, (body, _) in bodies.items()], "request_id string, vehicle_id string, body string")
    got = {r.request_id: r.valid for r in validate_batches(requests).collect()}
    assert got == {k: valid for k, (_, valid) in bodies.items()}


# Text that must not follow a valid body.
TRAILERS = ["]", "] x", "],[{}", "]]", ", 1", ',{"end_of_body": "x"}]', "}", " null"]


def test_nothing_may_follow_a_body(spark):
    upload, signup = {"records": [READING]}, {"email": "a@b.example", "password_hash": "made-up"}
    vehicle = {"vin": "MADEUPVIN12345678", "make": "a", "model": "b", "year": 2020, "battery_capacity_kwh": 50}
    checks = [(validate_batches, "-", upload), (validate_users, "-", signup), (validate_vehicles, "POST", vehicle),
              (validate_vehicle_patches, "PUT", {"make": "a"})]
    for validate, method, body in checks:
        text = json.dumps(body)
        rows = [(end, method, text + end) for end in ["", " \n", *TRAILERS]]
        found = {r.request_id: r.valid for r in validate(spark.createDataFrame(rows, "request_id string, method string, body string")).collect()}
        assert found == {end: not end.strip() for end, _, _ in rows}, validate.__name__


def test_uploads_are_parsed_once(spark):
    rows = [("good", json.dumps({"records": [READING, READING | {"voltage_v": "1.005"}]})), ("bad", json.dumps({"records": [READING, {}]}))]
    requests = spark.createDataFrame(rows, "request_id string, body string").withColumn("received_at", F.timestamp_seconds(F.lit(60)))
    typed = conform_types(requests)
    assert [(r.request_id, r.position, float(r.voltage_v), r.storable) for r in typed.collect()] == [
        ("good", 0, 350.0, True), ("good", 1, 1.01, True)]
    assert [(r.position, r.recorded_at == r.ingested_at) for r in fill_defaults(requests).collect()] == [(0, True), (1, True)]
    for df in (typed, fill_defaults(requests)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json") <= 4, plan


def test_times_without_seconds_and_in_small_letters(spark):
    texts = ["2024-01-01T10:00", "2024-01-01t10:00:00z", "2024-01-01T12:00+02:00", "2024-01-01 10:00:00.000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(event_time(F.col("t"))).alias("s"))
    assert [r.s for r in rows.collect()] == [1704103200] * 4


def test_emails_with_any_white_space_are_refused(spark):
    emails = {"a@b.example": True, "a b@c.example": False, "a@b　c.example": False}
    requests = spark.createDataFrame([(e, json.dumps({"email": e, "password_hash": "made-up"})) for e in emails],
                                     "request_id string, body string")
    assert {r.request_id: r.valid for r in validate_users(requests).collect()} == emails


def test_a_huge_year_is_invalid_and_stops_nothing(spark, small_dir):
    user = spark.read.parquet(f"{small_dir}/users.parquet").where("is_active").limit(1)
    body = {"vin": "MADEUPVIN12345678", "make": "a", "model": "b", "year": 99999999999, "battery_capacity_kwh": 50}
    log = spark.read.parquet(f"{small_dir}/vehicle_requests.parquet")
    request = user.select(F.lit("r").alias("request_id"), F.lit(1).cast("long").alias("seq"), F.current_timestamp().alias("received_at"),
                          F.col("id").alias("user_id"), F.lit(None).cast("string").alias("vehicle_id"),
                          F.lit("POST").alias("method"), F.lit(json.dumps(body)).alias("body")).select(log.columns)
    decided = register_vehicles(request, user, spark.read.parquet(f"{small_dir}/vehicles.parquet")).collect()
    assert [(r.status, r.year) for r in decided] == [("invalid", None)]
