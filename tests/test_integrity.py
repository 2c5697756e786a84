"""Key report, cascading removal and compaction."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import duck
from tests.frames import assert_same_rows
from voltaic.plans import integrity as jobs
from voltaic.plans.integrity import CHECK_KEYS_SQL, check_keys_job, compact_telemetry_job
from voltaic.schemas import schema_of
from voltaic.sources.tables import FleetTables


def test_key_report_matches_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_same_rows(check_keys_job(spark, base), duck(base), CHECK_KEYS_SQL)


def test_compaction_keeps_rows_and_sorts_files(spark, small_dir):
    before = FleetTables(spark, small_dir).telemetry
    after = compact_telemetry_job(spark, small_dir)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    assert after.schema == before.schema
    with_file = after.withColumn("f", F.input_file_name()).withColumn("row_order", F.monotonically_increasing_id())
    for rows in [list(g) for g in _by_file(with_file.collect())]:
        keys = [(r.vehicle_id, r.recorded_at) for r in sorted(rows, key=lambda r: r.row_order)]
        assert keys == sorted(keys)


def _by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r.f, []).append(r)
    return files.values()


def table(spark, name, rows):
    """Made-up rows given as dicts; other columns get one fixed value each."""
    fixed = {"string": "x", "boolean": True, "int": 2020, "timestamp": "2024-01-01 00:00:00"}
    fields = schema_of(name).fields
    full = [tuple(str(row.get(f.name, fixed.get(f.dataType.simpleString(), 1))) for f in fields) for row in rows]
    return spark.createDataFrame(full, ", ".join(f"{f.name} string" for f in fields)).select(
        *[F.col(f.name).cast(f.dataType) for f in fields])


def test_rejections_pass_on(spark, scratch):
    users = table(spark, "users", [
        {"id": "u1", "email": "A@x.example", "created_at": "2024-01-02"}, {"id": "u2", "email": "a@X.example", "created_at": "2024-01-01", "is_active": False},
        {"id": "u3", "email": "É@x.example"}, {"id": "u4", "email": "é@x.example"}])
    vehicles = table(spark, "vehicles", [
        {"id": "v1", "user_id": "u1", "vin": "one", "created_at": "2020-01-01"},  # its user is rejected, so it claims no VIN
        {"id": "v2", "user_id": "u2", "vin": "One", "created_at": "2024-01-01"}, {"id": "v3", "user_id": "u3", "vin": "ONE", "created_at": "2024-01-02"},
        {"id": "v4", "user_id": "nobody", "vin": "two"}])
    reading = {"user_id": "u2", "vehicle_id": "v2"}
    telemetry = table(spark, "telemetry", [
        reading | {"id": "t1"}, reading | {"id": "t2"}, reading | {"id": "t2"}, reading | {"id": "t2"}, reading | {"id": "t3", "vehicle_id": "v3"},
        reading | {"id": "t4", "user_id": "u1"}, reading | {"id": "t4", "user_id": "u1"}, reading | {"id": "t5", "user_id": "u4", "vehicle_id": "v9"}])
    for name, df in (("users", users), ("vehicles", vehicles), ("telemetry", telemetry)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(map(tuple, jobs.enforce_keys_job(spark, scratch).collect())) == [
        ("telemetry", "t2", "duplicate_id", 2), ("telemetry", "t3", "missing_vehicle", 1), ("telemetry", "t4", "missing_user", 2),
        ("telemetry", "t5", "missing_user", 1), ("users", "u1", "duplicate_email", 1), ("users", "u4", "duplicate_email", 1),
        ("vehicles", "v1", "missing_user", 1), ("vehicles", "v3", "duplicate_vin", 1), ("vehicles", "v4", "missing_user", 1)]


def test_readings_without_references_are_rejected(spark, scratch):
    # Made up: "none" stands for null; the second fleet has no readings at all.
    users, vehicles = table(spark, "users", [{"id": "u1"}]), table(spark, "vehicles", [{"id": "v1", "user_id": "u1"}])
    telemetry = table(spark, "telemetry", [
        {"id": "t1", "user_id": "u1", "vehicle_id": "v1"}, {"id": "t2", "user_id": "none", "vehicle_id": "v1"}, {"id": "t3", "user_id": "u1", "vehicle_id": "none"},
        {"id": "t4", "user_id": "none", "vehicle_id": "none"}, {"id": "t4", "user_id": "none", "vehicle_id": "none"}]).replace("none", None)
    for folder, readings in (("some", telemetry), ("no", telemetry.limit(0))):
        for name, df in (("users", users), ("vehicles", vehicles), ("telemetry", readings)):
            df.write.parquet(f"{scratch}/{folder}/{name}.parquet")
    assert sorted(map(tuple, jobs.enforce_keys_job(spark, f"{scratch}/some").collect())) == [
        ("telemetry", "t2", "missing_user", 1), ("telemetry", "t3", "missing_vehicle", 1), ("telemetry", "t4", "missing_user", 2)]
    assert jobs.enforce_keys_job(spark, f"{scratch}/no").collect() == []
