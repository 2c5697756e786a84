"""Fleet-wide reads compared with reference SQL, plus plan and edge checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tests.frames import assert_same_rows
from voltaic.operators import access, reads
from voltaic.plans import reads as jobs
from voltaic.sources.tables import FleetTables, SchemaMismatch, read_table

CASES = [
    (jobs.recent_telemetry_job, jobs.RECENT_TELEMETRY_SQL),
    (jobs.public_telemetry_job, jobs.PUBLIC_TELEMETRY_SQL),
    (jobs.scan_table_job, jobs.SCAN_TABLE_SQL),
    (jobs.me_profiles_job, jobs.ME_PROFILES_SQL),
    (jobs.list_vehicles_job, jobs.LIST_VEHICLES_SQL),
    (jobs.vehicle_totals_job, jobs.VEHICLE_TOTALS_SQL),
    (jobs.active_user_gate_job, jobs.ACTIVE_USER_GATE_SQL),
    (jobs.owned_vehicle_gate_job, jobs.OWNED_VEHICLE_GATE_SQL),
    (jobs.telemetry_read_status_job, jobs.TELEMETRY_READ_STATUS_SQL),
    (jobs.telemetry_read_rows_job, jobs.TELEMETRY_READ_ROWS_SQL),
    (jobs.lookup_users_by_id_job, jobs.LOOKUP_USERS_BY_ID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


def test_recent_plan_limits_before_shuffle(spark, small_dir):
    df = jobs.recent_telemetry_job(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_limit_bounds(spark, small_dir):
    t = FleetTables(spark, small_dir)
    for bad in (0, 501):
        with pytest.raises(ValueError, match="invalid"):
            reads.recent_telemetry(t.telemetry, t.users, t.vehicles, bad)


def test_ties_break_on_ingest_time_then_id(spark):
    # Made-up readings: two share recorded_at, the later ingest comes first.
    rows = [("t1", "u1", "v1", "2024-01-01 10:00:00", "2024-01-01 11:00:00"),
            ("t2", "u1", "v1", "2024-01-01 10:00:00", "2024-01-01 12:00:00"),
            ("t3", "u1", "v1", "2024-01-01 09:00:00", "2024-01-01 13:00:00")]
    tel = spark.createDataFrame(rows, "id string, user_id string, vehicle_id string, r string, i string")
    for c in ("battery_percentage", "voltage_v", "current_a", "speed_kph", "motor_temperature_c",
              "ambient_temperature_c", "distance_km"):
        tel = tel.withColumn(c, F.lit(1).cast("decimal(5,2)"))
    tel = tel.withColumn("recorded_at", F.to_timestamp("r")).withColumn("ingested_at", F.to_timestamp("i"))
    users = spark.createDataFrame([("u1", True)], "id string, is_active boolean")
    vehicles = spark.createDataFrame([("v1", "u1", True)], "id string, user_id string, is_active boolean")
    got = [r.id for r in reads.recent_telemetry(tel, users, vehicles, 50).orderBy("rank").collect()]
    assert got == ["t2", "t1", "t3"]


def test_single_call_refusals(spark, small_dir):
    t = FleetTables(spark, small_dir)
    owned = t.vehicles.join(t.users.where("is_active").select(F.col("id").alias("user_id")), "user_id") \
        .where("is_active").first()
    with pytest.raises(PermissionError, match="unauthorized"):
        reads.vehicle_recent_telemetry(t.telemetry, t.users, t.vehicles, "nobody", owned["id"], 10)
    with pytest.raises(ValueError, match="invalid"):
        reads.vehicle_recent_telemetry(t.telemetry, t.users, t.vehicles, owned["user_id"], owned["id"], 0)
    with pytest.raises(LookupError, match="not_found"):
        reads.vehicle_recent_telemetry(t.telemetry, t.users, t.vehicles, owned["user_id"], "no-such", 10)
    got = reads.vehicle_recent_telemetry(t.telemetry, t.users, t.vehicles, owned["user_id"], owned["id"], 3)
    assert [r["rank"] for r in got.collect()] == list(range(1, got.count() + 1))


def test_declared_types_are_enforced(spark, scratch):
    # A telemetry file whose battery column is a double must be refused, not cast.
    df = spark.createDataFrame([("x",)], "id string")
    for c, typ in [("user_id", "string"), ("vehicle_id", "string"), ("battery_percentage", "double"),
                   ("voltage_v", "decimal(10,2)"), ("current_a", "decimal(10,2)"),
                   ("speed_kph", "decimal(10,2)"), ("motor_temperature_c", "decimal(6,2)"),
                   ("ambient_temperature_c", "decimal(6,2)"), ("distance_km", "decimal(12,2)"),
                   ("recorded_at", "timestamp"), ("ingested_at", "timestamp")]:
        df = df.withColumn(c, F.lit(None).cast(typ))
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match="battery_percentage"):
        read_table(spark, f"{scratch}/t", "telemetry")


def test_lookup_takes_smallest_id_and_exact_stored_case(spark):
    # Made-up users: two rows share a lower-case email; one stores upper case.
    users = spark.createDataFrame(
        [("b", "a@x.io", True), ("a", "a@x.io", False), ("c", "B@X.IO", True)],
        "id string, email string, is_active boolean")
    keys = spark.createDataFrame([("r1", "A@X.io"), ("r2", "b@x.io")], "request_id string, email string")
    got = {r.request_id: (r.user_id, r.is_active) for r in access.lookup_users(keys, users).collect()}
    assert got == {"r1": ("a", False), "r2": (None, None)}


def test_callers_are_found_by_exact_id(spark):
    users = spark.createDataFrame([("a", "a@x.example", None, False), ("b", "b@x.example", "B", True)],
                                  "id string, email string, full_name string, is_active boolean")
    log = spark.createDataFrame([("a", 1), ("a", 3), ("A", 2), ("b ", 5), (None, 9)], "user_id string, received_at int")
    found = access.lookup_users_by_id({"one": log, "two": log.where("user_id = 'a'")}, users)
    assert sorted(map(tuple, found.collect())) == [
        ("A", False, None, None, None, 1, 2), ("a", True, "a@x.example", None, False, 4, 3), ("b ", False, None, None, None, 1, 5)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reads_of_busy_vehicles_match_reference_sql(spark, small_dir, odd_dir, which, monkeypatch):
    monkeypatch.setattr(reads, "BUSY_READINGS", 20)
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.telemetry_read_rows_job(spark, base), duck(base), jobs.TELEMETRY_READ_ROWS_SQL)


def test_a_call_to_a_busy_vehicle_fetches_few_readings(spark):
    # Made-up readings, one an hour for 125 days; the call comes last and may return 4.
    hour = F.col("id").cast("long") * 3_600_000_000 + 1_700_000_000_000_000
    rows = spark.range(3000).select(F.col("id").cast("string").alias("id"), F.lit("u").alias("user_id"), F.lit("v").alias("vehicle_id"),
                                    *[F.lit(1.0).alias(name) for name in reads.READINGS], F.timestamp_micros(hour).alias("recorded_at"),
                                    F.timestamp_micros(hour).alias("ingested_at"), (hour + reads._TIME_SHIFT).alias("__u"))
    last = 1_700_000_000_000_000 + 3000 * 3_600_000_000 + reads._TIME_SHIFT
    calls = spark.createDataFrame([("r", "v", "u", 4, last)], "request_id string, vehicle_id string, user_id string, __limit int, __x long")
    fetched = [int(row.id) for row in reads._newest_in_blocks(calls, rows).collect()]
    assert set(range(2996, 3000)) <= set(fetched) and len(fetched) <= 8


def test_readings_go_only_into_blocks_that_a_call_can_ask_for(spark):
    # Made-up times: all calls arrive within an hour, the readings a year, a day and a minute before and a day after.
    hour = 3_600_000_000
    first = 1_700_000_000_000_000 + reads._TIME_SHIFT
    times = [first - 365 * 24 * hour, first - 24 * hour, first - 60_000_000, first + 24 * hour]
    rows = spark.createDataFrame([(u, first, first + hour) for u in times], "__u long, __first long, __last long")
    blocks = {row["__u"]: row.b for row in rows.select("__u", reads._blocks_asked_for().alias("b")).collect()}
    assert [len(blocks[u]) for u in times[:2]] == [1, 1] and blocks[times[3]] == []
    for x in (first, first + hour // 3, first + hour):
        asked = spark.createDataFrame([(x,)], "x long").select(reads._blocks_before("x").alias("b")).first().b
        assert all(sum(b in asked for b in blocks[u]) == 1 for u in times[:3])
