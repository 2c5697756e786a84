"""Sessions, the daily rollup and feature drift: hand-written cases, reference SQL, and upkeep after appends.

All readings are made up for these tests unless a table is named.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from conftest import duck
from frames import assert_same_rows, shuffles_of, spark_rows
from pyspark.sql import functions as F

from voltaic.operators import history
from voltaic.plans import history as jobs
from voltaic.schemas import TELEMETRY_DDL, schema_of
from voltaic.sources.sinks import append_telemetry
from voltaic.sources.tables import FleetTables


def readings(spark, rows):
    """Rows of (id, vehicle, recorded_at as text, battery, speed, ingested_at as text or None)."""
    full = [(i, "u", v, b, 350, 1, s, 40, 20, 5, at, arrived or at) for i, v, at, b, s, arrived in rows]
    names = [f.name for f in schema_of("telemetry").fields]
    return spark.createDataFrame(full, names).select(*[F.col(f.name).cast(f.dataType) for f in schema_of("telemetry").fields])


def test_sessions_by_hand(spark):
    rows = readings(spark, [
        ("a1", "a", "2024-01-01 23:40:00", 50, 10, None),
        ("a2", "a", "2024-01-02 00:10:00", 48, 90, None),  # exactly 30 minutes, over midnight
        ("a2", "a", "2024-01-02 00:10:00", 48, 90, None),  # an exact copy
        ("a3", "a", "2024-01-02 00:40:00.000001", 47, 20, None),  # a moment more
        ("a4", "a", "2024-01-02 00:25:00", 49, 0, "2024-03-01 00:00:00"),  # late: joins the two
        ("a6", "a", "2024-01-05 12:00:00", 80, 0, "2024-01-05 12:00:01"),
        ("a5", "a", "2024-01-05 12:00:00", 81, 0, "2024-01-05 12:00:01"),  # same times: the id decides
        ("b1", "b", "2024-01-01 00:00:00", 10, 5, None), ("b2", "b", "2024-01-01 00:30:00.000001", 9, 5, None)])
    at = dt.datetime.fromisoformat
    found = sorted((r.vehicle_id, r.session, r.started_at, r.ended_at, r.readings, int(r.battery_start), int(r.battery_end), int(r.speed_max_kph))
                   for r in history.vehicle_sessions(rows).collect())
    assert found == [
        ("a", 1, at("2024-01-01 23:40:00"), at("2024-01-02 00:40:00.000001"), 4, 50, 47, 90),
        ("a", 2, at("2024-01-05 12:00:00"), at("2024-01-05 12:00:00"), 2, 81, 80, 0),
        ("b", 1, at("2024-01-01 00:00:00"), at("2024-01-01 00:00:00"), 1, 10, 10, 5),
        ("b", 2, at("2024-01-01 00:30:00.000001"), at("2024-01-01 00:30:00.000001"), 1, 9, 9, 5)]


@pytest.mark.parametrize("job, sql", [
    (jobs.vehicle_sessions_job, jobs.VEHICLE_SESSIONS_SQL), (jobs.vehicle_telemetry_daily_job, jobs.VEHICLE_TELEMETRY_DAILY_SQL),
    (jobs.feature_drift_job, jobs.FEATURE_DRIFT_SQL), (jobs.energy_use_job, jobs.ENERGY_USE_SQL),
    (jobs.vehicle_day_status_job, jobs.VEHICLE_DAY_STATUS_SQL), (jobs.sensor_outliers_job, jobs.SENSOR_OUTLIERS_SQL)])
def test_jobs_equal_their_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_energy_by_hand(spark):
    rows = readings(spark, [
        ("a1", "a", "2024-01-31 23:45:00", 50, 60, None), ("a2", "a", "2024-02-01 00:15:00", 50, 20, None),  # half an hour at 40 km/h
        ("a2", "a", "2024-02-01 00:15:00", 50, 20, None), ("a3", "a", "2024-02-01 00:45:00.000001", 50, 20, None),  # too long a gap
        ("a4", "a", "2024-02-01 00:46:00.000001", 50, 0, None), ("a5", "a", "2024-02-01 01:01:00.000001", 50, 0, None),  # stands and charges
        ("b1", "b", "2024-01-01 00:00:00", 50, 0, None), ("b2", "b", "2024-01-01 00:00:00", 50, 0, None)])
    found = {(r.vehicle_id, str(r.month)): tuple(r)[2:] for r in history.energy_use(rows).collect()}  # every reading has 350 W
    assert found == {
        ("a", "2024-01-01"): pytest.approx((0.5, 20, -0.175, 0, -0.875)),
        ("a", "2024-02-01"): pytest.approx((16 / 60, 10 / 60, -0.35 / 60, 0.35 / 4, -3.5))}


def test_day_status_by_hand(spark):
    rows = readings(spark, [
        ("a1", "a", "2024-01-01 10:00:00", 50, 0, None), ("a2", "a", "2024-01-01 12:00:00", 40, 0, None), ("a2", "a", "2024-01-01 12:00:00", 40, 0, None),
        ("a3", "a", "2024-01-04 00:00:00", 30, 0, None), ("a4", "a", "2024-01-07 00:00:00", 30, 0, "2024-01-05 23:00:00"),  # dated ahead
        ("b1", "b", "2024-01-01 10:00:00", 50, 0, None), ("c1", "c", "2024-01-09 10:00:00", 50, 0, "2024-01-05 10:00:00")])
    vehicles = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", True)], "id string, is_active boolean")
    found = sorted((r.day.day, r.readings, r.reading_id, int(r.battery_percentage), r.silent_days) for r in history.vehicle_day_status(rows, vehicles).collect())
    assert found == [(1, 2, "a2", 40, 0), (2, 0, "a2", 40, 1), (3, 0, "a2", 40, 2), (4, 1, "a3", 30, 0), (5, 0, "a3", 30, 1)]


def test_outliers_do_not_depend_on_stretches(spark, small_dir, monkeypatch):
    whole = spark_rows(jobs.sensor_outliers_job(spark, small_dir))
    for stretch, most in ((51, 50_000), (64, 50_000), (64, 3)):
        monkeypatch.setattr(history, "STRETCH", stretch)
        monkeypatch.setattr(history, "MOST_STRETCHES", most)
        assert spark_rows(jobs.sensor_outliers_job(spark, small_dir)) == whole != []


def test_outliers_shuffle_each_reading_once(spark):
    assert shuffles_of(history.sensor_outliers(spark.createDataFrame([], TELEMETRY_DDL)), "distance_km") == 1


def test_copies_do_not_replace_readings_before(spark, monkeypatch):
    # Made up: one reading an hour, one of them stored 80 times; the last one is far too fast.
    monkeypatch.setattr(history, "STRETCH", 60)
    start = dt.datetime(2024, 1, 1)
    hours = [(f"r{n:03}", "a", f"{start + dt.timedelta(hours=n)}", 50, 90 if n == 51 else 10 + n % 2, None) for n in range(52)]
    rows = readings(spark, [*hours, *[hours[49]] * 79, ("n", None, "2024-01-01 00:00:00", 50, 10, None), ("m", "a", None, 50, 10, "2024-01-01 00:00:00")])
    found = history.sensor_outliers(rows).collect()
    assert [(r.reading_id, r.feature, r.value, r.usual, r.spread) for r in found] == [("r051", "speed_kph", 90, 10.5, 0.5)]


def test_history_of_nothing(spark):
    none = spark.createDataFrame([], TELEMETRY_DDL)
    samples = spark.createDataFrame([], schema_of("health_samples"))
    assert history.energy_use(none).count() == history.sensor_outliers(none).count() == 0
    assert history.vehicle_day_status(none, spark.createDataFrame([], "id string, is_active boolean")).count() == 0
    assert history.vehicle_sessions(none).count() == history.daily_telemetry(none).count() == history.feature_drift(none, samples).count() == 0
    one = history.feature_drift(readings(spark, [("a", "a", "2024-01-31 23:59:59", 50, 10, None)] * 3), samples).where("feature = 'speed_kph'")
    assert [tuple(r) for r in one.collect()] == [("speed_kph", dt.date(2024, 1, 1), None, None, None, 1, 10.0, 0, 0)]


def test_an_append_rolls_up_only_its_dates(spark, scratch, small_dir):
    telemetry = FleetTables(spark, small_dir).telemetry
    table, rollup = f"{scratch}/telemetry", f"{scratch}/daily"
    middle = telemetry.selectExpr("percentile_approx(unix_micros(ingested_at), 0.97)").first()[0]
    late = F.unix_micros("ingested_at") > middle
    append_telemetry(telemetry.where(~late), table)
    jobs.write_daily_rollup(telemetry.where(~late), rollup)

    def files():
        return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{rollup}/event_date=*/*.parquet")}

    before = files()
    jobs.append_with_rollup(telemetry.where(late), table, rollup)
    touched = {f"{r.d}" for r in telemetry.where(late).selectExpr("date(recorded_at) d").distinct().collect()}
    after = files()
    kept = {path for path in before if path in after}
    assert kept and {path.split("event_date=")[1][:10] for path in after if path not in before} == touched
    assert all(before[path] == after[path] and path.split("event_date=")[1][:10] not in touched for path in kept)
    assert spark_rows(jobs.read_daily_rollup(spark, rollup)) == spark_rows(history.daily_telemetry(telemetry))


def test_copies_are_counted_once_without_a_shuffle_of_all_rows(spark, monkeypatch):
    # Made-up readings: every tenth id stands in the table three times.
    copies = F.when(F.col("id") % 10 == 0, 3).otherwise(1)
    rows = spark.range(200).select(F.explode(F.array_repeat(F.col("id").cast("string"), copies)).alias("id"), F.lit(2.0).alias("value"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, join in ((20, "BroadcastHashJoin"), (19, "SortMergeJoin")):
            monkeypatch.setattr(history, "SENT_HASHES", most)
            counted = history.counted_once(rows)
            assert join in counted._jdf.queryExecution().executedPlan().toString()
            assert {r.n for r in counted.groupBy("id").agg(F.sum("weight").alias("n")).collect()} == {1}
            assert counted.count() == 240 + 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
