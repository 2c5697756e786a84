"""Jobs over the history of stored readings: sessions, the daily rollup and its upkeep, feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import utc_date
from voltaic.operators import history
from voltaic.schemas import READINGS
from voltaic.session import new_run_dir
from voltaic.sources.sinks import append_telemetry, read_telemetry_table
from voltaic.sources.tables import FleetTables

VEHICLE_SESSIONS_SQL = """
WITH readings AS (SELECT DISTINCT * FROM telemetry),
ordered AS (SELECT *, lag(recorded_at) OVER w AS before FROM readings
            WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, ingested_at, id)),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR recorded_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY vehicle_id ORDER BY recorded_at, ingested_at, id) AS session FROM ordered)
SELECT vehicle_id, CAST(session AS INTEGER) AS session, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS readings, first(battery_percentage ORDER BY recorded_at, ingested_at, id) AS battery_start,
       last(battery_percentage ORDER BY recorded_at, ingested_at, id) AS battery_end, max(speed_kph) AS speed_max_kph
FROM numbered GROUP BY ALL
"""

_DAILY_FIGURES = ", ".join(f"CAST(min({c}) AS DOUBLE) AS {c}_min, CAST(max({c}) AS DOUBLE) AS {c}_max, avg({c}) AS {c}_avg" for c in READINGS)
VEHICLE_TELEMETRY_DAILY_SQL = f"""
SELECT vehicle_id, CAST(recorded_at AS DATE) AS event_date, count(*) AS readings, {_DAILY_FIGURES}
FROM (SELECT DISTINCT * FROM telemetry) GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH samples AS (SELECT DISTINCT * FROM health_samples WHERE isfinite(battery_health) {' '.join(f'AND isfinite({c})' for c in READINGS)}),
trained AS (UNPIVOT samples ON {', '.join(READINGS)} INTO NAME feature VALUE value),
ranges AS (SELECT feature, min(value) AS train_min, max(value) AS train_max, avg(value) AS train_avg FROM trained GROUP BY feature),
doubles AS (SELECT DISTINCT id, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
            {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in READINGS)} FROM telemetry),
live AS (UNPIVOT doubles ON {', '.join(READINGS)} INTO NAME feature VALUE value)
SELECT feature, month, any_value(train_min) AS train_min, any_value(train_max) AS train_max, any_value(train_avg) AS train_avg,
       count(*) AS readings, avg(value) AS live_avg, count(*) FILTER (value < train_min) AS below,
       count(*) FILTER (value > train_max) AS above
FROM live LEFT JOIN ranges USING (feature) GROUP BY feature, month
"""

ENERGY_USE_SQL = """
WITH readings AS (SELECT DISTINCT * FROM telemetry),
pairs AS (SELECT vehicle_id, recorded_at, lead(recorded_at) OVER w AS until, CAST(speed_kph AS DOUBLE) AS v1, lead(CAST(speed_kph AS DOUBLE)) OVER w AS v2,
                 CAST(voltage_v AS DOUBLE) * CAST(current_a AS DOUBLE) AS p1, lead(CAST(voltage_v AS DOUBLE) * CAST(current_a AS DOUBLE)) OVER w AS p2
          FROM readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, ingested_at, id)),
intervals AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, (v1 + v2) / 2 AS kph, (p1 + p2) / 2000 AS kw,
                     date_diff('microsecond', recorded_at, until) / 3.6e9 AS h
              FROM pairs WHERE until > recorded_at AND until - recorded_at <= INTERVAL 30 MINUTE),
totals AS (SELECT vehicle_id, month, sum(h) AS hours, sum(kph * h) AS km, sum(CASE WHEN kph > 0 THEN -kw * h ELSE 0 END) AS driven_kwh,
                  sum(CASE WHEN kph = 0 AND kw > 0 THEN kw * h ELSE 0 END) AS charged_kwh FROM intervals GROUP BY ALL)
SELECT *, CASE WHEN km <> 0 THEN 100 * driven_kwh / km END AS kwh_per_100km FROM totals
"""

VEHICLE_DAY_STATUS_SQL = """
WITH readings AS (SELECT DISTINCT t.* FROM telemetry t JOIN vehicles v ON v.id = t.vehicle_id AND v.is_active),
last AS (SELECT CAST(max(ingested_at) AS DATE) AS last_day FROM telemetry),
first AS (SELECT vehicle_id, min(CAST(recorded_at AS DATE)) AS first_day FROM readings GROUP BY vehicle_id),
days AS (SELECT vehicle_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM first, last),
by_day AS (SELECT vehicle_id, CAST(recorded_at AS DATE) AS d, count(*) AS n,
                  max(struct_pack(a := recorded_at, b := ingested_at, c := id, p := battery_percentage)) AS newest FROM readings GROUP BY ALL)
SELECT days.vehicle_id, day, CASE WHEN d = day THEN n ELSE 0 END AS readings, newest.c AS reading_id, newest.a AS recorded_at,
       newest.p AS battery_percentage, day - d AS silent_days
FROM days ASOF JOIN by_day ON days.vehicle_id = by_day.vehicle_id AND days.day >= by_day.d
"""

_OUTLIERS = " UNION ALL ".join(f"""
SELECT id AS reading_id, '{c}' AS feature, vehicle_id, recorded_at, CAST({c} AS DOUBLE) AS value,
       avg(CAST({c} AS DOUBLE)) OVER w AS usual, CASE WHEN min({c}) OVER w = max({c}) OVER w THEN 0 ELSE stddev_pop(CAST({c} AS DOUBLE)) OVER w END AS spread,
       count(*) OVER w AS n FROM readings
WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, ingested_at, id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)""" for c in READINGS)
SENSOR_OUTLIERS_SQL = f"""
WITH readings AS (SELECT DISTINCT * FROM telemetry), compared AS ({_OUTLIERS})
SELECT * EXCLUDE n FROM compared WHERE n = 50 AND abs(value - usual) > greatest(4 * spread, 1e-9)
"""


def vehicle_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drives, charges and stands of every vehicle, with battery change and top speed."""
    return history.vehicle_sessions(FleetTables(spark, base_dir).telemetry)


def write_daily_rollup(telemetry: DataFrame, rollup_path: str) -> None:
    """Write the daily figures of the given readings, replacing exactly the dates they fall on."""
    (history.daily_telemetry(telemetry).hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(rollup_path))


def append_with_rollup(new_rows: DataFrame, telemetry_path: str, rollup_path: str) -> None:
    """Append readings to a stored table and bring its daily rollup up to date.

    Only the dates that the new readings fall on are read and rolled up again; late readings may
    touch old dates. Run again with ``refresh_rollup`` if it stops between the two writes.
    """
    spark = new_rows.sparkSession
    dates = [row.day for row in new_rows.select(utc_date("recorded_at").alias("day")).distinct().collect()]  # one value a day
    append_telemetry(new_rows, telemetry_path)
    refresh_rollup(spark, telemetry_path, rollup_path, dates)


def refresh_rollup(spark: SparkSession, telemetry_path: str, rollup_path: str, dates: list) -> None:
    """Roll the given dates of a stored telemetry table up again; any number of times gives the same."""
    if dates:
        write_daily_rollup(read_telemetry_table(spark, telemetry_path, dates), rollup_path)


def read_daily_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The rollup with its key first."""
    rows = spark.read.parquet(rollup_path)
    return rows.select("vehicle_id", F.col("event_date").cast("date"), *[c for c in rows.columns if c not in ("vehicle_id", "event_date")])


def vehicle_telemetry_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll all stored readings up by vehicle and day; the rollup is a table partitioned by date."""
    path = f"{new_run_dir(spark, 'daily')}/vehicle_telemetry_daily"
    write_daily_rollup(FleetTables(spark, base_dir).telemetry, path)
    return read_daily_rollup(spark, path)


def feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's readings against the training samples, sensor by sensor."""
    t = FleetTables(spark, base_dir)
    return history.feature_drift(t.telemetry, t.health_samples)


def energy_use_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy driven and charged, and consumption per 100 km, by vehicle and month."""
    return history.energy_use(FleetTables(spark, base_dir).telemetry)


def vehicle_day_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active vehicle's state at the end of each day, to find those that stopped reporting."""
    t = FleetTables(spark, base_dir)
    return history.vehicle_day_status(t.telemetry, t.vehicles)


def sensor_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far outside the vehicle's own recent range."""
    return history.sensor_outliers(FleetTables(spark, base_dir).telemetry)
