"""Histories of the stored readings: sessions of use, daily figures, monthly drift.

One vehicle may hold a large share of all readings, so no job here ever gathers a vehicle's
readings in one task. Where neighbouring readings matter, each vehicle's time is cut into
days or stretches that are worked on in parallel.

A reading is one id. Exact copies of a row are few, so they are counted with the rest first
and then taken off again; that saves a shuffle of the whole table by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import is_finite, utc_date
from voltaic.schemas import FEATURES, READINGS, TARGET
from voltaic.session import shared_dir

SESSION_GAP_MINUTES = 30
# Hashes of repeated ids that may be sent to every task: about 50 MB.
SENT_HASHES = 2_000_000


def vehicle_sessions(telemetry: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of use: a vehicle's readings, cut wherever none came for more than ``gap_minutes``.

    Readings are first joined to parts of sessions within each vehicle's UTC day. A day has at most
    1440 / ``gap_minutes`` such parts, whatever the number of readings, so joining the parts of one
    vehicle across midnight stays small.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    in_day = Window.partitionBy("vehicle_id", "day").orderBy("recorded_at", "ingested_at", "id")
    rows = telemetry.select("vehicle_id", utc_date("recorded_at").alias("day"), "recorded_at", "ingested_at", "id",
                            "battery_percentage", "speed_kph")
    before = F.lag(F.struct("id", "recorded_at")).over(in_day)
    rows = rows.withColumn("__before", before)
    opens = F.col("__before").isNull() | (F.unix_micros("recorded_at") - F.unix_micros("__before.recorded_at") > gap)
    place = F.struct("recorded_at", "ingested_at", "id")
    parts = (rows.withColumn("__part", F.sum(opens.cast("int")).over(in_day))
             .groupBy("vehicle_id", "day", "__part")
             .agg(F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"),
                  F.count_if(F.col("__before").isNull() | (F.col("__before.id") != F.col("id"))).alias("readings"),
                  F.min_by("battery_percentage", place).alias("battery_start"),
                  F.max_by("battery_percentage", place).alias("battery_end"), F.max("speed_kph").alias("speed_max_kph")))
    in_order = Window.partitionBy("vehicle_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = parts.withColumn("__opens", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("__opens").over(in_order).cast("int"))
    return numbered.groupBy("vehicle_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"), F.min_by("battery_start", "started_at").alias("battery_start"),
        F.max_by("battery_end", "started_at").alias("battery_end"), F.max("speed_max_kph").alias("speed_max_kph"))


def counted_once(rows: DataFrame) -> DataFrame:
    """Add ``weight`` so that exact copies (rows equal in ``id``) weigh 1 together.

    Every row weighs 1, and each id with n > 1 rows gets one more that weighs 1 - n. Only hashes of
    the ids are shuffled to find these. Sums of weights and of weighted values are then those of
    distinct readings; smallest and largest values need no weights.

    The repeated hashes are found at once, since their number tells whether the copies can be picked
    out without a shuffle of all rows.
    """
    shared_dir(rows.sparkSession)  # where Spark keeps the checkpoint
    hashed = rows.withColumn("__hash", F.xxhash64("id"))
    repeated = hashed.groupBy("__hash").count().where("count > 1").select("__hash").checkpoint()
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    others = [name for name in rows.columns if name != "id"]
    surplus = (hashed.join(repeated, "__hash", "left_semi").groupBy("id")
               .agg(*[F.any_value(name).alias(name) for name in others], (1 - F.count(F.lit(1))).alias("weight"))
               .where("weight < 0"))
    return rows.withColumn("weight", F.lit(1).cast("long")).unionByName(surplus)


def _mean(name: str) -> Column:
    """Mean of the distinct readings of ``counted_once``: an exact sum, divided as doubles."""
    return F.sum(F.col(name) * F.col("weight")).cast("double") / F.sum("weight")


def daily_telemetry(telemetry: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, and smallest, largest and mean value of each sensor.

    Partial aggregation leaves at most one row per vehicle and day of each task to shuffle.
    """
    rows = counted_once(telemetry.select("id", "vehicle_id", utc_date("recorded_at").alias("event_date"), *READINGS))
    figures = [F.sum("weight").alias("readings")]
    for name in READINGS:
        figures += [F.min(name).cast("double").alias(f"{name}_min"), F.max(name).cast("double").alias(f"{name}_max"),
                    _mean(name).alias(f"{name}_avg")]
    return rows.groupBy("vehicle_id", "event_date").agg(*figures)


def feature_drift(telemetry: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sensor and UTC month: the stored readings next to the range and mean of the training samples.

    One pass over the readings computes all sensors of all months; the training figures are one row.
    """
    complete = [is_finite(F.col(name)) for name in (*FEATURES, TARGET)]
    usable = samples.where(F.forall(F.array(*complete), lambda ok: ok)).dropDuplicates(["id"])
    trained = usable.agg(*[F.struct(F.min(name).alias("min"), F.max(name).alias("max"), F.avg(name).alias("avg")).alias(f"__{name}")
                           for name in FEATURES])
    rows = counted_once(telemetry.select("id", F.trunc(utc_date("recorded_at"), "month").alias("month"), *READINGS))

    def outside(beyond: Column) -> Column:
        return F.coalesce(F.sum(F.when(beyond, F.col("weight"))), F.lit(0))

    months = rows.crossJoin(F.broadcast(trained)).groupBy("month").agg(
        F.sum("weight").alias("readings"),
        *[F.struct(F.lit(name).alias("feature"), F.first(f"__{name}").alias("train"), _mean(name).alias("live_avg"),
                   outside(F.col(name).cast("double") < F.col(f"__{name}.min")).alias("below"),
                   outside(F.col(name).cast("double") > F.col(f"__{name}.max")).alias("above")).alias(name) for name in FEATURES])
    found = months.select("month", "readings", F.explode(F.array(*FEATURES)).alias("f"))
    return found.select("f.feature", "month", F.col("f.train.min").alias("train_min"), F.col("f.train.max").alias("train_max"),
                        F.col("f.train.avg").alias("train_avg"), "readings", "f.live_avg", "f.below", "f.above")


def energy_use(telemetry: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per vehicle and UTC month: hours and km driven, energy used for driving, energy charged, use per 100 km.

    Two neighbouring readings at most ``gap_minutes`` apart bound an interval, with the mean of their
    power and speed. Each day also gets the readings of the last ``gap_minutes`` of the day before, so
    intervals across midnight are found without gathering a vehicle in one task.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("recorded_at")
    rows = telemetry.select("id", "vehicle_id", "recorded_at", "ingested_at", utc_date("recorded_at").alias("day"), at.alias("__at"),
                            (F.col("voltage_v").cast("double") * F.col("current_a").cast("double")).alias("__watts"),
                            F.col("speed_kph").cast("double").alias("__speed"))
    next_day = utc_date(F.timestamp_micros(F.col("__at") + gap))
    placed = rows.withColumn("__day", F.explode(F.array_distinct(F.array("day", next_day))))
    in_day = Window.partitionBy("vehicle_id", "__day").orderBy("recorded_at", "ingested_at", "id")
    following = placed.withColumn("__next", F.lead(F.struct("__at", "__watts", "__speed", "day")).over(in_day))
    # An interval counts in the day in which it ends; there both of its readings are present.
    length = F.col("__next.__at") - F.col("__at")
    intervals = following.where((length > 0) & (length <= gap) & (F.col("__next.day") == F.col("__day"))).select(
        "vehicle_id", F.trunc("day", "month").alias("month"), (length / 3.6e9).alias("hours"),
        ((F.col("__watts") + F.col("__next.__watts")) / 2000).alias("kw"), ((F.col("__speed") + F.col("__next.__speed")) / 2).alias("kph"))
    energy = F.col("kw") * F.col("hours")
    totals = intervals.groupBy("vehicle_id", "month").agg(
        F.sum("hours").alias("hours"), F.sum(F.col("kph") * F.col("hours")).alias("km"),
        F.sum(F.when(F.col("kph") > 0, -energy).otherwise(0.0)).alias("driven_kwh"),
        F.sum(F.when((F.col("kph") == 0) & (energy > 0), energy).otherwise(0.0)).alias("charged_kwh"))
    return totals.withColumn("kwh_per_100km", F.when(F.col("km") != 0, 100 * F.col("driven_kwh") / F.col("km")))


def vehicle_day_status(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every active vehicle's last known state at the end of each UTC day, silent days included.

    Readings are first reduced to one row per vehicle and day. Each such row then stands for the days
    until the next one, so silent days are filled in without comparing days with readings.
    """
    last_day = telemetry.agg(utc_date(F.max("ingested_at")).alias("__last_day"))
    active = vehicles.where("is_active").select(F.col("id").alias("vehicle_id"))
    rows = counted_once(telemetry.select("id", "vehicle_id", "recorded_at", "ingested_at", "battery_percentage"))
    newest = F.max(F.struct("recorded_at", "ingested_at", "id", "battery_percentage"))
    days = (rows.groupBy("vehicle_id", utc_date("recorded_at").alias("__from")).agg(F.sum("weight").alias("__n"), newest.alias("__newest"))
            .join(active, "vehicle_id", "left_semi").crossJoin(F.broadcast(last_day)).where(F.col("__from") <= F.col("__last_day")))
    following = F.lead("__from").over(Window.partitionBy("vehicle_id").orderBy("__from"))
    until = F.coalesce(F.date_sub(following, 1), F.col("__last_day"))
    filled = days.withColumn("__until", until).withColumn("day", F.explode(F.sequence("__from", "__until")))
    return filled.select("vehicle_id", "day", F.when(F.col("day") == F.col("__from"), F.col("__n")).otherwise(0).alias("readings"),
                         F.col("__newest.id").alias("reading_id"), F.col("__newest.recorded_at").alias("recorded_at"),
                         F.col("__newest.battery_percentage").alias("battery_percentage"), F.date_diff("day", "__from").alias("silent_days"))


STRETCH = 5000  # readings of a vehicle that are compared in one task
MOST_STRETCHES = 50_000  # their list is sent to every task; tables with more than 250 million readings get longer ones
LEAST_DISTANCE = 1e-6  # readings have two decimal places; less than this is rounding in a mean of equal values


def _stretches(rows: DataFrame, before: int, length: int) -> DataFrame:
    """Hours in which each stretch of about ``length`` readings starts and the ``next`` one does, for vehicles with more readings.

    The last ``before`` readings ahead of a stretch lie in the hours from ``since`` on. Copies must not
    count there: each id sets one of 64 bits, so an hour has at least as many distinct readings as bits.
    """
    bit = F.expr("shiftleft(1L, pmod(hash(id), 64))")
    hours = rows.groupBy("vehicle_id", "__hour").agg(F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("distinct"))
    vehicle = Window.partitionBy("vehicle_id")
    earlier = vehicle.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    placed = hours.select("vehicle_id", "__hour", F.sum("rows").over(vehicle).alias("all"),
                          F.floor(F.coalesce(F.sum("rows").over(earlier), F.lit(0)) / length).alias("number"),
                          F.coalesce(F.sum("distinct").over(earlier), F.lit(0)).alias("place")).where(F.col("all") > length)
    in_order = vehicle.orderBy("place")  # the order of time, too
    enough = F.max("__hour").over(in_order.rangeBetween(Window.unboundedPreceding, -before))
    starts = placed.select("vehicle_id", "place", F.col("__hour").alias("start"), F.coalesce(enough, F.lit(-2**63)).alias("since"),
                           "number", F.lag("number", 1, -1).over(in_order).alias("previous")).where("number > previous")
    return starts.select("vehicle_id", "since", "start", F.lead("start", 1, 2**63 - 1).over(in_order).alias("next"))


def sensor_outliers(telemetry: DataFrame, before: int = 50, spreads: float = 4.0) -> DataFrame:
    """Readings with a value more than ``spreads`` standard deviations from the mean of the ``before`` readings before.

    The time of a busy vehicle is cut into stretches, each with the last readings of the one before, so
    many tasks work on it. The readings are shuffled once; there, exact copies follow each other.
    """
    rows = telemetry.select("id", "vehicle_id", "recorded_at", "ingested_at", F.floor(F.unix_micros("recorded_at") / 3_600_000_000).alias("__hour"),
                            *READINGS).where("vehicle_id is not null and recorded_at is not null")
    length = max(STRETCH, telemetry.count() // MOST_STRETCHES)
    stretches = _stretches(rows, before, length).withColumnRenamed("vehicle_id", "__vehicle")
    in_stretch = (F.col("vehicle_id") == F.col("__vehicle")) & (F.col("__hour") >= F.col("since")) & (F.col("__hour") < F.col("next"))
    placed = rows.join(F.broadcast(stretches), in_stretch, "left").select(
        "id", "vehicle_id", "recorded_at", "ingested_at", *READINGS, "start", F.coalesce(F.col("__hour") >= F.col("start"), F.lit(True)).alias("__own"))
    in_order = Window.partitionBy("vehicle_id", "start").orderBy("recorded_at", "ingested_at", "id")
    copied = F.col("recorded_at").eqNullSafe(F.lag("recorded_at").over(in_order)) & F.col("id").eqNullSafe(F.lag("id").over(in_order))
    distinct = placed.withColumn("__copied", copied).where("not __copied").drop("__copied")
    # Sums over the readings before come from running totals. These are exact decimals, so equal values have spread 0.
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = distinct.select("*", F.row_number().over(in_order).alias("__n"), *[
        F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(f"__{kind}_{name}")
        for name in READINGS for kind, value in (("sum", F.col(name)), ("squares", F.col(name) * F.col(name)))])

    def over_window(name: str) -> Column:
        return F.col(name) - F.lag(name, before).over(in_order)

    sums = totals.select("id", "vehicle_id", "recorded_at", "__n", "__own", *[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), over_window(f"__sum_{name}").alias("sum"),
                 over_window(f"__squares_{name}").alias("squares")).alias(name) for name in READINGS])
    found = sums.where(F.col("__own") & (F.col("__n") > before)).select("id", "vehicle_id", "recorded_at", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"{name}.value"), (F.col(f"{name}.sum").cast("double") / before).alias("usual"),
                 (F.sqrt((F.col(f"{name}.squares") * before - F.col(f"{name}.sum") * F.col(f"{name}.sum")).cast("double")) / before).alias("spread"))
        for name in READINGS])).alias("f"))
    away = F.abs(F.col("f.value") - F.col("f.usual"))
    return found.where(away > F.greatest(spreads * F.col("f.spread"), F.lit(LEAST_DISTANCE))).select(
        F.col("id").alias("reading_id"), "f.feature", "vehicle_id", "recorded_at", "f.value", "f.usual", "f.spread")
