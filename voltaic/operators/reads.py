"""Read endpoints answered for the whole fleet at once.

"Newest N readings of a vehicle" becomes a per-vehicle top-N: Spark plans it as
a partial WindowGroupLimit before the shuffle and a final one after it, so even
a vehicle that holds a third of all readings sends at most N rows per map task
across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import newest_first, readings_as_double
from voltaic.operators.access import with_caller_check, with_vehicle_check
from voltaic.schemas import READINGS, TELEMETRY_COLUMNS

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def public_telemetry(telemetry: DataFrame) -> DataFrame:
    """Readings in their outward form: every column, decimals as doubles."""
    return telemetry.select("id", "user_id", "vehicle_id", *readings_as_double(READINGS),
                            "recorded_at", "ingested_at")


def me_profiles(users: DataFrame) -> DataFrame:
    """Public profile of every active user; the password hash never leaves."""
    return users.where(F.col("is_active")).select(
        "id", "email", "full_name", "is_active", "created_at", "updated_at")


def reachable_vehicles(users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Active vehicles whose owner is an active user."""
    owners = users.where(F.col("is_active")).select(F.col("id").alias("__owner"))
    return (vehicles.where(F.col("is_active"))
            .join(owners, vehicles["user_id"] == owners["__owner"], "left_semi"))


def recent_telemetry(telemetry: DataFrame, users: DataFrame, vehicles: DataFrame,
                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` newest readings of every reachable vehicle, ranked from 1.

    A vehicle's readings are those carrying its id and its owner's id. Order is
    recorded_at, then ingested_at, then id, all descending; exact copies count
    separately.
    """
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"invalid: limit must be within 1..{MAX_LIMIT}, got {limit}")
    keys = reachable_vehicles(users, vehicles).select(
        F.col("id").alias("vehicle_id"), "user_id")
    window = Window.partitionBy("vehicle_id", "user_id").orderBy(*newest_first())
    # Ranked before the join: the limit then cuts busy vehicles before any shuffle of readings.
    ranked = telemetry.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= limit)
    return ranked.join(keys, ["vehicle_id", "user_id"], "left_semi").select("user_id", "vehicle_id", F.col("rank").cast("int"), "id",
                         *readings_as_double(READINGS), "recorded_at", "ingested_at")


def vehicle_recent_telemetry(telemetry: DataFrame, users: DataFrame, vehicles: DataFrame,
                             caller: str, vehicle_id: str, limit: int | None = None) -> DataFrame:
    """Answer one read call, refusing it as the endpoint would.

    Fails with 'unauthorized' (caller not an active user), 'invalid' (limit not in
    1..500) or 'not_found' (vehicle unknown, not the caller's or inactive), checked
    in that order. The checks are two tiny lookups; the answer is a filtered
    top-N that Spark runs as TakeOrderedAndProject.
    """
    limit = DEFAULT_LIMIT if limit is None else limit
    caller_ok = users.where((F.col("id") == caller) & F.col("is_active")).limit(1).count() > 0
    if not caller_ok:
        raise PermissionError("unauthorized")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError("invalid")
    owned = vehicles.where((F.col("id") == vehicle_id) & (F.col("user_id") == caller)
                           & F.col("is_active")).limit(1).count() > 0
    if not owned:
        raise LookupError("not_found")
    rows = (telemetry.where((F.col("vehicle_id") == vehicle_id) & (F.col("user_id") == caller))
            .orderBy(*newest_first()).limit(limit))
    # The window ranks at most ``limit`` (<= 500) rows, so one partition is enough.
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    return ranked.select(F.col("rank").cast("int"), "id", "vehicle_id", *readings_as_double(READINGS),
                         "recorded_at", "ingested_at")


def list_vehicles(users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every active user's active vehicles, newest registration first, ranked per user."""
    window = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (reachable_vehicles(users, vehicles)
            .withColumn("rank", F.row_number().over(window).cast("int"))
            .select("user_id", "rank", "id", "vin", "nickname", "make", "model", "year",
                    F.col("battery_capacity_kwh").cast("double"), F.col("odometer_km").cast("double"),
                    "is_active", "created_at", "updated_at"))


def vehicle_totals(users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each active user's number of active vehicles and their ids in list order.

    Partial aggregation combines each map task's vehicles before the shuffle;
    users without vehicles get 0 and an empty list through the outer join.
    """
    owners = users.where(F.col("is_active")).select(F.col("id").alias("user_id"))
    per_user = (vehicles.where(F.col("is_active"))
                .groupBy("user_id")
                .agg(F.count("id").alias("total"),
                     F.sort_array(F.collect_list(F.struct("created_at", "id")), asc=False).alias("__v")))
    joined = owners.join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.transform("__v", lambda s: s["id"]), F.array().cast("array<string>"))
        .alias("vehicle_ids"))


def _limit_from_text(text):
    """The limit a read call asked for: null text means the default, else an integer 1..500."""
    trimmed = F.trim(text)
    as_int = F.when(trimmed.rlike(r"^[+-]?\d{1,9}$"), trimmed.try_cast("int"))
    return F.when(text.isNull(), F.lit(DEFAULT_LIMIT)).when(as_int.between(1, MAX_LIMIT), as_int)


def telemetry_read_status(reads: DataFrame, users: DataFrame, vehicles: DataFrame,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Status of each logged read call and the limit it applies, with the call's columns named in ``keep``.

    'unauthorized', then 'invalid' (limit text not an integer in 1..500), then
    'not_found' (vehicle unknown, foreign or inactive), else 'ok'.
    """
    checked = with_vehicle_check(with_caller_check(reads, users), vehicles)
    limit = _limit_from_text(F.col("limit_param"))
    status = (F.when(~F.col("caller_ok"), "unauthorized")
              .when(limit.isNull(), "invalid")
              .when(~F.col("vehicle_ok"), "not_found")
              .otherwise("ok"))
    return checked.select("request_id", "seq", status.alias("status"),
                          F.when(status == "ok", limit).cast("int").alias("effective_limit"),
                          "received_at", "user_id", "vehicle_id", *keep)


# Reads that must only see readings stored before they arrived ("as of" reads).
# Calls to a vehicle with few readings are compared with all of these. For busier vehicles:
# Ingest times are microseconds shifted by 2**62 so they are positive. The readings
# visible to a call arriving at time X are those with ingest time in [0, X + 1). In
# base 16 this range splits into at most 15 aligned blocks per digit of X + 1. The
# newest readings of each block are ranked once and shared by all calls. A call for N
# readings needs none older than the N-th newest of any of its blocks, which rules out
# most blocks before their readings are fetched. The last digits, about four
# seconds, are not split: readings stored that shortly before a call are compared one
# by one.
BUSY_READINGS = 1000
_TIME_SHIFT = 1 << 62
_DIGIT_BITS = 4
_BASE_LEVEL = 22
_LEVELS = tuple(range(_BASE_LEVEL, 63, _DIGIT_BITS))


def _blocks_before(x: str) -> Column:
    """The (level, block) pairs that make up [0, x), down to the base level."""
    def of_level(level: int) -> Column:
        upper = F.shiftright(F.col(x), level)
        digit = upper.bitwiseAND((1 << _DIGIT_BITS) - 1)
        return F.when(digit > 0, F.transform(F.sequence(upper - digit, upper - 1), lambda block: F.struct(
            F.lit(level).alias("level"), block.alias("block"))))
    return F.flatten(F.array_compact(F.array(*map(of_level, _LEVELS))))


def _blocks_asked_for() -> Column:
    """The (level, block) pairs of a reading stored at __u that calls arriving from __first to __last can ask for.

    A call asks only for blocks before its own that lie in the same block of the next level.
    """
    def of_level(level: int) -> Column:
        block, next_level = F.shiftright("__u", level), min(level + _DIGIT_BITS, 63)
        around = F.shiftright("__u", next_level).between(F.shiftright("__first", next_level), F.shiftright("__last", next_level))
        return F.when(around & (block < F.shiftright("__last", level)), F.struct(F.lit(level).alias("level"), block.alias("block")))
    return F.array_compact(F.array(*map(of_level, _LEVELS)))


def _newest_in_blocks(calls: DataFrame, rows: DataFrame) -> DataFrame:
    """For each call, its newest readings from the time blocks before it, and few others."""
    block_key = ["vehicle_id", "user_id", "__level", "__block"]
    call_blocks = calls.select("request_id", "vehicle_id", "user_id", "__limit", F.explode(_blocks_before("__x")).alias("__b")).select(
        "request_id", "vehicle_id", "user_id", "__limit", F.col("__b.level").alias("__level"), F.col("__b.block").alias("__block"))
    # What some call asks for: readings go into no other block, and no deeper into one than the largest limit.
    needed = call_blocks.groupBy(*block_key).agg(F.max("__limit").alias("__most"))
    arrivals = calls.agg(F.min("__x").alias("__first"), F.max("__x").alias("__last"))
    in_blocks = rows.crossJoin(F.broadcast(arrivals)).withColumn("__b", F.explode(_blocks_asked_for())).select(
        *TELEMETRY_COLUMNS, F.col("__b.level").alias("__level"), F.col("__b.block").alias("__block"))
    place = F.row_number().over(Window.partitionBy(*block_key).orderBy(*newest_first()))
    # Ranked before any join, so that each task keeps only the newest readings of a block.
    newest = (in_blocks.withColumn("__r", place).where(F.col("__r") <= MAX_LIMIT).join(needed, block_key)
              .where(F.col("__r") <= F.col("__most")).drop("__most"))
    times = newest.groupBy(*block_key).agg(F.sort_array(F.collect_list("recorded_at"), asc=False).alias("__times"))
    oldest = F.max("__nth").over(Window.partitionBy("request_id"))
    useful = (call_blocks.join(times, block_key)
              .select("request_id", "__limit", *block_key, F.try_element_at("__times", F.lit(1)).alias("__latest"),
                      F.try_element_at("__times", F.col("__limit")).alias("__nth"))
              .withColumn("__oldest", oldest).where(F.col("__oldest").isNull() | (F.col("__latest") >= F.col("__oldest"))))
    return (useful.join(newest, block_key)
            .where((F.col("__r") <= F.col("__limit")) & (F.col("__oldest").isNull() | (F.col("recorded_at") >= F.col("__oldest"))))
            .select("request_id", "__limit", *TELEMETRY_COLUMNS))


def telemetry_read_rows(decided_reads: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Answer every 'ok' read call with the readings it would have seen on arrival.

    For each call: the newest ``effective_limit`` readings with its vehicle and
    caller whose ingested_at is at or before its received_at, ranked by
    recorded_at, ingested_at, id (descending).
    """
    vehicle = ["vehicle_id", "user_id"]
    answer = ["request_id", "__limit", *TELEMETRY_COLUMNS]
    calls = (decided_reads.where(F.col("status") == "ok")
             .select("request_id", "vehicle_id", "user_id", F.col("effective_limit").alias("__limit"),
                     (F.unix_micros("received_at") + F.lit(_TIME_SHIFT + 1)).alias("__x")))
    rows = telemetry.select(*TELEMETRY_COLUMNS, (F.unix_micros("ingested_at") + F.lit(_TIME_SHIFT)).alias("__u"))
    # At most one vehicle in a thousand readings is busy, so their keys fit a broadcast. It also keeps
    # a vehicle with a large share of all readings out of the joins by vehicle.
    busy = F.broadcast(rows.groupBy(*vehicle).count().where(F.col("count") > BUSY_READINGS).select(*vehicle))
    quiet_calls, busy_calls = calls.join(busy, vehicle, "left_anti"), calls.join(busy, vehicle, "left_semi")
    quiet_rows, busy_rows = rows.join(busy, vehicle, "left_anti"), rows.join(busy, vehicle, "left_semi")
    of_quiet = quiet_calls.join(quiet_rows, vehicle).where(F.col("__u") < F.col("__x")).select(*answer)
    recent = (busy_calls.withColumn("__block", F.shiftright("__x", _BASE_LEVEL))
              .join(busy_rows.withColumn("__block", F.shiftright("__u", _BASE_LEVEL)), [*vehicle, "__block"])
              .where(F.col("__u") < F.col("__x")).select(*answer))
    ranked = of_quiet.unionByName(_newest_in_blocks(busy_calls, busy_rows)).unionByName(recent).withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*newest_first())))
    return ranked.where(F.col("rank") <= F.col("__limit")).select(
        "request_id", F.col("rank").cast("int"), "id", "vehicle_id", *readings_as_double(READINGS),
        "recorded_at", "ingested_at")
