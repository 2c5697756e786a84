"""Caller and vehicle-ownership checks, as joins over whole request tables.

Each API call checks its caller and, when vehicle-scoped, that the vehicle
exists, belongs to the caller and is active. Over a request table these are
left joins to the registries; ids are unique in both registries, so the joins
never multiply rows, and Catalyst picks broadcast or sort-merge from the
registry sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources of caller-carrying calls and the names they report.
CALLER_LOGS = ("telemetry_requests", "telemetry_reads", "vehicle_requests")


def with_caller_check(requests: DataFrame, users: DataFrame, flag: str = "caller_ok") -> DataFrame:
    """Add ``flag``: the caller is non-null, a users row, and active."""
    active = users.where(F.col("is_active")).select(F.col("id").alias("__caller"),
                                                   F.lit(True).alias("__active"))
    joined = requests.join(active, requests["user_id"] == active["__caller"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__active"), F.lit(False))).drop(
        "__caller", "__active")


def with_vehicle_check(requests: DataFrame, vehicles: DataFrame, flag: str = "vehicle_ok") -> DataFrame:
    """Add ``flag``: the vehicle exists, belongs to the caller and is active.

    ``vehicles`` may carry ``off_seq``, the number of the call that deactivated
    the vehicle: calls with a higher ``seq`` no longer reach it.
    """
    off_seq = F.col("off_seq") if "off_seq" in vehicles.columns else F.lit(None).cast("long")
    owners = vehicles.select(F.col("id").alias("__vid"), F.col("user_id").alias("__owner"),
                             F.col("is_active").alias("__vactive"), off_seq.alias("__off_seq"))
    joined = requests.join(owners, requests["vehicle_id"] == owners["__vid"], "left")
    ok = (F.col("__vid").isNotNull() & (F.col("__owner") == F.col("user_id"))
          & F.coalesce(F.col("__vactive"), F.lit(False)))
    if "off_seq" in vehicles.columns:
        ok = ok & F.coalesce(F.col("seq") <= F.col("__off_seq"), F.lit(True))
    return joined.withColumn(flag, F.coalesce(ok, F.lit(False))).drop("__vid", "__owner", "__vactive", "__off_seq")


def with_access_checks(requests: DataFrame, users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``caller_ok`` and ``vehicle_ok`` to wide request rows (e.g. carrying bodies).

    The checks run on the narrow distinct (request_id, seq, user_id, vehicle_id), where
    skewed callers or vehicles cost little. The flags join back by all four, so
    wide rows are shuffled once at most, evenly, and repeated calls stay as they are.
    """
    call = ("request_id", "seq", "user_id", "vehicle_id")
    flags = with_vehicle_check(with_caller_check(requests.select(*call).distinct(), users), vehicles).select(
        *[F.col(c).alias(f"__{c}") for c in call], "caller_ok", "vehicle_ok")
    same_call = F.lit(True)
    for c in call:
        same_call = same_call & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return requests.join(flags, same_call).drop(*[f"__{c}" for c in call])


def active_user_gate(logs: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """One row per caller-carrying request: (request_log, request_id, admitted)."""
    parts = [df.select(F.lit(name).alias("request_log"), "request_id", "user_id")
             for name, df in logs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return with_caller_check(union, users, "admitted").select("request_log", "request_id", "admitted")


def owned_vehicle_gate(logs: dict[str, DataFrame], users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicle-scoped calls whose caller is admitted: is the vehicle the caller's and active?

    Vehicle requests count only for PUT and DELETE; registrations name no vehicle.
    """
    parts = []
    for name, df in logs.items():
        if "method" in df.columns:
            df = df.where(F.col("method").isin("PUT", "DELETE"))
        parts.append(df.select(F.lit(name).alias("request_log"), "request_id", "user_id", "vehicle_id"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    admitted = with_caller_check(union, users).where("caller_ok")
    return with_vehicle_check(admitted, vehicles, "admitted").select(
        "request_log", "request_id", "admitted")


def lookup_users(keys: DataFrame, users: DataFrame, email_col: str = "email") -> DataFrame:
    """Find users by lower-cased email the way login does; inactive users are found too.

    The lookup matches the stored email exactly, so a stored upper-case email is
    not found. When several rows match, the smallest id wins.
    """
    stored = (users.groupBy(F.col("email").alias("__email"))
              .agg(F.min_by(F.struct("id", "is_active"), F.col("id")).alias("__user")))
    joined = keys.join(stored, F.lower(keys[email_col]) == stored["__email"], "left")
    return joined.withColumn("user_id", F.col("__user.id")).withColumn(
        "is_active", F.col("__user.is_active")).drop("__email", "__user")


def lookup_users_by_id(logs: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Every caller id of the logs with the stored user behind it, inactive users included.

    Calls are counted per caller before the join, so a caller with very many calls costs one row.
    """
    calls = None
    for log in logs.values():
        part = log.where(F.col("user_id").isNotNull()).select("user_id", "received_at")
        calls = part if calls is None else calls.unionByName(part)
    callers = calls.groupBy(F.col("user_id").alias("caller_id")).agg(
        F.count(F.lit(1)).alias("calls"), F.max("received_at").alias("last_call_at"))
    stored = users.select("id", "email", "full_name", "is_active")
    return callers.join(stored, F.col("caller_id") == F.col("id"), "left").select(
        "caller_id", F.col("id").isNotNull().alias("found"), "email", "full_name", "is_active", "calls", "last_call_at")
