"""User and vehicle registries maintained from tables of change requests.

The service commits each request on its own, in arrival order. Here a whole
request table is decided at once, with results equal to that one-at-a-time
order:

* Registration: among requests that would otherwise succeed, the lowest
  ``seq`` per lower-cased email (upper-cased VIN) wins; later ones are
  duplicates, and failed requests claim nothing.
* Updates and deletes: deactivation is final, since every change needs an
  active vehicle. A vehicle's first successful deactivation is found with one
  aggregate; every later request on it is 'not_found'. Each field then takes
  the value of the last successful update that sent it.

Every step is a join or a partially aggregated ``groupBy``, so a vehicle or
VIN that carries a large share of the requests is combined map-side before it
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import is_finite, rule_errors, stored_decimal, uuid_from
from voltaic.functions.jsonish import INTEGER_TEXT, field, json_object, kind_of, lenient_number, variant_of
from voltaic.operators.access import lookup_users, with_caller_check, with_vehicle_check

# Email shape: one '@', a non-empty local part, two or more non-empty
# dot-separated domain labels, no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"

USER_FIELDS = ("email", "full_name", "password_hash")
VEHICLE_FIELDS = ("vin", "nickname", "make", "model", "year", "battery_capacity_kwh", "odometer_km")
PATCH_FIELDS = ("nickname", "make", "model", "year", "battery_capacity_kwh", "odometer_km", "is_active")
NULLABLE_PATCH_FIELDS = ("nickname",)


def with_body_fields(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add ``__obj`` (the body object) and, per field, ``<f>__kind`` and ``<f>__text``."""
    out = df.withColumn("__obj", json_object(F.col("body"))).withColumn("__var", variant_of(F.col("body")))
    cols = []
    for f in fields:
        cols.append(kind_of(F.col("__var"), F.col("__obj"), f).alias(f"{f}__kind"))
        cols.append(field(F.col("__obj"), f).alias(f"{f}__text"))
    return out.select("*", *cols).drop("__var")


def _kind(f: str) -> Column:
    return F.col(f"{f}__kind")


def _text(f: str) -> Column:
    return F.col(f"{f}__text")


def _number(f: str) -> Column:
    """A JSON number or numeric string as double; booleans and other text give null."""
    return F.when(_kind(f).isin("number", "string"), lenient_number(_text(f)))


def _integer(f: str) -> Column:
    return F.when(_kind(f).isin("number", "string") & _text(f).rlike(INTEGER_TEXT),
                  F.trim(_text(f)).try_cast("double"))


def _string_len_between(f: str, lo: int, hi: int) -> Column:
    return (_kind(f) == "string") & F.length(_text(f)).between(lo, hi)


def _sent(f: str) -> Column:
    return _kind(f).isNotNull()


def _sent_value(f: str) -> Column:
    return _kind(f).isNotNull() & (_kind(f) != "null")


def _body_errors(broken: dict[str, Column]) -> Column:
    return F.when(F.col("__obj").isNull(), F.array(F.lit("body"))).otherwise(rule_errors(broken))


# --------------------------------------------------------------------------- users


def validate_users(signups: DataFrame) -> DataFrame:
    """Sign-up bodies: well-formed email, optional name up to 255 chars, hash present."""
    b = with_body_fields(signups, USER_FIELDS)
    return b.select("request_id", *_user_checks())


def _user_checks() -> list[Column]:
    broken = {
        "email": ~(F.coalesce((_kind("email") == "string") & _text("email").rlike("(?U)" + EMAIL_PATTERN), F.lit(False))),
        "full_name": _sent_value("full_name") & ~F.coalesce(_string_len_between("full_name", 0, 255), F.lit(False)),
        "password_hash": ~F.coalesce(_kind("password_hash") == "string", F.lit(False)),
    }
    errors = _body_errors(broken)
    return [(F.size(errors) == 0).alias("valid"), errors.alias("errors")]


def register_users(signups: DataFrame, users: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decide sign-ups in arrival order: 'invalid', 'duplicate' or 'ok'.

    Returns request columns plus ``status``, ``email`` (lower-cased, ok rows only)
    and the sent ``full_name``/``password_hash`` for building the snapshot, then
    the columns of ``signups`` named in ``keep``.
    """
    b = with_body_fields(signups, USER_FIELDS).select("*", *_user_checks())
    b = b.withColumn("__email", F.when(F.col("valid"), F.lower(_text("email"))))
    taken = users.groupBy(F.col("email").alias("__email")).agg(F.lit(True).alias("__taken"))
    b = b.join(taken, "__email", "left")
    claim = F.col("valid") & F.col("__taken").isNull()
    winners = (b.where(claim).groupBy("__email").agg(F.min("seq").alias("__winner")))
    b = b.join(winners, "__email", "left")
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("__taken").isNotNull() | (F.col("seq") > F.col("__winner")), "duplicate")
              .otherwise("ok"))
    return b.select("request_id", "seq", "received_at", status.alias("status"),
                    F.when(status == "ok", F.col("__email")).alias("email"),
                    F.when(_kind("full_name") == "string", _text("full_name")).alias("full_name"),
                    _text("password_hash").alias("password_hash"), *keep)


def users_snapshot(users: DataFrame, decided_signups: DataFrame) -> DataFrame:
    """Stored users unchanged plus one new active user per 'ok' sign-up."""
    new = decided_signups.where(F.col("status") == "ok").select(
        uuid_from("user", "request_id").alias("id"), "email", "full_name", "password_hash",
        F.lit(True).alias("is_active"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return users.select(*new.columns).unionByName(new)


def signup_lookup(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Stored user for each sign-up carrying a string email, found as login finds it."""
    b = with_body_fields(signups, ("email",)).where(_kind("email") == "string")
    keys = b.select("request_id", _text("email").alias("email"))
    return lookup_users(keys, users).select("request_id", "user_id", "is_active")


# --------------------------------------------------------------------------- vehicle registration


def _vehicle_checks() -> list[Column]:
    capacity = _number("battery_capacity_kwh")
    odometer = _number("odometer_km")
    year = _integer("year")
    broken = {
        "vin": ~F.coalesce(_string_len_between("vin", 8, 32), F.lit(False)),
        "nickname": _sent_value("nickname") & ~F.coalesce(_string_len_between("nickname", 0, 100), F.lit(False)),
        "make": ~F.coalesce(_string_len_between("make", 1, 100), F.lit(False)),
        "model": ~F.coalesce(_string_len_between("model", 1, 100), F.lit(False)),
        "year": ~F.coalesce(year.between(1990, 2100), F.lit(False)),
        "battery_capacity_kwh": ~F.coalesce(is_finite(capacity) & (capacity > 0), F.lit(False)),
        "odometer_km": _sent("odometer_km") & ~F.coalesce(is_finite(odometer) & (odometer >= 0), F.lit(False)),
    }
    errors = _body_errors(broken)
    return [(F.size(errors) == 0).alias("valid"), errors.alias("errors")]


def validate_vehicles(vehicle_requests: DataFrame) -> DataFrame:
    """Registration (POST) bodies with the sorted names of broken fields."""
    b = with_body_fields(vehicle_requests.where(F.col("method") == "POST"), VEHICLE_FIELDS)
    return b.select("request_id", *_vehicle_checks())


def register_vehicles(vehicle_requests: DataFrame, users: DataFrame, vehicles: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Decide registrations in arrival order; keeps the typed new-vehicle columns and those named in ``keep``.

    'unauthorized', 'invalid', 'duplicate' (upper-cased VIN stored for any owner,
    deleted included, or claimed by an earlier 'ok'), 'unstorable' (VIN longer
    than 32 once upper-cased, or a decimal overflow), else 'ok'.
    """
    posts = vehicle_requests.where(F.col("method") == "POST")
    b = with_caller_check(with_body_fields(posts, VEHICLE_FIELDS), users).select("*", *_vehicle_checks())
    vin = F.upper(_text("vin"))
    capacity = stored_decimal(_number("battery_capacity_kwh"), 10)
    odometer = F.when(_sent("odometer_km"), stored_decimal(_number("odometer_km"), 12)).otherwise(
        F.lit(0).cast("decimal(12,2)"))
    b = b.withColumn("__vin", F.when(F.col("caller_ok") & F.col("valid"), vin)).withColumn(
        "__capacity", capacity).withColumn("__odometer", odometer)
    storable = (F.length("__vin") <= 32) & F.col("__capacity").isNotNull() & F.col("__odometer").isNotNull()
    b = b.withColumn("__storable", F.coalesce(storable, F.lit(False)))
    stored = vehicles.groupBy(F.col("vin").alias("__vin")).agg(F.lit(True).alias("__taken"))
    b = b.join(stored, "__vin", "left")
    winners = (b.where(F.col("__vin").isNotNull() & F.col("__taken").isNull() & F.col("__storable"))
               .groupBy("__vin").agg(F.min("seq").alias("__winner")))
    b = b.join(winners, "__vin", "left")
    status = (F.when(~F.col("caller_ok"), "unauthorized")
              .when(~F.col("valid"), "invalid")
              .when(F.col("__taken").isNotNull() | (F.col("seq") > F.col("__winner")), "duplicate")
              .when(~F.col("__storable"), "unstorable")
              .otherwise("ok"))
    ok = status == "ok"
    return b.select(
        "request_id", "seq", "received_at", "user_id", status.alias("status"),
        F.when(ok, F.col("__vin")).alias("vin"),
        F.when(_kind("nickname") == "string", _text("nickname")).alias("nickname"),
        _text("make").alias("make"), _text("model").alias("model"),
        _integer("year").try_cast("int").alias("year"),
        F.col("__capacity").alias("battery_capacity_kwh"), F.col("__odometer").alias("odometer_km"), *keep)


def new_vehicles(decided_posts: DataFrame) -> DataFrame:
    """Registry rows of the accepted registrations."""
    return decided_posts.where(F.col("status") == "ok").select(
        uuid_from("vehicle", "request_id").alias("id"), "user_id", "vin", "nickname", "make", "model", "year",
        "battery_capacity_kwh", "odometer_km", F.lit(True).alias("is_active"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


# --------------------------------------------------------------------------- updates and deletes


def _patch_checks() -> list[Column]:
    year = _integer("year")
    capacity = _number("battery_capacity_kwh")
    odometer = _number("odometer_km")
    broken = {f: _sent_value(f) & ~F.coalesce(_string_len_between(f, 0, 100), F.lit(False))
              for f in ("nickname", "make", "model")}
    broken["year"] = _sent_value("year") & ~F.coalesce(year.between(1990, 2100), F.lit(False))
    broken["battery_capacity_kwh"] = _sent_value("battery_capacity_kwh") & ~F.coalesce(
        is_finite(capacity) & (capacity > 0), F.lit(False))
    broken["odometer_km"] = _sent_value("odometer_km") & ~F.coalesce(
        is_finite(odometer) & (odometer >= 0), F.lit(False))
    broken["is_active"] = _sent_value("is_active") & ~F.coalesce(_kind("is_active") == "boolean", F.lit(False))
    errors = _body_errors(broken)
    known = F.array(*[F.lit(f) for f in PATCH_FIELDS])
    set_fields = F.when(F.col("__obj").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.filter(F.map_keys("__obj"), lambda k: F.array_contains(known, k))))
    return [(F.size(errors) == 0).alias("valid"), errors.alias("errors"), set_fields.alias("set_fields")]


def validate_vehicle_patches(vehicle_requests: DataFrame) -> DataFrame:
    """Update (PUT) bodies: which known fields were sent, which break a rule."""
    b = with_body_fields(vehicle_requests.where(F.col("method") == "PUT"), PATCH_FIELDS)
    return b.select("request_id", *_patch_checks())


def _patch_values() -> list[Column]:
    """Typed values of the patch fields as they would be stored."""
    return [
        F.when(_kind("nickname") == "string", _text("nickname")).alias("v_nickname"),
        F.when(_kind("make") == "string", _text("make")).alias("v_make"),
        F.when(_kind("model") == "string", _text("model")).alias("v_model"),
        _integer("year").try_cast("int").alias("v_year"),
        stored_decimal(_number("battery_capacity_kwh"), 10).alias("v_battery_capacity_kwh"),
        stored_decimal(_number("odometer_km"), 12).alias("v_odometer_km"),
        F.when(_kind("is_active") == "boolean", _text("is_active") == "true").alias("v_is_active"),
    ]


def decide_vehicle_changes(vehicle_requests: DataFrame, users: DataFrame, vehicles: DataFrame,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Status of every PUT and DELETE, judged together in arrival order.

    PUT: 'unauthorized', 'invalid', 'not_found', 'unstorable' (a sent null for a
    field other than nickname, or a decimal overflow), 'ok'. DELETE:
    'unauthorized', 'not_found', 'ok'. A vehicle is not found once an earlier
    'ok' DELETE, or 'ok' PUT with is_active false, has deactivated it.
    Keeps ``sent_<field>`` flags and typed ``v_<field>`` values for the snapshot,
    and the request columns named in ``keep``.
    """
    changes = vehicle_requests.where(F.col("method").isin("PUT", "DELETE"))
    b = with_body_fields(changes, PATCH_FIELDS)
    b = with_vehicle_check(with_caller_check(b, users), vehicles)
    is_put = F.col("method") == "PUT"
    b = b.select("*", *_patch_checks(), *_patch_values())
    valid = F.when(is_put, F.col("valid")).otherwise(F.lit(True))
    bad_null = F.lit(False)
    for f in PATCH_FIELDS:
        if f not in NULLABLE_PATCH_FIELDS:
            bad_null = bad_null | (_kind(f) == "null")
    overflow = ((_sent_value("battery_capacity_kwh") & F.col("v_battery_capacity_kwh").isNull())
                | (_sent_value("odometer_km") & F.col("v_odometer_km").isNull()))
    storable = F.when(is_put, ~F.coalesce(bad_null | overflow, F.lit(False))).otherwise(F.lit(True))
    deactivates = ~is_put | F.coalesce(F.col("v_is_active") == F.lit(False), F.lit(False))
    b = b.withColumn("__valid", valid).withColumn("__storable", storable).withColumn(
        "__deactivates", deactivates)
    reachable = F.col("caller_ok") & F.col("__valid") & F.col("vehicle_ok")
    first_off = (b.where(reachable & F.col("__storable") & F.col("__deactivates"))
                 .groupBy("vehicle_id").agg(F.min("seq").alias("__off_seq")))
    b = b.join(first_off, "vehicle_id", "left")
    gone = F.coalesce(F.col("seq") > F.col("__off_seq"), F.lit(False))
    status = (F.when(~F.col("caller_ok"), "unauthorized")
              .when(~F.col("__valid"), "invalid")
              .when(~F.col("vehicle_ok") | gone, "not_found")
              .when(~F.col("__storable"), "unstorable")
              .otherwise("ok"))
    sent = [_sent(f).alias(f"sent_{f}") for f in PATCH_FIELDS]
    return b.select("request_id", "seq", "received_at", "user_id", "vehicle_id", "method",
                    status.alias("status"), *sent, *[f"v_{f}" for f in PATCH_FIELDS], *keep)


def apply_vehicle_changes(vehicles: DataFrame, decided_changes: DataFrame) -> DataFrame:
    """Stored vehicles after the 'ok' updates and deletes.

    Each sent field takes the value of the last 'ok' PUT that sent it (an explicit
    null clears the nickname); a deactivation sets is_active false; updated_at
    moves to the arrival time of the last 'ok' request that changed a stored value.

    Updates are turned into one long row per (vehicle, field, request). A field's
    last change is the first request of the final run of equal values, found
    with aggregates (final value, then the last request sending a different one)
    instead of an ordered scan per vehicle.
    """
    value_fields = [f for f in PATCH_FIELDS if f != "is_active"]
    ok = decided_changes.where(F.col("status") == "ok")
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"sent_{f}").alias("sent"),
                                 F.col(f"v_{f}").cast("string").alias("value")) for f in value_fields])
    long = (ok.where(F.col("method") == "PUT")
            .select("vehicle_id", "seq", "received_at", F.explode(entries).alias("__e"))
            .where(F.col("__e.sent"))
            .select("vehicle_id", "seq", "received_at", F.col("__e.field").alias("field"),
                    F.col("__e.value").alias("value")))
    finals = long.groupBy("vehicle_id", "field").agg(F.max_by(F.struct("value"), "seq").alias("__final"))
    marked = long.join(finals, ["vehicle_id", "field"]).withColumn(
        "__differs", ~F.col("value").eqNullSafe(F.col("__final.value")))
    runs = marked.groupBy("vehicle_id", "field").agg(
        F.max(F.when(F.col("__differs"), F.col("seq"))).alias("__last_diff"),
        F.first("__final").alias("__final"),
        F.min_by("received_at", F.when(~F.col("__differs"), F.col("seq"))).alias("__first_same_at"),
        F.max(F.when(~F.col("__differs"), F.col("seq"))).alias("__last_same_seq"))
    # The trailing run starts after the last differing request; its first request is
    # the change, found with one more pass only where a differing request exists.
    trailing = (marked.join(runs.select("vehicle_id", "field", "__last_diff"), ["vehicle_id", "field"])
                .where(~F.col("__differs") & (F.col("seq") > F.col("__last_diff")))
                .groupBy("vehicle_id", "field").agg(F.min_by("received_at", "seq").alias("__run_start_at")))
    stored_long = vehicles.select(F.col("id").alias("vehicle_id"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("stored")) for f in value_fields]))
        .alias("__s")).select("vehicle_id", F.col("__s.field").alias("field"), F.col("__s.stored").alias("stored"))
    fields = (runs.join(trailing, ["vehicle_id", "field"], "left")
              .join(stored_long, ["vehicle_id", "field"], "left"))
    changed_at = (F.when(F.col("__last_diff").isNotNull(), F.col("__run_start_at"))
                  .when(~F.col("stored").eqNullSafe(F.col("__final.value")), F.col("__first_same_at")))
    per_vehicle = fields.groupBy("vehicle_id").agg(
        F.max(changed_at).alias("__changed_at"),
        F.map_from_entries(F.collect_list(F.struct("field", "__final"))).alias("__finals"))
    deactivation = ok.where((F.col("method") == "DELETE")
                            | F.coalesce(F.col("v_is_active") == F.lit(False), F.lit(False))) \
        .groupBy("vehicle_id").agg(F.min_by("received_at", "seq").alias("__off_at"))
    out = (vehicles.join(per_vehicle.withColumnRenamed("vehicle_id", "id"), "id", "left")
           .join(deactivation.withColumnRenamed("vehicle_id", "id"), "id", "left"))
    types = dict(vehicles.dtypes)
    cols = []
    for c in vehicles.columns:
        if c in value_fields:
            sent = F.try_element_at(F.col("__finals"), F.lit(c))
            cols.append(F.when(sent.isNotNull(), sent["value"].cast(types[c])).otherwise(F.col(c)).alias(c))
        elif c == "is_active":
            cols.append((F.col("is_active") & F.col("__off_at").isNull()).alias("is_active"))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("__off_at"), F.col("__changed_at"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def vehicles_snapshot(vehicles: DataFrame, decided_posts: DataFrame, decided_changes: DataFrame) -> DataFrame:
    """The registry after all registrations, updates and deletes."""
    return apply_vehicle_changes(vehicles, decided_changes).unionByName(
        new_vehicles(decided_posts).select(*vehicles.columns))
