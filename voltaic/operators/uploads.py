"""Telemetry uploads: parse, validate, conform and stamp a table of upload calls.

An upload call is a row ``(request_id, seq, received_at, user_id, vehicle_id, body)``
whose body is ``{"records": [ {seven readings, "recorded_at"?}, ... ]}``. All
checks run as column expressions (``from_json`` and higher-order functions over
the record array) inside one projection per request, so deciding a batch needs
no explode and no shuffle; only accepted batches are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import is_finite, reading_decimal, rule_errors, uuid_from
from voltaic.functions.jsonish import (event_time, field, has_key, is_json_null,
                                       json_value, lenient_number)
from voltaic.operators.access import with_access_checks
from voltaic.schemas import READINGS

MIN_RECORDS = 1
MAX_RECORDS = 500

# Reading bounds: battery 0..100, voltage > 0, speed >= 0, distance >= 0;
# current and both temperatures are unbounded.
STATUS_ORDER = ("unauthorized", "invalid", "not_found", "unstorable", "ok")


def parse_record(text: Column) -> Column:
    """One record's JSON text as a struct of seven doubles, its time and time state."""
    return record_from_object(F.from_json(text, "map<string,string>"))


def record_from_object(obj: Column) -> Column:
    """A parsed record object (map of leaf texts) as the typed record struct."""
    time_text = field(obj, "recorded_at")
    parsed_time = event_time(time_text)
    state = (F.when(~has_key(obj, "recorded_at"), F.lit("absent"))
             .when(is_json_null(obj, "recorded_at"), F.lit("null"))
             .when(parsed_time.isNotNull(), F.lit("ok"))
             .otherwise(F.lit("bad")))
    return F.struct(*[lenient_number(field(obj, k)).alias(k) for k in READINGS],
                    parsed_time.alias("recorded_at"), state.alias("time_state"))


def record_errors(rec: Column) -> Column:
    """Sorted names of the broken reading rules of a parsed record."""
    broken = {k: ~is_finite(rec[k]) for k in READINGS}
    broken["battery_percentage"] = broken["battery_percentage"] | (rec["battery_percentage"] < 0) | (
        rec["battery_percentage"] > 100)
    broken["voltage_v"] = broken["voltage_v"] | (rec["voltage_v"] <= 0)
    broken["speed_kph"] = broken["speed_kph"] | (rec["speed_kph"] < 0)
    broken["distance_km"] = broken["distance_km"] | (rec["distance_km"] < 0)
    broken["recorded_at"] = rec["time_state"] == "bad"
    return rule_errors(broken)


def record_storable(rec: Column) -> Column:
    """Every reading fits its stored decimal after rounding to two places."""
    fits = [reading_decimal(k, rec[k]).isNotNull() for k in READINGS]
    out = fits[0]
    for f in fits[1:]:
        out = out & f
    return out


def with_batches(requests: DataFrame) -> DataFrame:
    """Add the parsed batch: ``record_count``, ``batch_shape_ok`` and ``records`` (structs).

    ``records`` is null unless the body is an object whose 'records' is an array
    of objects; ``record_count`` is the array length whenever 'records' is an array.
    """
    arr = json_value(F.col("body"), "records: array<string>")["records"]
    objects = json_value(F.col("body"), "records: array<map<string,string>>")["records"]
    all_objects = F.forall("__objects", lambda record: record.isNotNull())
    return (requests
            .withColumn("__arr", arr).withColumn("__objects", objects)
            .withColumn("record_count", F.size("__arr").cast("int"))
            .withColumn("batch_shape_ok", F.coalesce(F.col("__arr").isNotNull() & all_objects, F.lit(False)))
            .withColumn("records", F.when(F.col("batch_shape_ok"), F.transform("__objects", record_from_object)))
            .drop("__arr", "__objects"))


def batch_valid(records: Column, shape_ok: Column, count: Column) -> Column:
    """Shape, size 1..500 and every record valid; one bad record rejects the batch."""
    every_valid = F.forall(records, lambda r: F.size(record_errors(r)) == 0)
    return F.coalesce(shape_ok & count.between(MIN_RECORDS, MAX_RECORDS) & every_valid, F.lit(False))


def parse_telemetry_batches(requests: DataFrame) -> DataFrame:
    """One typed row per record in input order; other requests keep one row with null position."""
    b = with_batches(requests)
    usable = F.when(F.col("batch_shape_ok") & (F.col("record_count") > 0), F.col("records"))
    exploded = b.select("request_id", F.posexplode_outer(usable).alias("position", "rec"))
    return exploded.select("request_id", F.col("position").cast("int"),
                           *[F.col("rec")[k].alias(k) for k in READINGS],
                           F.col("rec.recorded_at").alias("recorded_at"),
                           F.col("rec.time_state").alias("time_state"))


def _records_of(batches: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed batches into (keep..., position, rec)."""
    return batches.select(*keep, F.posexplode("records").alias("position", "rec")).withColumn(
        "position", F.col("position").cast("int"))


def validate_telemetry(requests: DataFrame) -> DataFrame:
    """Each uploaded record with the sorted names of its broken rules."""
    b = with_batches(requests).where(F.col("record_count") > 0)
    recs = _records_of(b, "request_id").withColumn("errors", record_errors(F.col("rec")))
    return recs.select("request_id", "position", (F.size("errors") == 0).alias("valid"), "errors")


def validate_batches(requests: DataFrame) -> DataFrame:
    """Per upload: record count and whether the whole batch passes validation."""
    b = with_batches(requests)
    return b.select("request_id", "record_count",
                    batch_valid(F.col("records"), F.col("batch_shape_ok"), F.col("record_count")).alias("valid"))


def _valid_records(requests: DataFrame, *keep: str) -> DataFrame:
    # Invalid batches are emptied, not filtered: Spark would push a filter below the parse and parse twice.
    b = with_batches(requests)
    valid = batch_valid(F.col("records"), F.col("batch_shape_ok"), F.col("record_count"))
    rows = b.select(*keep, F.posexplode_outer(F.when(valid, F.col("records"))).alias("position", "rec"))
    return rows.where(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("int"))


def conform_columns(rec: Column) -> list[Column]:
    """The seven readings of a parsed record in their stored decimal types."""
    return [reading_decimal(k, rec[k]).alias(k) for k in READINGS]


def conform_types(requests: DataFrame) -> DataFrame:
    """Valid records rounded into their stored decimal types; overflow flagged as not storable."""
    recs = _valid_records(requests, "request_id")
    return recs.select("request_id", "position", *conform_columns(F.col("rec")),
                       record_storable(F.col("rec")).alias("storable"))


def default_columns(rec: Column) -> list[Column]:
    """Row id, device time (arrival time when absent or null) and ingest time."""
    return [uuid_from("telemetry", "request_id", "position").alias("id"),
            F.coalesce(rec["recorded_at"], F.col("received_at")).alias("recorded_at"),
            F.col("received_at").alias("ingested_at")]


def fill_defaults(requests: DataFrame) -> DataFrame:
    """Valid records with their row id and times."""
    recs = _valid_records(requests, "request_id", "received_at")
    return recs.select("request_id", "position", *default_columns(F.col("rec")))


def judge_uploads(requests: DataFrame, users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Decide each upload's status before anything is stored.

    First that applies: 'unauthorized' (caller null, unknown or inactive),
    'invalid' (batch shape or any record), 'not_found' (vehicle unknown, foreign
    or inactive), 'unstorable' (a rounded reading overflows its column), 'ok'.
    Keeps the request columns, ``record_count`` and the parsed ``records``.
    """
    checked = with_access_checks(with_batches(requests), users, vehicles)
    valid = batch_valid(F.col("records"), F.col("batch_shape_ok"), F.col("record_count"))
    storable = F.coalesce(F.forall("records", record_storable), F.lit(False))
    status = (F.when(~F.col("caller_ok"), "unauthorized")
              .when(~valid, "invalid")
              .when(~F.col("vehicle_ok"), "not_found")
              .when(~storable, "unstorable")
              .otherwise("ok"))
    return checked.withColumn("status", status).drop("caller_ok", "vehicle_ok", "batch_shape_ok")


def ingest_status(requests: DataFrame, users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One status and record count per upload call."""
    return judge_uploads(requests, users, vehicles).select("request_id", "seq", "status", "record_count")


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Telemetry rows of every 'ok' upload, stamped with owner, vehicle, id and times."""
    recs = _records_of(judged.where(F.col("status") == "ok"),
                       "request_id", "user_id", "vehicle_id", "received_at")
    return recs.select("request_id", "position", default_columns(F.col("rec"))[0], "user_id", "vehicle_id",
                       *conform_columns(F.col("rec")), *default_columns(F.col("rec"))[1:])


def ingest_telemetry(requests: DataFrame, users: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows to store for the accepted uploads, with their request id and position."""
    return accepted_rows(judge_uploads(requests, users, vehicles))


def ingest_receipts(stored: DataFrame) -> DataFrame:
    """One receipt per accepted upload: vehicle, record count and stored records in input order.

    Groups hold at most 500 records (the batch limit), so collecting a batch's
    records into one row is bounded; partial aggregation combines map-side.
    """
    record = F.struct("position", "id", "user_id", "vehicle_id",
                      *[F.col(k).cast("double").alias(k) for k in READINGS], "recorded_at", "ingested_at")
    grouped = stored.groupBy("request_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("ingested_count"), F.sort_array(F.collect_list(record)).alias("__records"))
    return grouped.select("request_id", "vehicle_id", "ingested_count",
                          F.transform("__records", lambda r: r.dropFields("position")).alias("records"))
