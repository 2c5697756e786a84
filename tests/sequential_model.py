"""A one-request-at-a-time model of the fleet service, in plain Python.

It applies each request in arrival order against registries held in dicts, the
way the HTTP service commits each call on its own. Tests compare the Spark jobs,
which decide whole request tables at once, with this model on small tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

READINGS = ("battery_percentage", "voltage_v", "current_a", "speed_kph", "motor_temperature_c",
            "ambient_temperature_c", "distance_km")
PRECISION = {"battery_percentage": 5, "voltage_v": 10, "current_a": 10, "speed_kph": 10,
             "motor_temperature_c": 6, "ambient_temperature_c": 6, "distance_km": 12}
EMAIL = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$")
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
NON_FINITE = re.compile(r"^\s*[+-]?(NaN|nan|Infinity|infinity|inf|Inf)\s*$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")
INTEGER = re.compile(r"^\s*[+-]?\d+(\.0*)?\s*$")


def loads(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def number(v):
    """JSON number or numeric string as float; bools and other values give None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and (NUMBER.match(v) or NON_FINITE.match(v)):
        return float(v.strip())
    return None


def finite(x):
    return x is not None and math.isfinite(x)


def to_decimal(x, precision):
    """Round half away from zero to two places; None when it does not fit."""
    if x is None or not math.isfinite(x):
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** (precision - 2):
        return None
    return d


def event_time(v):
    """Device time: ISO text (no offset = UTC) or epoch seconds / milliseconds."""
    if isinstance(v, bool) or v is None:
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    if NUMBER.match(text):
        sec = Decimal(text.strip())
        if abs(sec) > Decimal("2e10"):
            sec = sec / 1000
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(sec * 1_000_000))
    if not isinstance(v, str) or not ISO.match(v):
        return None
    t = v.replace("t", "T").replace("z", "Z")
    if not re.search(r"([Z]|[+-]\d{2}(:?\d{2})?)$", t):
        t += "Z"
    t = t.replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc)
    except ValueError:
        return None


def parse_upload(body):
    """(record_count, records) where records is None unless the shape is right."""
    obj = loads(body)
    if not isinstance(obj, dict):
        return None, None
    recs = obj.get("records")
    if not isinstance(recs, list):
        return None, None
    if not all(isinstance(r, dict) for r in recs):
        return len(recs), None
    return len(recs), recs


def record_errors(rec):
    errs = set()
    vals = {k: number(rec.get(k)) for k in READINGS}
    for k, x in vals.items():
        if not finite(x):
            errs.add(k)
    if finite(vals["battery_percentage"]) and not 0 <= vals["battery_percentage"] <= 100:
        errs.add("battery_percentage")
    if finite(vals["voltage_v"]) and not vals["voltage_v"] > 0:
        errs.add("voltage_v")
    for k in ("speed_kph", "distance_km"):
        if finite(vals[k]) and vals[k] < 0:
            errs.add(k)
    if "recorded_at" in rec and rec["recorded_at"] is not None and event_time(rec["recorded_at"]) is None:
        errs.add("recorded_at")
    return sorted(errs)


def upload_status(req, users, vehicles):
    caller = users.get(req["user_id"])
    if req["user_id"] is None or caller is None or not caller["is_active"]:
        return "unauthorized"
    count, recs = parse_upload(req["body"])
    if recs is None or not 1 <= count <= 500 or any(record_errors(r) for r in recs):
        return "invalid"
    v = vehicles.get(req["vehicle_id"])
    if v is None or v["user_id"] != req["user_id"] or not v["is_active"]:
        return "not_found"
    for r in recs:
        for k in READINGS:
            if to_decimal(number(r.get(k)), PRECISION[k]) is None:
                return "unstorable"
    return "ok"


def caller_ok(user_id, users):
    u = users.get(user_id) if user_id is not None else None
    return u is not None and u["is_active"]


def signup_status(req, users_by_email):
    obj = loads(req["body"])
    if not isinstance(obj, dict):
        return "invalid", None
    email = obj.get("email")
    name = obj.get("full_name")
    if not isinstance(email, str) or not EMAIL.match(email):
        return "invalid", None
    if name is not None and not (isinstance(name, str) and len(name) <= 255):
        return "invalid", None
    if not isinstance(obj.get("password_hash"), str):
        return "invalid", None
    low = email.lower()
    if low in users_by_email:
        return "duplicate", None
    users_by_email.add(low)
    return "ok", low


def _integer(v):
    if isinstance(v, bool) or v is None:
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    if isinstance(v, (int, float, str)) and INTEGER.match(text):
        return int(float(text.strip()))
    return None


def _str_len(v, lo, hi):
    return isinstance(v, str) and lo <= len(v) <= hi


def post_status(req, users, vins):
    if not caller_ok(req["user_id"], users):
        return "unauthorized", None
    obj = loads(req["body"])
    if not isinstance(obj, dict):
        return "invalid", None
    cap, odo = number(obj.get("battery_capacity_kwh")), number(obj.get("odometer_km"))
    year = _integer(obj.get("year"))
    ok = (_str_len(obj.get("vin"), 8, 32)
          and (obj.get("nickname") is None or _str_len(obj.get("nickname"), 0, 100))
          and _str_len(obj.get("make"), 1, 100) and _str_len(obj.get("model"), 1, 100)
          and year is not None and 1990 <= year <= 2100
          and finite(cap) and cap > 0
          and ("odometer_km" not in obj or (finite(odo) and odo >= 0)))
    if not ok:
        return "invalid", None
    vin = obj["vin"].upper()
    if vin in vins:
        return "duplicate", None
    odo_d = to_decimal(odo, 12) if "odometer_km" in obj else Decimal("0.00")
    if len(vin) > 32 or to_decimal(cap, 10) is None or odo_d is None:
        return "unstorable", None
    vins.add(vin)
    return "ok", vin


def change_status(req, users, vehicles):
    """Status of a PUT or DELETE; applies it to ``vehicles`` when ok."""
    if not caller_ok(req["user_id"], users):
        return "unauthorized"
    fields = {}
    if req["method"] == "PUT":
        obj = loads(req["body"])
        if not isinstance(obj, dict):
            return "invalid"
        for k in ("nickname", "make", "model"):
            if obj.get(k) is not None and not _str_len(obj[k], 0, 100):
                return "invalid"
        if obj.get("year") is not None:
            y = _integer(obj["year"])
            if y is None or not 1990 <= y <= 2100:
                return "invalid"
        if obj.get("battery_capacity_kwh") is not None:
            c = number(obj["battery_capacity_kwh"])
            if not (finite(c) and c > 0):
                return "invalid"
        if obj.get("odometer_km") is not None:
            o = number(obj["odometer_km"])
            if not (finite(o) and o >= 0):
                return "invalid"
        if obj.get("is_active") is not None and not isinstance(obj["is_active"], bool):
            return "invalid"
        fields = {k: obj[k] for k in ("nickname", "make", "model", "year", "battery_capacity_kwh",
                                      "odometer_km", "is_active") if k in obj}
    v = vehicles.get(req["vehicle_id"])
    if v is None or v["user_id"] != req["user_id"] or not v["is_active"]:
        return "not_found"
    if req["method"] == "DELETE":
        v["is_active"] = False
        v["updated_at"] = req["received_at"]
        return "ok"
    if any(val is None for k, val in fields.items() if k != "nickname"):
        return "unstorable"
    typed = dict(fields)
    if "year" in typed:
        typed["year"] = _integer(typed["year"])
    for k, p in (("battery_capacity_kwh", 10), ("odometer_km", 12)):
        if k in typed:
            typed[k] = to_decimal(number(typed[k]), p)
            if typed[k] is None:
                return "unstorable"
    changed = any(v.get(k) != val for k, val in typed.items())
    v.update(typed)
    if changed:
        v["updated_at"] = req["received_at"]
    return "ok"
