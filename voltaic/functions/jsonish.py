"""Lenient reading of raw JSON request bodies, without Python UDFs.

Bodies are parsed with ``from_json`` into ``map<string,string>``: every leaf
comes back as text (numbers as written, nested arrays and objects as compact
JSON), and a present key with a JSON null keeps a null value, so "absent" and
"null" stay apart. Where the JSON type matters (a number is not a string), the
body is also parsed as a VARIANT and ``schema_of_variant`` names the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a number as JSON or a numeric string may carry it.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Non-finite spellings accepted as numbers (and then rejected as not finite).
NON_FINITE_TEXT = r"^\s*[+-]?(NaN|nan|Infinity|infinity|inf|Inf)\s*$"
# ISO-8601 date-time, optional fraction and optional offset.
ISO_TIME_TEXT = (r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                 r"([Zz]|[+-]\d{2}(:?\d{2})?)?$")
HAS_OFFSET_TEXT = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"
INTEGER_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"

# Epoch values above this are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10


END_MARK = "end_of_body"


def json_value(text: Column, fields: str | None = None) -> Column:
    """The one JSON object in ``text``; null if it is anything else or more text follows it.

    ``fields`` names the fields to read (``"name type, ..."``); without it the object becomes a
    map<string,string>. ``from_json`` alone ignores text after the first value. So the text is read as
    the first element of an array whose second, and last, element holds a digest of the text, which
    the text itself cannot contain.
    """
    kind = "map<string,string>" if fields is None else f"struct<{fields}, {END_MARK}: string>"
    digest = F.md5(text)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{END_MARK}": "'), digest, F.lit('"}]')), f"array<{kind}>")
    complete = F.filter(F.array(values), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[END_MARK] == digest))
    return F.get(F.get(complete, F.lit(0)), F.lit(0))


def json_object(text: Column) -> Column:
    """The JSON object in ``text`` as map<string,string>; null if not an object."""
    return json_value(text)


def field(obj: Column, key: str) -> Column:
    """Text of ``key`` in a parsed object; null when absent or JSON null."""
    return F.try_element_at(obj, F.lit(key))


def has_key(obj: Column, key: str) -> Column:
    """Key present in a parsed object, with any value including null."""
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def is_json_null(obj: Column, key: str) -> Column:
    """Key present with a JSON null value."""
    return has_key(obj, key) & field(obj, key).isNull()


def lenient_number(text: Column) -> Column:
    """A JSON number or numeric string as double; NaN and infinities kept; else null.

    Booleans, objects, arrays and other text give null.
    """
    numeric = text.rlike(NUMBER_TEXT) | text.rlike(NON_FINITE_TEXT)
    return F.when(numeric, text.try_cast("double"))


def event_time(text: Column) -> Column:
    """Parse a device time: ISO text (no offset means UTC) or epoch seconds/milliseconds."""
    number = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("decimal(38,9)"))
    epoch = F.when(F.abs(number) > F.lit(EPOCH_MILLIS_ABOVE), number / F.lit(1000)).otherwise(number)
    # Spark's cast wants upper-case letters, and seconds before an offset.
    full = F.regexp_replace(F.upper(text), r"^(\S{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    with_offset = F.when(text.rlike(HAS_OFFSET_TEXT), full).otherwise(F.concat(full, F.lit("Z")))
    iso = F.when(text.rlike(ISO_TIME_TEXT), with_offset.try_cast("timestamp"))
    return F.when(number.isNotNull(), _epoch_to_timestamp(epoch)).otherwise(iso)


def _epoch_to_timestamp(seconds: Column) -> Column:
    # Microsecond resolution; out-of-range values give null instead of failing.
    micros = (seconds * F.lit(1_000_000)).try_cast("bigint")
    return F.when(micros.isNotNull() & (F.abs(micros) < F.lit(253_402_300_800_000_000)),
                  F.timestamp_micros(micros))


def variant_of(text: Column) -> Column:
    """The body as VARIANT, null when it is not strict JSON."""
    return F.try_parse_json(text)


def json_kind(variant: Column, key: str) -> Column:
    """JSON type of a top-level key: 'string', 'number', 'boolean', 'null', 'object',
    'array' or null when absent (or when the body is not strict JSON)."""
    schema = F.schema_of_variant(F.try_variant_get(variant, f"$.{key}", "variant"))
    upper = F.upper(schema)
    return (F.when(schema.isNull(), F.lit(None).cast("string"))
            .when(upper == "STRING", "string")
            .when(upper == "BOOLEAN", "boolean")
            .when(upper == "VOID", "null")
            .when(upper.startswith("OBJECT"), "object")
            .when(upper.startswith("ARRAY"), "array")
            .otherwise("number"))


def text_kind(obj: Column, key: str) -> Column:
    """Best guess of a key's JSON type from its text, for bodies VARIANT cannot parse
    (those holding NaN or Infinity tokens)."""
    value = field(obj, key)
    return (F.when(~has_key(obj, key), F.lit(None).cast("string"))
            .when(value.isNull(), "null")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(NUMBER_TEXT) | value.rlike(NON_FINITE_TEXT), "number")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("string"))


def kind_of(variant: Column, obj: Column, key: str) -> Column:
    """JSON type of ``key``: from the VARIANT when it parsed, else from the text."""
    return F.when(variant.isNotNull(), json_kind(variant, key)).otherwise(text_kind(obj, key))
