"""Small column helpers: ids, event dates, rule lists, read order, decimals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.schemas import READING_PRECISION

MICROS_PER_DAY = 86_400_000_000


def uuid_from(namespace: str, *parts: Column | str) -> Column:
    """A UUID-shaped id that is a hash of a namespace and key columns.

    Reruns over the same input give the same ids, and different keys give
    different ids, so re-ingesting never duplicates or renumbers rows.
    """
    cols = [F.lit(namespace)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("\u0001", *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def newest_first(prefix: str = "") -> list[Column]:
    """Read order of readings: event time, then arrival time, then id, all descending."""
    return [F.col(f"{prefix}recorded_at").desc(), F.col(f"{prefix}ingested_at").desc(),
            F.col(f"{prefix}id").desc()]


def rule_errors(broken: Mapping[str, Column]) -> Column:
    """Sorted names of the rules whose condition is true (null counts as kept)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in broken.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def is_finite(x: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def stored_decimal(x: Column, precision: int) -> Column:
    """Round half away from zero to two places into decimal(precision, 2); null on overflow."""
    return x.try_cast(f"decimal({precision},2)")


def reading_decimal(name: str, x: Column) -> Column:
    """A reading rounded into its stored decimal type."""
    return stored_decimal(x, READING_PRECISION[name])


def readings_as_double(names, prefix: str = "") -> list[Column]:
    """Decimal readings returned outward as doubles with the same value."""
    return [F.col(f"{prefix}{n}").cast("double").alias(n) for n in names]
