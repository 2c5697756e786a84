"""Helpers to compare Spark results with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have]
        raise AssertionError(f"first differences: {missing[:3]}")


def shuffles_of(df, column: str) -> int:
    """Number of shuffles in the plan that move ``column``."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return sum(f"{column}#" in moved for moved in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
