"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["profile_pages", "recipient_versions", "survey_responses", "name_genders", "word_tags", "stop_words"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalised(spark_df.collect())
    exp = normalised(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:limit]
    only_e = [r for r in exp if r not in gs][:limit]
    return f"rows {len(got)} vs {len(exp)}; only spark: {only_g}; only sql: {only_e}"
