"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("review_files", "csv_lines", "review_scores", "stop_words")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "__fields__"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, (bool, str)):
        return ("f", round(float(v), 6))
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal
    as multisets, doubles compared to six places)."""
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s_rows = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if a != b:
            problems.append(f"first difference: {a!r:.300} vs {b!r:.300}")
            break
    return problems
