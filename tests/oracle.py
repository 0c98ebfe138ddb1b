"""Helpers to compare a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ["search_lines", "follow_lines", "user_lines", "click_messages", "t_click", "click_hash"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, data_dir: str, sql: str):
    cols, want = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == want
