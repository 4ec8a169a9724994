"""Helpers to compare Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("posts", "authors", "search_pages", "landed_records", "titles")


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) if not isinstance(x, (int, float)) else (1, "n", x)
                 for x in row)


def canon_rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return canon_rows([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, canon_rows(res.fetchall())


def assert_same_rows(df, sql: str, folder: str):
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
