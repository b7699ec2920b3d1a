"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "country_catalog", "country_aliases", "station_lookup", "trend_lines", "co2_lines",
    "workbook_cells", "station_updates", "locations", "sensors", "sensor_readings",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10] if not hasattr(value, "hour") else value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    got = con.execute(f"SELECT {', '.join(_q(c) for c in columns)} FROM ({sql}) q").fetchall()
    out = []
    for r in got:
        vals = []
        for v in r:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _q(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str]):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(duck_rows, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert close(x, y), f"row {i} column {c}: spark {x!r} vs duckdb {y!r}\n{a}\n{b}"


def assert_matches_sql(df, root: str, sql: str):
    columns = df.columns
    con = duck(root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, columns), columns)
