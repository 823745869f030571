"""Helpers that compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["raw_persons", "persons_loaded", "person_pages", "fetch_runs", "refetched_pages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: repr(r))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    return sorted(rows, key=lambda r: repr(r))


def assert_same(df, con, sql: str) -> None:
    cols = [f'"{c}"' for c in df.columns]
    got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
