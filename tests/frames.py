"""Comparing Spark results with DuckDB results, row for row and independent of order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

RAW_TABLES = ("raw_users", "raw_events", "raw_subscriptions", "raw_reason_codes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _value(v, is_date: bool):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if is_date else v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records, columns, date_columns) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_value(rec[c], c in date_columns) for c in columns))
    return out


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 6):.6f}") if isinstance(v, float) else (1, repr(v)) for v in row
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(got: DataFrame, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    expected = con.execute(sql).df()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    dates = {f.name for f in got.schema.fields if isinstance(f.dataType, DateType)}
    g = sorted(rows([r.asDict() for r in got.collect()], columns, dates), key=_key)
    e = sorted(rows(expected.astype(object).where(pd.notna(expected), None).to_dict("records"), columns, dates), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (gr, er) in enumerate(zip(g, e)):
        bad = [c for c, a, b in zip(columns, gr, er) if not _same(a, b)]
        assert not bad, f"row {i} differs in {bad}: got {gr}, expected {er}"


def assert_same_multiset(got: DataFrame, expected: DataFrame) -> None:
    """Both frames hold the same rows, repeats included."""
    from collections import Counter

    columns = expected.columns
    g = Counter(tuple(r) for r in got.select(*columns).collect())
    e = Counter(tuple(r) for r in expected.collect())
    assert g == e, (sum((g - e).values()), sum((e - g).values()))
