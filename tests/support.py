"""Helpers shared by the tests: the test-data folder, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers_raw",
    "sales_raw",
    "after_sales_raw",
    "customer_addresses_raw",
    "address_feed",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run reference SQL with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits: int):
    if isinstance(value, decimal.Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> list[tuple]:
    """Rows as tuples with floats rounded to ``digits`` significant digits, sorted null-safely."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    """Multiset equality of two row lists, reporting the first differences."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}")
