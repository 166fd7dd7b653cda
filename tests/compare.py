"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "users", "merchants", "venues", "menu_items", "food_orders", "reservations", "properties",
    "stays", "event_listings", "ticket_purchases", "promo_codes", "api_requests", "payout_balances", "vendor_requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(x):
    if isinstance(x, decimal.Decimal):
        return round(float(x), 2)
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, dict):
        return tuple(norm(v) for v in x.values())
    if hasattr(x, "asDict"):
        return tuple(norm(v) for v in x)
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    return x


def spark_rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((v is None, repr(v)) for v in r)


def assert_same(df, con, sql, min_rows: int = 1):
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(want) >= min_rows, "reference result is empty"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nmissing: {missing}\nextra: {extra}"
        )
