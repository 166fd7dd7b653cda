"""Small typed tables built inside tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from bazaar.sources.tables import schema_of

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def ts(seconds: float = 0, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"unknown columns for {name}: {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


_next_id = [1000]


def request(path: str, body=None, at: float = 0, user_id=None, merchant_id=None, client="10.0.0.1",
            method="POST", status_code=200, request_id=None, signature=None, raw_body: str | None = None) -> dict:
    if request_id is None:
        _next_id[0] += 1
        request_id = _next_id[0]
    text = raw_body if raw_body is not None else (None if body is None else json.dumps(body))
    return {
        "request_id": request_id, "received_at": ts(at), "ingested_at": ts(at), "client": client,
        "user_id": user_id, "merchant_id": merchant_id, "method": method, "path": path,
        "status_code": status_code, "body": text, "signature": signature,
    }


def requests_table(spark, rows: list[dict]):
    return table(spark, "api_requests", rows)
