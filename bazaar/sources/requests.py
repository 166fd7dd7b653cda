"""The raw HTTP request log as typed, de-duplicated request rows.

The log shipper repeats a small share of rows exactly, so every consumer works
on distinct request ids. Consumers filter on their path first and de-duplicate
after, which shuffles only the rows they need: copies are identical, so the
order of the two steps does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import parse_body


def route() -> Column:
    """Path without its query string."""
    return F.regexp_extract(F.col("path"), r"^([^?]*)", 1)


def handled() -> Column:
    """Rate-limited rows (status 429) never reached a handler."""
    return F.col("status_code") != 429


def endpoint(method: str | Column = "method") -> Column:
    """`METHOD /route` with every all-digit segment replaced by `{id}`."""
    r = F.regexp_replace(route(), r"(?<=/)[0-9]+(?=/|$)", "{id}")
    m = F.col(method) if isinstance(method, str) else method
    return F.concat(m, F.lit(" "), r)


def path_id() -> Column:
    """First all-digit path segment as bigint, NULL if none."""
    seg = F.regexp_extract(route(), r"/([0-9]+)(?=/|$)", 1)
    return F.when(seg != "", seg.try_cast("bigint"))


# Columns most request consumers read; signature and the shipper's columns are added on demand.
REQUEST_COLUMNS = ["request_id", "received_at", "user_id", "merchant_id", "method", "path", "status_code", "body"]


def distinct_requests(api_requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per request id over the given columns.

    Repeats are identical copies, so a plain DISTINCT over the needed columns
    removes them: a hash aggregate with map-side partial de-duplication, rather
    than a sort-based first-value aggregate keyed on the id.
    """
    cols = columns or api_requests.columns
    return api_requests.select(*cols).distinct()


def requests_on(
    api_requests: DataFrame,
    path: str | None = None,
    pattern: str | None = None,
    handled_only: bool = True,
    method: str | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Distinct requests on one path (exact) or path pattern (regex), with the parsed body as `v`.

    Adds `path_id` (the first all-digit path segment) and `v`, the body as a
    VARIANT, NULL when the body is missing or not one JSON object.
    """
    rows = api_requests
    if path is not None:
        rows = rows.filter(F.col("path") == path)
    if pattern is not None:
        rows = rows.filter(F.col("path").rlike(pattern))
    if method is not None:
        rows = rows.filter(F.col("method") == method)
    if handled_only:
        rows = rows.filter(handled())
    cols = REQUEST_COLUMNS + [c for c in (extra or []) if c not in REQUEST_COLUMNS]
    return distinct_requests(rows, cols).withColumn("path_id", path_id()).withColumn("v", parse_body("body"))


def request_log_load(api_requests: DataFrame) -> DataFrame:
    """Typed request table: one row per request id, endpoint and path id parsed, body checked.

    body_ok is NULL without a body, true when it parses as one JSON object and
    false otherwise. No row is dropped for a bad body.
    """
    rows = distinct_requests(
        api_requests, ["request_id", "received_at", "client", "user_id", "merchant_id", "status_code", "method", "path", "body"]
    )
    return rows.select(
        "request_id",
        "received_at",
        "client",
        "user_id",
        "merchant_id",
        "status_code",
        endpoint().alias("endpoint"),
        path_id().alias("path_id"),
        F.when(F.col("body").isNotNull(), parse_body("body").isNotNull()).alias("body_ok"),
    )
