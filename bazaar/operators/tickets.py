"""Ticket scans at the door: resolving scanned codes to issued tickets and admitting each ticket once.

Tickets are the units of a purchase, coded `CPTKT-<purchase_id>-<n>`. Scans are
resolved by parsing the code and joining to the purchase on its id, so the
issued tickets are never materialised as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import jstr, trim_ws
from bazaar.sources.requests import requests_on

SCAN_PATH = "/api/vendor/tickets/scan"
CODE = r"^CPTKT-([0-9]+)-([0-9]+)$"
MIN_PREFIX = 8


def ticket_scans(api_requests: DataFrame) -> DataFrame:
    r = requests_on(api_requests, path=SCAN_PATH)
    return r.select("request_id", "received_at", "merchant_id", trim_ws(jstr("v", "code")).alias("scanned"))


def _canonical(purchase_id, unit):
    return F.concat(F.lit("CPTKT-"), purchase_id.cast("string"), F.lit("-"), unit.cast("string"))


def resolve_codes(scans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the scanned ticket's code and event when the (trimmed, upper-cased) code names an issued ticket."""
    code = F.upper("scanned")
    s = scans.withColumn("ticket_code", code).withColumn(
        "_pid", F.regexp_extract("ticket_code", CODE, 1).try_cast("bigint")
    ).withColumn("_unit", F.regexp_extract("ticket_code", CODE, 2).try_cast("int"))
    p = purchases.select(F.col("purchase_id").alias("_pid"), F.col("quantity").alias("_q"), "event_id")
    j = s.join(p, "_pid", "left")
    issued = (
        F.col("_q").isNotNull() & (F.col("_unit") >= 1) & (F.col("_unit") <= F.col("_q"))
        & (_canonical(F.col("_pid"), F.col("_unit")) == F.col("ticket_code"))
    )
    return j.withColumn("_issued", F.coalesce(issued, F.lit(False)))


def redeem_tickets(api_requests: DataFrame, purchases: DataFrame, listings: DataFrame) -> DataFrame:
    """The first valid scan of a ticket admits; later valid scans report it already used, with the first time."""
    s = resolve_codes(ticket_scans(api_requests), purchases)
    owners = listings.select("event_id", F.col("merchant_id").alias("_owner"))
    s = s.join(owners, "event_id", "left")
    right_vendor = F.coalesce(F.col("merchant_id") == F.col("_owner"), F.lit(False))
    s = s.withColumn("_valid", F.col("_issued") & right_vendor)
    first = (
        s.filter("_valid")
        .groupBy("ticket_code")
        .agg(F.min_by(F.struct("received_at", "request_id"), F.struct("received_at", "request_id")).alias("_first"))
    )
    j = s.join(first, "ticket_code", "left")
    is_first = F.col("_first.request_id") == F.col("request_id")
    outcome = (
        F.when(~F.col("_issued"), "not_found")
        .when(~F.col("_valid"), "wrong_vendor")
        .when(is_first, "admitted")
        .otherwise("already_used")
    )
    known_then = F.struct("_first.received_at", "_first.request_id") <= F.struct("received_at", "request_id")
    return j.select(
        "request_id",
        "ticket_code",
        outcome.alias("outcome"),
        F.when(F.col("_issued") & F.coalesce(known_then, F.lit(False)), F.col("_first.received_at")).alias("first_used_at"),
    )


def ticket_code_match(api_requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Resolve scanned text to tickets by full code, ticket id prefix, or short code, reporting ambiguity.

    A ticket's id is `<purchase_id>-<n>` and its code `CPTKT-<id>`. In order:
    `full` when the text is a ticket's code (ignoring case); `prefix` when the
    text has at least 8 characters and starts a ticket id; `short` when the
    text is `CPTKT-<purchase_id>`, which names every unit of the purchase.
    `candidates` counts matching tickets; `ticket_code` is set only when it is
    exactly one.
    """
    scans = ticket_scans(api_requests).withColumn("_up", F.upper(F.coalesce("scanned", F.lit(""))))
    full = resolve_codes(scans.drop("_up"), purchases).filter("_issued").select(
        "request_id", F.lit("full").alias("match_kind"), F.lit(1).cast("bigint").alias("candidates"), "ticket_code"
    )
    # Prefix of a ticket id: the purchase id digits, optionally "-" and the start of the unit number.
    pref = scans.filter(F.length("_up") >= MIN_PREFIX).withColumn("_digits", F.regexp_extract("_up", r"^([0-9]+)(-([0-9]*))?$", 1)).withColumn(
        "_unit_part", F.regexp_extract("_up", r"^([0-9]+)-([0-9]*)$", 2)
    ).withColumn("_has_dash", F.col("_up").rlike(r"^[0-9]+-[0-9]*$")).filter(F.col("_digits") != "")
    ids = purchases.filter(F.col("quantity") >= 1).select(
        "purchase_id", F.col("quantity").alias("_q"), F.col("purchase_id").cast("string").alias("_pid_s")
    )
    # Partial purchase ids: every prefix of each purchase id, kept only where some scan asks for it.
    wanted = pref.filter(~F.col("_has_dash")).select(F.col("_digits").alias("_prefix")).distinct()
    exploded = ids.select(
        "purchase_id", "_q", "_pid_s",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("_pid_s")), lambda n: F.substring("_pid_s", 1, n))).alias("_prefix"),
    ).join(wanted, "_prefix", "left_semi")
    partial = exploded.groupBy("_prefix").agg(
        F.sum("_q").alias("candidates"), F.min("purchase_id").alias("_pid"), F.first("_q").alias("_q1")
    )
    by_partial = pref.filter(~F.col("_has_dash")).join(partial, pref["_digits"] == partial["_prefix"]).select(
        "request_id", F.lit("prefix").alias("match_kind"), F.col("candidates").cast("bigint"),
        F.when(F.col("candidates") == 1, _canonical(F.col("_pid"), F.lit(1))).alias("ticket_code"),
    )
    # Whole purchase id and a (possibly empty) start of the unit number.
    units = pref.filter(F.col("_has_dash")).join(ids, pref["_digits"] == ids["_pid_s"])
    matching_units = F.filter(F.sequence(F.lit(1), F.col("_q")), lambda n: n.cast("string").startswith(F.col("_unit_part")))
    by_unit = units.select(
        "request_id", F.lit("prefix").alias("match_kind"), F.size(matching_units).cast("bigint").alias("candidates"),
        F.when(F.size(matching_units) == 1, _canonical(F.col("purchase_id"), F.get(matching_units, 0))).alias("ticket_code"),
    ).filter(F.col("candidates") > 0)
    short = scans.withColumn("_pid", F.regexp_extract("_up", r"^CPTKT-([0-9]+)$", 1).try_cast("bigint")).join(
        ids, F.col("_pid") == F.col("purchase_id")
    ).select(
        "request_id", F.lit("short").alias("match_kind"), F.col("_q").cast("bigint").alias("candidates"),
        F.when(F.col("_q") == 1, _canonical(F.col("purchase_id"), F.lit(1))).alias("ticket_code"),
    )
    rank = {"full": 0, "prefix": 1, "short": 2}
    matches = full.unionByName(by_partial).unionByName(by_unit).unionByName(short).withColumn(
        "_rank", F.when(F.col("match_kind") == "full", rank["full"]).when(F.col("match_kind") == "prefix", rank["prefix"]).otherwise(rank["short"])
    )
    best = matches.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("request_id").orderBy("_rank"))
    ).filter("_rn = 1")
    return scans.select("request_id", "scanned").join(best, "request_id", "left").select(
        "request_id",
        "scanned",
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "ticket_code",
        (F.coalesce("candidates", F.lit(0)) > 1).alias("ambiguous"),
    )
