"""Table maintenance as jobs: moderation decisions, partial edits, cascading deletes and
dispute settlement, each applied to a whole table of requests at once.

Every job returns one row per request with its outcome, plus the values it
leaves behind, so a caller can write the new snapshot and audit the change.
Requests for one target are applied in (time, id) order; the last applied
value wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import TOTAL

# ------------------------------------------------------------------ moderation

# What each admin action does to its target: (kind, action, status, is_live, kyc_status, is_verified, is_deleted).
# NULL leaves the field as it was.
MODERATION_EFFECTS = [
    ("venue", "approve", None, True, None, None, None),
    ("venue", "reject", None, False, None, None, None),
    ("venue", "delete", None, False, None, None, True),
    ("venue", "suspend", None, False, None, None, None),
    ("venue", "unsuspend", None, True, None, None, None),
    ("event", "approve", "approved", True, None, None, None),
    ("event", "reject", "rejected", False, None, None, None),
    ("property", "approve", "approved", True, None, None, None),
    ("property", "reject", "rejected", False, None, None, None),
    ("merchant", "kyc_approve", None, None, "approved", True, None),
    ("merchant", "kyc_reject", None, None, "rejected", False, None),
]
EFFECT_SCHEMA = (
    "kind string, action string, set_status string, set_live boolean, set_kyc string, "
    "set_verified boolean, set_deleted boolean"
)


def moderation_targets(merchants: DataFrame, venues: DataFrame, listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Current moderation state of every moderated row, in one shape."""
    null_s, null_b = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    return (
        venues.select(F.lit("venue").alias("kind"), F.col("venue_id").alias("target_id"), null_s.alias("status"),
                      "is_live", null_s.alias("kyc_status"), null_b.alias("is_verified"), "is_deleted")
        .unionByName(listings.select(F.lit("event").alias("kind"), F.col("event_id").alias("target_id"), "status", "is_live",
                                     null_s.alias("kyc_status"), null_b.alias("is_verified"), null_b.alias("is_deleted")))
        .unionByName(properties.select(F.lit("property").alias("kind"), F.col("property_id").alias("target_id"), "status", "is_live",
                                       null_s.alias("kyc_status"), null_b.alias("is_verified"), null_b.alias("is_deleted")))
        .unionByName(merchants.select(F.lit("merchant").alias("kind"), F.col("merchant_id").alias("target_id"), null_s.alias("status"),
                                      null_b.alias("is_live"), "kyc_status", "is_verified", null_b.alias("is_deleted")))
    )


def apply_moderation(spark: SparkSession, targets: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply admin decisions (decision_id, kind, target_id, action, decided_at) in order per target.

    Returns one row per decision: its outcome (applied, unknown_target,
    bad_action) and the target's state after it.
    """
    effects = F.broadcast(spark.createDataFrame(MODERATION_EFFECTS, EFFECT_SCHEMA))  # a fixed table of 11 rows
    d = decisions.join(effects, ["kind", "action"], "left").join(targets, ["kind", "target_id"], "left")
    known = F.col("is_live").isNotNull() | F.col("kyc_status").isNotNull() | F.col("is_verified").isNotNull() | F.col("status").isNotNull()
    has_effect = (
        F.col("set_status").isNotNull() | F.col("set_live").isNotNull() | F.col("set_kyc").isNotNull()
        | F.col("set_verified").isNotNull() | F.col("set_deleted").isNotNull()
    )
    valid = known & has_effect
    d = d.withColumn("_known", known).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    w = Window.partitionBy("kind", "target_id").orderBy("decided_at", "decision_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(field: str, setter: str):
        # The latest applied setter so far, else the stored value.
        return F.coalesce(F.last(F.when(F.col("_valid"), F.col(setter)), ignorenulls=True).over(w), F.col(field))

    outcome = F.when(~F.col("_known"), "unknown_target").when(~F.col("_valid"), "bad_action").otherwise("applied")
    return d.select(
        "decision_id", "kind", "target_id", "action", outcome.alias("outcome"),
        running("status", "set_status").alias("status_after"),
        running("is_live", "set_live").alias("is_live_after"),
        running("kyc_status", "set_kyc").alias("kyc_status_after"),
        running("is_verified", "set_verified").alias("is_verified_after"),
        running("is_deleted", "set_deleted").alias("is_deleted_after"),
    )


# ------------------------------------------------------------------ partial edits

def patch_non_null(
    target: DataFrame, patches: DataFrame, key: str, fields: list[str], ignore_empty: bool = True,
    reset: dict[str, str] | None = None,
) -> DataFrame:
    """Partial edits in long form: patches (patch_id, key, field, value, patched_at).

    A NULL value (and, with ignore_empty, an empty string) keeps the old value;
    otherwise the last patch per (key, field) wins. Values are read as the field's
    own type, so 9500 and 9500.00 are one price, and one that doesn't fit it is
    ignored. `reset` sets fields on any edited row (an edited event returns to
    pending). Returns one row per changed (key, field) with old and new values as text.
    """
    p = patches.filter(F.col("field").isin(*fields) & F.col("value").isNotNull())
    if ignore_empty:
        p = p.filter(F.col("value") != "")
    typed = F.coalesce(*[F.when(F.col("field") == f, F.col("value").try_cast(target.schema[f].dataType).cast("string")) for f in fields])
    p = p.withColumn("value", typed).filter(F.col("value").isNotNull())
    last = p.groupBy(key, "field").agg(F.max_by("value", F.struct("patched_at", "patch_id")).alias("new_value"))
    if reset:
        edited = p.select(key).distinct()
        resets = edited.select(key, F.explode(F.create_map(*[x for k, v in reset.items() for x in (F.lit(k), F.lit(v))])).alias("field", "new_value"))
        last = last.join(resets.select(key, "field"), [key, "field"], "left_anti").unionByName(resets)
    old = target.select(key, F.explode(F.create_map(*[x for f in fields + list(reset or {}) for x in (F.lit(f), F.col(f).cast("string"))])).alias("field", "old_value"))
    j = last.join(old, [key, "field"])
    return j.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(key, "field", "old_value", "new_value")


# ------------------------------------------------------------------ edits that can clear a field

HOST_FIELDS = ("name", "address", "neighbourhood", "base_price_per_night", "weekend_price", "cancellation_policy", "amenities", "max_guests")


def judge_edits(table: DataFrame, edits: DataFrame, key: str, owner: str, fields: tuple[str, ...]) -> DataFrame:
    """Adds the outcome to each edit of an existing row: applied, not_owner or no_valid_field.

    edits: (edit_id, key, editor_id, edited_at, sent, ...), sent being the names of the fields that the editor
    sent and the further columns their values. Fields outside `fields` are ignored.
    """
    rows = edits.join(table.select(key, F.col(owner).alias("_owner")), key)
    rows = rows.withColumn("sent", F.array_intersect("sent", F.array(*map(F.lit, fields))))
    outcome = F.when(~F.col("editor_id").eqNullSafe(F.col("_owner")), "not_owner").when(F.size("sent") == 0, "no_valid_field").otherwise("applied")
    return rows.withColumn("outcome", outcome).drop("_owner")


def apply_edits(table: DataFrame, judged: DataFrame, key: str) -> DataFrame:
    """The table after all edits, in order, with the numbers of applied and rejected edits and the last change.

    A field takes the value sent last, which may be NULL; one that was never sent keeps its value.
    """
    ok, order = F.col("outcome") == "applied", F.struct("edited_at", "edit_id")
    fields = [c for c in judged.columns if c in table.columns and c != key]
    changes = judged.groupBy(key).agg(
        *[F.max_by(F.struct(F.col(f).alias("value")), F.when(ok & F.array_contains("sent", f), order)).alias(f"_{f}") for f in fields],
        F.count_if(ok).alias("applied"), F.count_if(~ok).alias("rejected"), F.max(F.when(ok, F.col("edited_at"))).alias("updated_at"))
    kept = [F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in table.columns]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return table.join(changes, key, "left").select(*kept, count("applied"), count("rejected"), "updated_at")


def property_edits(properties: DataFrame, edits: DataFrame) -> DataFrame:
    """Properties after their hosts' edits; hosts may change only `HOST_FIELDS`."""
    return apply_edits(properties, judge_edits(properties, edits, "property_id", "host_id", HOST_FIELDS), "property_id")


# ------------------------------------------------------------------ cascading deletes

def delete_cascade(requests: DataFrame, venues: DataFrame, menu_items: DataFrame, listings: DataFrame) -> DataFrame:
    """Deletes by key with an owner check (requests: request_id, kind, target_id, venue_id?, owner_id).

    kind `category` (target = category_id within venue_id) cascades to its
    items; `item` deletes one item; `venue` cascades to its events and is
    blocked while menu items reference it; `event` deletes one event. Returns
    the outcome and the number of rows removed per request.
    """
    owner = venues.select("venue_id", F.col("merchant_id").alias("_owner"))
    items_per_cat = menu_items.filter(F.col("category_id").isNotNull()).groupBy("venue_id", F.col("category_id").alias("target_id")).agg(
        F.count("*").alias("_n"))
    items = menu_items.select(F.col("item_id").alias("target_id"), "venue_id", F.lit(1).alias("_n"))
    items_per_venue = menu_items.groupBy("venue_id").agg(F.count("*").alias("_refs"))
    events_per_venue = listings.filter(F.col("venue_id").isNotNull()).groupBy("venue_id").agg(F.count("*").alias("_events"))
    ev = listings.select(F.col("event_id").alias("target_id"), F.col("merchant_id").alias("_ev_owner"))

    cat = requests.filter(F.col("kind") == "category").join(items_per_cat, ["venue_id", "target_id"], "left").join(owner, "venue_id", "left")
    cat = cat.select("request_id", "kind", "target_id", "owner_id", "_owner", F.col("_n").isNotNull().alias("_found"),
                     F.lit(0).alias("_refs"), F.coalesce("_n", F.lit(0)).alias("_cascade"))
    itm = requests.filter(F.col("kind") == "item").drop("venue_id").join(items, "target_id", "left").join(owner, "venue_id", "left")
    itm = itm.select("request_id", "kind", "target_id", "owner_id", "_owner", F.col("_n").isNotNull().alias("_found"),
                     F.lit(0).alias("_refs"), F.lit(0).alias("_cascade"))
    ven = requests.filter(F.col("kind") == "venue").drop("venue_id").join(
        owner.withColumnRenamed("venue_id", "target_id"), "target_id", "left"
    ).join(items_per_venue.withColumnRenamed("venue_id", "target_id"), "target_id", "left").join(
        events_per_venue.withColumnRenamed("venue_id", "target_id"), "target_id", "left")
    ven = ven.select("request_id", "kind", "target_id", "owner_id", "_owner",
                     F.col("_owner").isNotNull().alias("_found"), F.coalesce("_refs", F.lit(0)).alias("_refs"),
                     F.coalesce("_events", F.lit(0)).alias("_cascade"))
    evt = requests.filter(F.col("kind") == "event").drop("venue_id").join(ev, "target_id", "left")
    evt = evt.select("request_id", "kind", "target_id", "owner_id", F.col("_ev_owner").alias("_owner"),
                     F.col("_ev_owner").isNotNull().alias("_found"), F.lit(0).alias("_refs"), F.lit(0).alias("_cascade"))
    allr = cat.unionByName(itm).unionByName(ven).unionByName(evt)
    outcome = (
        F.when(~F.col("_found"), "not_found")
        .when(~F.col("owner_id").eqNullSafe(F.col("_owner")), "not_owner")
        .when(F.col("_refs") > 0, "blocked")
        .otherwise("deleted")
    )
    return allr.select(
        "request_id", "kind", "target_id", outcome.alias("outcome"),
        F.when(outcome == "deleted", F.col("_cascade")).cast("bigint").alias("cascaded_rows"),
    )


# ------------------------------------------------------------------ disputes

DISPUTE_ACTIONS = ("resolve", "close", "refund")


def settle_disputes(disputes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Admin decisions on open disputes (decisions: decision_id, dispute_id, action, refund_method, amount, decided_at).

    Resolve and close set the status; a refund is valid only to the wallet
    with a positive amount, credits the claimant and resolves the dispute.
    Only the first applicable decision per dispute acts; later ones find it settled.
    """
    d = decisions.join(
        disputes.select(F.col("request_id").alias("dispute_id"), "user_id", "status"), "dispute_id", "left"
    )
    valid_refund = (F.col("refund_method") == "wallet") & F.coalesce(F.col("amount") > 0, F.lit(False))
    base = (
        F.when(F.col("status").isNull(), "not_found")
        .when(~F.col("action").isin(*DISPUTE_ACTIONS), "bad_action")
        .when((F.col("action") == "refund") & ~valid_refund, "invalid_refund")
    )
    d = d.withColumn("_base", base)
    w = Window.partitionBy("dispute_id", F.col("_base").isNull()).orderBy("decided_at", "decision_id")
    outcome = F.coalesce(F.col("_base"), F.when(F.row_number().over(w) == 1, F.col("action")).otherwise("already_settled"))
    status_after = F.when(outcome.isin("resolve", "refund"), "resolved").when(outcome == "close", "closed")
    return d.select(
        "decision_id", "dispute_id", "action", outcome.alias("outcome"), status_after.alias("status_after"),
        F.when(outcome == "refund", F.col("user_id")).alias("credit_user_id"),
        F.when(outcome == "refund", F.col("amount")).cast(TOTAL).alias("credit_amount"),
    )
