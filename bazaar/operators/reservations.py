"""Table reservations after they are made: status changes in order, and check-in codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.windows import hour_bucket, running_max, running_sum

VENDOR_STATUSES = ("confirmed", "seated", "completed", "cancelled", "no_show")


def replay_reservation_status(commands: DataFrame, reservations: DataFrame) -> DataFrame:
    """Outcome of each command (request_id, reservation_id, actor, requested, received_at), and the status after it.

    A vendor sets any of the known statuses, whatever the status was. A guest can only cancel a pending
    reservation. No command leads back to pending, so a guest succeeds only with the first valid command of
    a reservation that is stored as pending. With that known, the status after a command is the last one
    set, which is a running maximum and needs no walk through the commands.
    """
    when = F.struct("received_at", "request_id")
    guest = F.col("actor") == "guest"
    valid = guest | F.coalesce(F.col("requested").isin(*VENDOR_STATUSES), F.lit(False))
    first = commands.filter(valid).groupBy("reservation_id").agg(F.min(when).alias("first"))
    stored = reservations.select("reservation_id", F.col("status").alias("stored"))
    rows = commands.join(stored, "reservation_id").join(first, "reservation_id", "left").withColumn("valid", valid)
    cancels = F.coalesce((F.col("stored") == "pending") & (when == F.col("first")), F.lit(False))
    rows = rows.withColumn("applied", F.when(guest, cancels).otherwise(F.col("valid")))
    rows = rows.withColumn("sets", F.when(F.col("applied"), F.struct("received_at", "request_id", F.when(guest, "cancelled").otherwise(F.col("requested")).alias("to"))))
    rows = running_max(rows, ["reservation_id"], ["received_at", "request_id"], "sets", hour_bucket("received_at"), "last")
    outcome = F.when(F.col("applied"), "applied").when(guest, "not_allowed").otherwise("bad_status")
    return rows.select("request_id", "reservation_id", "actor", "requested", outcome.alias("outcome"),
                       F.coalesce("last.to", "stored").alias("status_after"), "received_at")


def final_statuses(replayed: DataFrame) -> DataFrame:
    """(reservation_id, status) for reservations whose status a command changed."""
    return replayed.filter(F.col("outcome") == "applied").groupBy("reservation_id").agg(
        F.max_by("status_after", F.struct("received_at", "request_id")).alias("status"))


# Prefix and number of free characters by kind of booking.
CODE_FORMS = {"reservation": ("CPR", 5), "booking": ("CP", 6)}
CODE_STEP = 48271


def booking_codes(bookings: DataFrame, stored: DataFrame, key: str = "bazaar") -> DataFrame:
    """A check-in code for each booking (kind, source_id, booked_at): prefix, time in milliseconds, free characters.

    Bookings of one kind and millisecond are numbered by source_id. A keyed step through all possible
    endings turns these numbers into endings, so that no two share one, and none needs a central counter.
    Endings of stored codes (code) with the same beginning are passed over. The same bookings get the same
    codes in any order of rows. All endings of a millisecond are used up after 36^5 reservations.
    """
    group = ["kind", "ms"]
    endings = F.lit(None).cast("long")
    back = F.lit(None).cast("long")
    for kind, (_, length) in CODE_FORMS.items():
        endings = F.when(F.col("kind") == kind, 36 ** length).otherwise(endings)
        back = F.when(F.col("kind") == kind, pow(CODE_STEP, -1, 36 ** length)).otherwise(back)
    start = F.pmod(F.xxhash64("kind", "ms", F.lit(key)), endings)

    form = F.regexp_extract("code", "^(CPR|CP)-([0-9]{1,18})-([A-Z0-9]+)$", 1)
    taken = F.regexp_extract("code", "^(CPR|CP)-([0-9]{1,18})-([A-Z0-9]+)$", 3)
    used = F.lit(None)
    for kind, (prefix, length) in CODE_FORMS.items():
        used = F.when((form == prefix) & (F.length(taken) == length), kind).otherwise(used)
    used = stored.select(used.alias("kind"), F.regexp_extract("code", "-([0-9]{1,18})-", 1).try_cast("long").alias("ms"), F.conv(taken, 36, 10).cast("long").alias("ending"))
    used = used.filter(F.col("kind").isNotNull()).withColumn("number", F.pmod(F.pmod(F.col("ending") - start, endings) * back, endings))
    used = used.groupBy(*group).agg(F.sort_array(F.collect_set("number")).alias("used"))

    rows = bookings.select("kind", "source_id", "booked_at", F.unix_millis("booked_at").alias("ms"), F.lit(1).alias("one"))
    rows = running_sum(rows, group, ["source_id"], "one", F.floor(F.col("source_id") / 100_000), "place").join(used, group, "left")
    # The number of free endings before this one is the booking's place.
    number = F.aggregate(F.coalesce("used", F.array().cast("array<bigint>")), F.col("place").cast("long") - 1, lambda at, taken: F.when(taken <= at, at + 1).otherwise(at))
    ending = F.conv(F.pmod(number * CODE_STEP + start, endings).cast("string"), 10, 36)
    code = F.lit(None)
    for kind, (prefix, length) in CODE_FORMS.items():
        code = F.when(F.col("kind") == kind, F.concat(F.lit(f"{prefix}-"), F.col("ms").cast("string"), F.lit("-"), F.lpad(ending, length, "0"))).otherwise(code)
    return rows.select("kind", "source_id", "booked_at", code.alias("code"))
