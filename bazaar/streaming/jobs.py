"""Streaming forms of the request-log jobs.

Each job reads the request log as it lands (Parquet files in a folder), applies
the same transformation as its batch form, and writes through a restart-safe
sink with a checkpoint. After the stream has caught up, the sink table equals
the batch result over the same rows; the tests check exactly that.

The request log is read in arrival order; shipper repeats share their
request id and arrival time, so they are removed with a watermark-bounded
de-duplication on `ingested_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.operators import payments, social
from bazaar.sources.requests import handled, path_id
from bazaar.functions.columns import parse_body
from bazaar.sources.tables import schema_of
from bazaar.streaming import sinks

REPEAT_HORIZON = "1 hour"
THREAD_BUCKETS = 64


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                   event_time: str = "ingested_at", horizon: str = REPEAT_HORIZON) -> DataFrame:
    """The request log as a stream of distinct requests, in arrival order.

    The watermark is on `event_time` (arrival by default); copies of a request
    share every column, so they fall inside any horizon on either time.
    """
    reader = spark.readStream.schema(schema_of("api_requests"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing)
    return raw.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(["request_id"])


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------------ chat messages

def chat_message_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append chat messages to a table partitioned by thread bucket, exactly once per micro-batch."""
    r = request_stream(spark, landing, files_per_batch).filter((F.col("path") == "/api/chat/send") & handled())
    msgs = social.chat_messages_from(r.withColumn("path_id", path_id()).withColumn("v", parse_body("body")))
    msgs = msgs.withColumn("thread_bucket", F.pmod(F.xxhash64("thread_id"), F.lit(THREAD_BUCKETS)).cast("int"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, batch_id, table, ["thread_bucket"])

    return _start(msgs.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_messages(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_appended(spark, table).drop("thread_bucket")


# ------------------------------------------------------------------ thread metadata (update mode)

def chat_thread_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain per-thread metadata from the message stream as an update-mode aggregate."""
    r = request_stream(spark, landing, files_per_batch).filter((F.col("path") == "/api/chat/send") & handled())
    msgs = social.chat_messages_from(r.withColumn("path_id", path_id()).withColumn("v", parse_body("body")))
    last = F.max_by(F.struct("sender_id", "sent_at", "text", "type", "recipient_id"), F.struct("sent_at", "message_id"))
    agg = msgs.groupBy("thread_id").agg(last.alias("m"), F.count("*").alias("message_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        a, b = F.col("m.sender_id").cast("string"), F.col("m.recipient_id").cast("string")
        rows = batch.select(
            "thread_id",
            F.col("m.sender_id").alias("last_sender"),
            F.col("m.sent_at").alias("last_at"),
            F.coalesce(F.col("m.text"), F.concat(F.lit("Shared a "), F.col("m.type"))).alias("preview"),
            F.array(F.least(a, b), F.greatest(a, b)).alias("participants"),
            F.col("message_count").cast("bigint"),
        )
        # The update-mode row carries the running totals, so the newest row per thread wins.
        sinks.upsert_batch(rows, batch_id, table, ["thread_id"], ["message_count"])

    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ push tokens

def push_token_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert the latest push token per user; a late older registration never replaces a newer one."""
    r = request_stream(spark, landing, files_per_batch).filter(
        (F.col("path") == "/api/notifications/token") & handled() & F.col("user_id").isNotNull()
    ).withColumn("v", parse_body("body"))
    tok = r.select(
        "user_id", "request_id", "received_at",
        F.try_variant_get("v", "$.fcm_token", "string").alias("token"),
    ).filter(F.col("token").isNotNull() & (F.col("token") != ""))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "user_id", "token", F.col("received_at").alias("updated_at"), "request_id",
            F.col("token").startswith(social.EXPO_PREFIX).alias("is_expo"),
        )
        sinks.upsert_batch(rows, batch_id, table, ["user_id"], ["updated_at", "request_id"])

    return _start(tok.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ wallet top-ups

def wallet_topup_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        secret: str = payments.DEFAULT_SECRET, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Credit successful top-ups once per payment reference, however late a retry arrives.

    The credit table is keyed by reference; per reference the earliest
    (received_at, request_id) wins, so a retry that arrives late with an
    earlier receive time corrects the row instead of adding a second credit.
    Every retry that loses is counted in the `late_retries` table.
    """
    r = request_stream(spark, landing, files_per_batch).filter(F.col("path") == payments.WEBHOOK_PATH)
    r = r.withColumn("path_id", path_id()).withColumn("v", parse_body("body"))
    verified = payments.verify_payment_log_rows(r, secret)
    charges = payments.scan_rows(payments.parsed_webhooks(verified))
    ok = charges.filter(
        ~F.col("malformed") & (F.col("kind") == "wallet_topup") & F.col("user_id").isNotNull() & (F.col("amount") > 0)
    ).select("reference", "user_id", "amount", F.col("received_at").alias("credited_at"), "request_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        prev = sinks.latest_snapshot(spark_, table, before=batch_id)
        seen = batch.count()
        sinks.upsert_batch(batch, batch_id, table, ["reference"], ["credited_at", "request_id"], keep="min")
        now = sinks.latest_snapshot(spark_, table)
        before_n = 0 if prev is None else prev.count()
        dropped = seen - (now.count() - before_n)
        sinks.append_batch(
            spark_.createDataFrame([(batch_id, int(dropped))], "batch_id bigint, late_retries bigint"),
            batch_id,
            f"{table.rstrip('/')}_late_retries",
        )
        batch.unpersist()

    return _start(ok.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ rate limits

def rate_limit_job(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int | None = None, horizon: str = "2 hours") -> StreamingQuery:
    """Flag rate-limit breaches per client with state in the checkpoint.

    A hit is judged once requests newer by the horizon have been seen. Rows that arrive later than that
    are dropped and counted by `stateful.rows_too_late`.
    """
    from bazaar.streaming.stateful import rate_limit_stream

    r = request_stream(spark, landing, files_per_batch, event_time="received_at", horizon=horizon)
    flagged = rate_limit_stream(r.select("request_id", "client", "received_at", "path"), watermark=None)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, batch_id, table)

    return _start(flagged.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ payment webhooks

def webhook_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, food_orders: DataFrame,
                   stays: DataFrame, secret: str = payments.DEFAULT_SECRET, available_now: bool = True,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """One disposition per webhook request, kept correct whatever the arrival order.

    The signature is checked before the body is parsed. Successful charges are
    kept in `charges` (keyed by request id); for every reference a batch
    touches, all its charges are ranked again by (received_at, request_id), so
    a retry that arrives late but was received earlier takes over as the
    first and the one before it becomes a repeat. `dispositions` (keyed by
    request id, the latest decision wins) then equals the batch job's result.
    """
    from pyspark.sql import Window

    r = request_stream(spark, landing, files_per_batch).filter(F.col("path") == payments.WEBHOOK_PATH)
    r = r.withColumn("path_id", path_id()).withColumn("v", parse_body("body"))
    parsed = payments.verify_payment_log_rows(r, secret).select(
        "request_id", "received_at", "authentic", F.col("v"), *payments.charge_fields()
    ).withColumn("malformed", F.col("v").isNull() | (
        (F.col("event") == "charge.success") & (F.col("reference").isNull() | F.col("amount").isNull())
    )).drop("v")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        base = (
            F.when(~F.col("authentic"), "rejected")
            .when(F.col("malformed"), "malformed")
            .when(~F.coalesce(F.col("event") == "charge.success", F.lit(False)), "ignored")
        )
        rows = batch.withColumn("_base", base)
        settled = rows.filter(F.col("_base").isNotNull()).select(
            "request_id", "received_at",
            F.when(F.col("authentic") & ~F.col("malformed"), F.col("reference")).alias("reference"),
            F.col("_base").alias("disposition"),
        )
        fresh = payments.charge_matches(rows.filter(F.col("_base").isNull()), food_orders, stays).select(
            "request_id", "received_at", "reference", "matched")
        sinks.upsert_batch(fresh.withColumn("_batch", F.lit(batch_id)), batch_id, f"{root}/charges", ["request_id"], ["_batch"])
        charges = sinks.latest_snapshot(spark_, f"{root}/charges")
        touched = fresh.select("reference").distinct()
        ranked = charges.join(touched, "reference", "left_semi").withColumn(
            "_nth", F.row_number().over(Window.partitionBy("reference").orderBy("received_at", "request_id")))
        redone = ranked.select(
            "request_id", "received_at", "reference",
            F.when(F.col("_nth") > 1, "repeat").when(F.col("matched"), "applied").otherwise("unmatched").alias("disposition"),
        )
        out = settled.unionByName(redone).withColumn("_batch", F.lit(batch_id))
        sinks.upsert_batch(out, batch_id, f"{root}/dispositions", ["request_id"], ["_batch"])
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ order system messages

def order_message_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, venues: DataFrame,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Post one system message per new order into the customer-vendor thread, as orders land.

    Writes `messages` (append), `threads` (last message per thread) and
    `chat_index` (each participant's threads with their latest time) under root.
    """
    reader = spark.readStream.schema(schema_of("food_orders"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    orders = reader.parquet(landing).withWatermark("updated_at", REPEAT_HORIZON).dropDuplicatesWithinWatermark(["order_id"])
    msgs = social.order_system_messages(orders, venues)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.append_batch(batch, batch_id, f"{root}/messages")
        threads = batch.groupBy("thread_id").agg(
            F.max_by(F.struct("sender_id", "label", "text", "sent_at"), F.struct("sent_at", "order_id")).alias("m")
        ).select("thread_id", "m.sender_id", "m.label", "m.text", F.col("m.sent_at").alias("last_at"))
        sinks.upsert_batch(threads, batch_id, f"{root}/threads", ["thread_id"], ["last_at", "label"])
        members = F.split(F.regexp_replace("thread_id", "^system_", ""), "_")
        index = batch.select("thread_id", "sent_at", F.explode(members).alias("member")).groupBy("member", "thread_id").agg(
            F.max("sent_at").alias("last_at"))
        sinks.upsert_batch(index, batch_id, f"{root}/chat_index", ["member", "thread_id"], ["last_at"])
        batch.unpersist()

    return _start(msgs.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ door scans

def ticket_redemption_job(spark: SparkSession, landing: str, table: str, checkpoint: str, purchases: DataFrame,
                          listings: DataFrame, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Decide ticket scans as they arrive; used-ticket state lives in the checkpoint."""
    from bazaar.streaming.stateful import ticket_redemption_stream

    r = request_stream(spark, landing, files_per_batch).filter((F.col("path") == "/api/vendor/tickets/scan") & handled())
    scans = r.withColumn("v", parse_body("body")).select(
        "request_id", "received_at", "merchant_id",
        F.btrim(F.try_variant_get("v", "$.code", "string"), F.lit(" \t\r\n")).alias("scanned"),
    )
    decided = ticket_redemption_stream(scans, purchases, listings)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, batch_id, table)

    return _start(decided.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ vendor activity (update mode)

def vendor_activity_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, venues: DataFrame,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Last order change per vendor from a stream of food-order rows joined to the static venue table."""
    orders = spark.readStream.schema(schema_of("food_orders"))
    if files_per_batch:
        orders = orders.option("maxFilesPerTrigger", files_per_batch)
    o = orders.parquet(landing)
    j = o.join(venues.select("venue_id", "merchant_id"), "venue_id").filter(F.col("merchant_id").isNotNull())
    agg = j.groupBy("merchant_id").agg(F.max(F.greatest("created_at", "updated_at")).alias("last_change_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("merchant_id", F.lit("orders").alias("channel"), "last_change_at")
        sinks.upsert_batch(rows, batch_id, table, ["merchant_id", "channel"], ["last_change_at"])

    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def vendor_activity_all_stream(spark: SparkSession, landings: dict[str, str], table: str, checkpoint: str,
                               venues: DataFrame, properties: DataFrame, listings: DataFrame,
                               available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Last change per vendor and channel from streams of orders, reservations, events, ticket sales and stays.

    landings maps each of food_orders, reservations, event_listings, ticket_purchases and stays to
    the folder its rows land in. Each stream is joined to the static listing tables that name
    its vendor; their union feeds one update-mode max per (vendor, channel).
    """
    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(schema_of(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landings[name])

    vmap = venues.select("venue_id", "merchant_id")
    owners = listings.select("event_id", "merchant_id")
    hosts = properties.select("property_id", F.col("host_id").alias("merchant_id"))
    parts = [
        stream("food_orders").join(vmap, "venue_id").select(
            "merchant_id", F.lit("orders").alias("channel"), F.greatest("created_at", "updated_at").alias("t")),
        stream("reservations").join(vmap, "venue_id").select(
            "merchant_id", F.lit("reservations").alias("channel"), F.col("created_at").alias("t")),
        stream("event_listings").select("merchant_id", F.lit("events").alias("channel"), F.col("created_at").alias("t")),
        stream("ticket_purchases").join(owners, "event_id").select(
            "merchant_id", F.lit("events").alias("channel"), F.col("created_at").alias("t")),
        stream("stays").join(hosts, "property_id").select(
            "merchant_id", F.lit("stays").alias("channel"), F.col("created_at").alias("t")),
    ]
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)
    agg = changes.filter(F.col("merchant_id").isNotNull() & F.col("t").isNotNull()).groupBy("merchant_id", "channel").agg(
        F.max("t").alias("last_change_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_batch(batch, batch_id, table, ["merchant_id", "channel"], ["last_change_at"])

    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)

