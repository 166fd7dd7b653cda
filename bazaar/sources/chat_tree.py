"""Reading an exported chat tree (one chat per JSON line) as flat message and thread rows.

A chat is stored as a keyed tree: `messages` maps a push key to a message,
`metadata` holds the last message and the participants as a set (a map of
user id to true). Times are epoch milliseconds. The child key becomes the
message id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE = "struct<sender_id:string,text:string,type:string,timestamp:bigint,expires_at:bigint,is_saved:boolean>"
METADATA = (
    "struct<last_message:string,last_sender:string,updated_at:bigint,is_system_chat:boolean,"
    "participants:map<string,boolean>>"
)
CHAT_TREE_SCHEMA = f"chat_id string, messages map<string,{MESSAGE}>, metadata {METADATA}"


THREADS_SCHEMA = "thread_id string, messages map<string,struct<sender_id:bigint,type:string,text:string,timestamp:bigint>>"


def read_thread_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages of an export of social and system threads (one thread per JSON line), one row each."""
    threads = spark.read.schema(THREADS_SCHEMA).json(path)
    m = threads.select("thread_id", F.explode("messages").alias("message_key", "m"))
    return m.select("thread_id", "message_key", "m.sender_id", "m.type", "m.text", F.timestamp_millis("m.timestamp").alias("sent_at"))


def read_chat_tree(spark: SparkSession, path: str) -> DataFrame:
    """Typed read of the exported chats (JSON Lines, declared schema)."""
    return spark.read.schema(CHAT_TREE_SCHEMA).json(path)


def chat_tree_messages(chats: DataFrame) -> DataFrame:
    """One row per message: the child key is the message id; times become timestamps."""
    m = chats.select("chat_id", F.explode("messages").alias("message_id", "m"))
    return m.select(
        "chat_id",
        "message_id",
        F.col("m.sender_id").alias("sender_id"),
        F.col("m.text").alias("text"),
        F.coalesce(F.col("m.type"), F.lit("text")).alias("type"),
        F.timestamp_millis(F.col("m.timestamp")).alias("sent_at"),
        F.timestamp_millis(F.col("m.expires_at")).alias("expires_at"),
        F.coalesce(F.col("m.is_saved"), F.lit(False)).alias("is_saved"),
    )


def chat_tree_threads(chats: DataFrame) -> DataFrame:
    """One row per chat with its metadata and the participants as a sorted list of ids."""
    return chats.select(
        "chat_id",
        F.col("metadata.last_message").alias("last_message"),
        F.col("metadata.last_sender").alias("last_sender"),
        F.timestamp_millis(F.col("metadata.updated_at")).alias("updated_at"),
        F.coalesce(F.col("metadata.is_system_chat"), F.lit(False)).alias("is_system_chat"),
        F.array_sort(F.map_keys(F.map_filter("metadata.participants", lambda k, v: v))).alias("participants"),
    )
