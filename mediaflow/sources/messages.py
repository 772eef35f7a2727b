"""Feed messages: reading them from files or a message stream, and naming deliveries.

A message is identified by ``msg_id = topic:partition:offset``.  The same
message can be delivered several times, as exact repeats or as re-deliveries
with a later ``received_at`` and, rarely, a different payload.  Two views are
kept apart:

* ``latest_messages`` -- one row per msg_id, the latest delivery.  Extraction
  and storage use it.
* ``payload_variants`` -- one row per distinct (msg_id, payload) with the
  number of deliveries that carried it.  Counters over *every* delivery use it,
  so each distinct payload is decoded once however often it was delivered.

In the variant view the latest payload of a message keeps ``msg_key = msg_id``
while older payloads get ``msg_key = msg_id#<hash>``, so the same extraction
code serves both views and the latest rows are simply the keys without '#'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "received_at"]
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, received_at timestamp"
# Parsing some hundred payloads takes about as long as starting a task and writing its file.
_MESSAGES_PER_TASK = 500


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read consumed messages stored as Parquet (the file source)."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read consumed messages as a stream of Parquet files with the message columns."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: Sequence[str], **options) -> DataFrame:
    """Read messages from a Kafka cluster with the same columns as the file source."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("received_at")
    )


def msg_id(topic: Column | str = "topic", partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    return F.concat_ws(":", F.col(topic) if isinstance(topic, str) else topic,
                       F.col(partition).cast("string"), F.col(offset).cast("string"))


def utf8_text(col: Column | str) -> Column:
    """Binary decoded as UTF-8 with invalid bytes replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def with_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if topics is None:
        return df
    return df.where(F.col("topic").isin(list(topics)))


def deliveries(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Every delivery with its msg_id and a hash naming its payload variant."""
    return with_topics(feed, topics).select(
        msg_id().alias("msg_id"), *MESSAGE_COLUMNS,
        F.coalesce(F.xxhash64("value"), F.lit(0)).alias("variant"),
    )


def _latest_order() -> list[Column]:
    return [F.col("received_at").desc(), F.col("variant").desc()]


def read_messages(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct msg_id, from its latest delivery, with the delivery count.

    A single aggregation on msg_id: ``max_by`` over (received_at, variant) picks
    the latest delivery and combines map-side, so repeats never travel twice.
    """
    d = deliveries(feed, topics)
    order = F.struct("received_at", "variant")
    latest = F.max_by(F.struct("topic", "partition", "offset", "key", "value", "received_at"), order)
    agg = d.groupBy("msg_id").agg(latest.alias("m"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "msg_id",
        F.col("m.topic").alias("topic"),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        utf8_text("m.key").alias("key_text"),
        utf8_text("m.value").alias("payload"),
        F.coalesce(F.octet_length("m.value"), F.lit(0)).cast("bigint").alias("bytes"),
        F.col("m.received_at").alias("received_at"),
        F.col("deliveries"),
        F.col("m.value").alias("value"),
    )


def latest_messages(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Decoder input for the latest delivery of each message: msg_id, topic, received_at, value."""
    m = read_messages(feed, topics)
    return m.select("msg_id", "topic", "partition", "offset", "received_at", "value")


def parsing_tasks(feed: DataFrame) -> int:
    """The partitions in which to parse a feed: one for each core or some hundred messages, up to the session's number for shuffles."""
    spark = feed.sparkSession
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(spark.sparkContext.defaultParallelism, feed.count() // _MESSAGES_PER_TASK))


def payload_variants(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (msg_id, payload): msg_key, copies and the latest flag.

    ``msg_key`` is the msg_id for the payload of the latest delivery and
    ``msg_id#<hash>`` for superseded payloads.
    """
    # One shuffle on msg_id serves both the (msg_id, variant) grouping and the
    # per-message window that flags the latest payload.  Its number of partitions follows the messages, as
    # payloads are small but slow to parse: merged by size, they would leave most cores idle.
    d = deliveries(feed, topics).repartition(parsing_tasks(with_topics(feed, topics)), "msg_id")
    v = d.groupBy("msg_id", "variant").agg(
        F.first("topic").alias("topic"),
        F.first("partition").alias("partition"),
        F.first("offset").alias("offset"),
        F.first("value").alias("value"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
        F.collect_list("received_at").alias("delivered_at"),
    )
    w = Window.partitionBy("msg_id").orderBy(*_latest_order())
    v = v.withColumn("is_latest", F.row_number().over(w) == 1)
    return v.select(
        F.when(F.col("is_latest"), F.col("msg_id"))
        .otherwise(F.concat(F.col("msg_id"), F.lit("#"), F.col("variant").cast("string")))
        .alias("msg_key"),
        "msg_id", "variant", "topic", "partition", "offset", "received_at", "value", "copies", "delivered_at",
        "is_latest",
    )


def message_id_of(key: Column | str) -> Column:
    """The msg_id part of a msg_key."""
    c = F.col(key) if isinstance(key, str) else key
    return F.substring_index(c, "#", 1)
