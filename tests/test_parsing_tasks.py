"""A feed is parsed in as many tasks as its messages need."""

from pyspark.sql import functions as F

from mediaflow.sources.messages import payload_variants


def _tasks(spark, messages: int) -> int:
    feed = spark.range(messages).select(
        F.lit("newsfeed").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("binary").alias("key"),
        F.lit("").cast("binary").alias("value"), F.timestamp_seconds("id").alias("received_at"))
    return payload_variants(feed).rdd.getNumPartitions()


def test_small_batches_get_few_tasks_and_large_ones_more(spark):
    cores, usual = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert [_tasks(spark, n) for n in (10, 10_000, 50_000)] == [cores, 20, 40]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
