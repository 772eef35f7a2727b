"""Row numbering over a total order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaflow.sources.store import new_store_root


def distributed_row_number(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` across all partitions.

    The frame is range-partitioned by the order; each partition numbers its own
    rows, and a cumulative sum over the per-partition counts (one row per
    partition, so tiny) gives each partition its offset.  Unlike a window with
    no partition key, this never moves all rows into a single task.  The sorted
    rows are written once: a second sort could draw other range borders, and then
    rows and offsets would not belong together.
    """
    path = f"{new_store_root(df.sparkSession, 'sorted')}/rows"
    df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    sorted_df = df.sparkSession.read.parquet(path)
    local = sorted_df.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("bigint")).drop(
        "_pid", "_rn", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; ``k`` bounds the single final task."""
    limited = df.orderBy(*order).limit(int(k))
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
