"""Build hourly price bars from the live snapshot log read as a stream.

A snapshot is a bar of one instant, and bars of an hour merge into one, in any
order and however often: the open is the price at the earliest instant, the
close at the latest, the greatest where snapshots share it.  So each batch is
merged into the stored hours it touches, late snapshots correct finished
hours, and a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlake.sources.tables import merge_buckets, read_table

KEYS = ("token_id", "timestamp")
BAR_COLUMNS = (*KEYS, "open", "high", "low", "close")


def snapshot_bars(snapshots: DataFrame) -> DataFrame:
    """Each usable snapshot, one with a time and a price above 0, as a bar of its instant."""
    usable = snapshots.where((F.col("current_price") > 0) & F.col("last_updated").isNotNull() & F.col("token_id").isNotNull())
    hour = F.date_trunc("hour", "last_updated").cast("timestamp_ntz").alias("timestamp")
    return usable.select("token_id", hour, *[F.col("current_price").alias(c) for c in BAR_COLUMNS[2:]],
                         F.col("last_updated").alias("opened_at"), F.col("last_updated").alias("closed_at"))


def merged_bars(bars: DataFrame) -> DataFrame:
    """One bar per asset and hour."""
    return bars.groupBy(*KEYS).agg(
        F.min_by("open", F.struct("opened_at", -F.col("open"))).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", F.struct("closed_at", "close")).alias("close"),
        F.min("opened_at").alias("opened_at"), F.max("closed_at").alias("closed_at"))


def hourly_bars(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored bars, or None before the first."""
    stored = read_table(spark, target)
    return None if stored is None else stored.select(*BAR_COLUMNS)


def start_bar_stream(spark: SparkSession, snapshots: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start keeping ``target`` equal to the bars of every snapshot received so far."""

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        together = new if stored is None else stored.unionByName(new)
        return merged_bars(together).withColumn("period", F.date_format("timestamp", "yyyyMMdd").cast("int"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(spark, merged_bars(snapshot_bars(batch)), target, KEYS, "timestamp", "day", merge)

    writer = snapshots.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
