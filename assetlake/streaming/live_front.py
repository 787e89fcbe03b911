"""Maintain the live market front from the snapshot log read as a stream.

Each micro-batch reduces its snapshots to each asset's newest ones, merges
them with the stored front and keeps, per asset, the rows at the greatest
``last_updated``: an older (late) snapshot changes nothing, a newer one
replaces the held rows, a distinct one at the same instant is added and an
identical one is ignored.  The merge is idempotent, so a batch replayed
after a failure gives the same front.  The front holds a few rows per asset,
so each batch rewrites it whole; a stop in the middle of that is made good
by the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assetlake.plans.market import live_price_front
from assetlake.sources.tables import read_table, recover, replace


def merge_front(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The front of the stored front together with a batch of snapshots."""
    candidates = live_price_front(batch)
    if stored is not None:
        candidates = stored.select(*candidates.columns).unionByName(candidates)
    return live_price_front(candidates)


def start_front_stream(spark: SparkSession, snapshots: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start keeping ``target`` equal to the front of every snapshot received so far."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        recover(spark, target, ("token_id",))
        replace(spark, merge_front(read_table(spark, target), batch), target, ("token_id",))

    writer = snapshots.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
