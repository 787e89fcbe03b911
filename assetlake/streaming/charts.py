"""Keep a stored chart current as feed files land (Structured Streaming).

The chart's dated feeds are read as streams and unioned into one stream
tagged with the feed name.  Each micro-batch

1. adds its rows to a ``received`` table, whose touched time buckets are
   rewritten into few files, clustered by feed, so that reading one feed
   skips the others; rows carry their batch's id, so that a retried batch
   replaces exactly its own;
2. collects the (token_id, time) keys it touched;
3. rebuilds those keys' chart rows from every row received so far, reading
   only the time buckets the batch touched;
4. upserts them into the stored chart (identical rows once, rejected keys to
   quarantine, other keys untouched).

Late rows are applied, because a key is rebuilt whenever any of its feeds
delivers a row.  Once every file is read the table equals the batch build
over the full feeds, whatever the arrival order or batch sizes; the stream
checkpoint lets a stopped job resume without losing or repeating files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlake.plans import charts
from assetlake.sources.tables import merge_buckets, upsert

FEED = "feed"
BATCH = "batch_id"


@dataclass(frozen=True)
class ChartSpec:
    time_col: str
    bucket: str
    feeds: tuple[str, ...]
    build: Callable[..., DataFrame]


HOURLY = ChartSpec("timestamp", "day", ("ohlcv_hourly", "price_hourly", "chart_grades_hourly", "signals_hourly"),
                   lambda f, tokens: charts.chart_hourly(f["ohlcv_hourly"], f["price_hourly"],
                                                         f["chart_grades_hourly"], f["signals_hourly"], tokens))
DAILY = ChartSpec("date", "month", ("ohlcv_daily", "price_daily", "trader_grades", "signals_daily",
                                    "investor_grades", "forecasts", "resistance_support"),
                  lambda f, tokens: charts.chart_daily(f["ohlcv_daily"], f["price_daily"], f["trader_grades"],
                                                       f["signals_daily"], f["investor_grades"], f["forecasts"],
                                                       f["resistance_support"], tokens))


def tagged_union(streams: dict[str, DataFrame], spec: ChartSpec) -> DataFrame:
    """One stream of every feed's rows, each tagged with its feed name."""
    tagged = [streams[name].withColumn(FEED, F.lit(name)) for name in spec.feeds]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, spec: ChartSpec, feed_columns: dict,
                tokens: DataFrame, received: str, target: str, quarantine: str) -> None:
    """Record one micro-batch and upsert the chart rows of every key it touched."""
    keys = ["token_id", spec.time_col]
    batch = batch.persist()

    def with_batch(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if stored is None else stored.where(F.col(BATCH) != batch_id).unionByName(new)

    so_far = merge_buckets(spark, batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), received,
                           [FEED, *keys], spec.time_col, spec.bucket, with_batch)
    if so_far is None:
        batch.unpersist()
        return
    touched = batch.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    feeds = {name: so_far.where(F.col(FEED) == name).select(*feed_columns[name]).join(touched, same, "left_semi")
             for name in spec.feeds}
    rows = spec.build(feeds, tokens)
    upsert(spark, rows, target, keys, spec.time_col, quarantine, bucket=spec.bucket)
    batch.unpersist()


def start_chart_stream(spark: SparkSession, streams: dict[str, DataFrame], read_tokens: Callable[[], DataFrame],
                       spec: ChartSpec, target: str, quarantine: str, received: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``streams`` maps each feed of ``spec`` to a streaming DataFrame of its rows.

    ``read_tokens`` is called in every batch, so that assets listed since the start are named.
    """
    feed_columns = {name: streams[name].columns for name in spec.feeds}
    union = tagged_union(streams, spec)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, spec, feed_columns, read_tokens(), received, target, quarantine)

    writer = union.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder read as a stream of Parquet files with the feed's declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
