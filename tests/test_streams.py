"""Streams converge to the batch build, across restarts from the checkpoint and late files."""

import datetime as dt

from helpers import normalize
from pyspark.sql import functions as F

from assetlake.operators.keys import split_by_key
from assetlake.plans import charts
from assetlake.plans.market import live_price_front
from assetlake.sources.schemas import FEED_SCHEMAS
from assetlake.sources.tables import merge_buckets, read_table
from assetlake.streaming.bars import hourly_bars, start_bar_stream
from assetlake.streaming.charts import HOURLY, feed_stream, start_chart_stream
from assetlake.streaming.live_front import start_front_stream

H = dt.datetime(2025, 6, 1)


def hour(n):
    return H + dt.timedelta(hours=n)


def _write(spark, rows, name, folder):
    spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(map(normalize, df.collect()), key=repr)


def test_hourly_chart_stream_restarts_and_applies_late_rows(spark, tmp_path):
    root = tmp_path
    folders = {name: str(root / name) for name in HOURLY.feeds}
    tokens = spark.createDataFrame([(1, "aa", "Alpha", "alpha"), (2, "bb", "Beta", "beta")],
                                   "id bigint, symbol string, name string, cg_id string")
    # First arrivals: two hours of bars and market data, one grade, a NULL-key market row.
    _write(spark, [(1, hour(0), 1.0, 2.0, 0.5, 1.5, 10.0), (2, hour(0), 3.0, 4.0, 2.5, 3.5, 20.0)],
           "ohlcv_hourly", folders["ohlcv_hourly"])
    _write(spark, [(1, hour(0), 1.5, 100.0, 120.0, 50.0), (None, hour(0), 9.0, 9.0, 9.0, 9.0)],
           "price_hourly", folders["price_hourly"])
    _write(spark, [(1, hour(0), 55.0)], "chart_grades_hourly", folders["chart_grades_hourly"])
    _write(spark, [(2, hour(0), 1, 1, 0.1, 0.2)], "signals_hourly", folders["signals_hourly"])
    target, quarantine = str(root / "chart"), str(root / "quarantine")
    received, checkpoint = str(root / "received"), str(root / "checkpoint")

    def run():
        streams = {name: feed_stream(spark, folders[name], FEED_SCHEMAS[name], 1) for name in HOURLY.feeds}
        start_chart_stream(spark, streams, lambda: tokens, HOURLY, target, quarantine, received, checkpoint) \
            .awaitTermination()

    run()
    # Later arrivals: a late grade for an hour already stored, a new hour, a restated market row.
    _write(spark, [(2, hour(0), 60.0), (1, hour(1), 70.0)], "chart_grades_hourly", folders["chart_grades_hourly"])
    _write(spark, [(1, hour(1), 1.0, 1.0, 1.0, 1.0, 1.0)], "ohlcv_hourly", folders["ohlcv_hourly"])
    _write(spark, [(1, hour(0), 1.6, 100.0, 120.0, 50.0)], "price_hourly", folders["price_hourly"])
    run()

    full = {name: spark.read.schema(FEED_SCHEMAS[name]).parquet(folders[name]) for name in HOURLY.feeds}
    batch = charts.chart_hourly(full["ohlcv_hourly"], full["price_hourly"], full["chart_grades_hourly"],
                                full["signals_hourly"], tokens)
    accepted, _ = split_by_key(batch, ["token_id", "timestamp"])
    stored = read_table(spark, target)
    assert _sorted(stored.select(*accepted.columns)) == _sorted(accepted)
    # Token 1 at hour 0 now has two market rows: the key is rejected and holds no row.
    assert stored.where((F.col("token_id") == 1) & (F.col("timestamp") == hour(0))).count() == 0
    assert stored.where((F.col("token_id") == 2) & (F.col("timestamp") == hour(0))).first()["trader_grade"] == 60.0


def test_received_rows_stay_in_few_files(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in HOURLY.feeds}
    tokens = spark.createDataFrame([(1, "aa", "Alpha", "alpha")], "id bigint, symbol string, name string, cg_id string")
    for i in range(8):
        _write(spark, [(1, hour(i), float(i))], "chart_grades_hourly", folders["chart_grades_hourly"])
        _write(spark, [(1, hour(i), 1.0, 1.0, 1.0, 1.0, float(i))], "ohlcv_hourly", folders["ohlcv_hourly"])
    for name in ("price_hourly", "signals_hourly"):
        spark.createDataFrame([], FEED_SCHEMAS[name]).write.parquet(folders[name])
    streams = {name: feed_stream(spark, folders[name], FEED_SCHEMAS[name], 1) for name in HOURLY.feeds}
    paths = [str(tmp_path / x) for x in ("chart", "quarantine", "received", "checkpoint")]
    start_chart_stream(spark, streams, lambda: tokens, HOURLY, *paths).awaitTermination()
    assert len([*(tmp_path / "checkpoint" / "commits").glob("[0-9]*")]) >= 8
    assert len([*(tmp_path / "received").rglob("*.parquet")]) <= 4
    assert sorted((r["volume"], r["trader_grade"]) for r in read_table(spark, paths[0]).collect()) == [(i, i) for i in map(float, range(8))]


def test_reading_one_feed_of_a_bucket_skips_the_others(spark, tmp_path):
    # 10,000 rows of each feed in one day, interleaved by asset, and one row of each without a time.
    hours = F.when(F.col("id") < 20_000, F.lit(hour(0))).cast("timestamp_ntz")
    rows = spark.range(20_002).select(F.concat(F.lit("feed"), F.col("id") % 2).alias("feed"),
                                      F.col("id").alias("token_id"), hours.alias("timestamp"))
    merge = lambda stored, new: new if stored is None else stored.unionByName(new)
    received = merge_buckets(spark, rows, str(tmp_path / "received"), ["feed", "token_id", "timestamp"], "timestamp", "day", merge)
    for feed, first in (("feed0", 0), ("feed1", 1)):
        one = received.where(F.col("feed") == feed).select("token_id", "timestamp")
        found = one.collect()
        assert sorted(r["token_id"] for r in found) == [*range(first, 20_002, 2)]
        assert [r["token_id"] for r in found if r["timestamp"] is None] == [20_000 + first]
        scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 13_000


def test_bar_stream_corrects_finished_hours(spark, tmp_path):
    folder, target, checkpoint = (str(tmp_path / x) for x in ("live", "bars", "ck"))
    row = lambda token, minute, price: (token, price, *[None] * 16, None if minute is None else hour(0) + dt.timedelta(minutes=minute))

    def run():
        stream = feed_stream(spark, folder, FEED_SCHEMAS["live_price"], 1)
        start_bar_stream(spark, stream, target, checkpoint).awaitTermination()
        return sorted(map(tuple, hourly_bars(spark, target).collect()))

    _write(spark, [row(1, 10, 5.0), row(1, 20, 7.0), row(1, 60, 6.0), row(1, 30, 0.0), row(1, None, 9.0), row(2, 59, None)], "live_price", folder)
    assert run() == [(1, hour(0), 5.0, 7.0, 5.0, 7.0), (1, hour(1), 6.0, 6.0, 6.0, 6.0)]
    # A late opening price, and two snapshots at the closing instant, one of them repeated.
    _write(spark, [row(1, 1, 6.5), row(1, 20, 8.0), row(1, 20, 7.0)], "live_price", folder)
    assert run() == [(1, hour(0), 6.5, 8.0, 5.0, 8.0), (1, hour(1), 6.0, 6.0, 6.0, 6.0)]


def test_live_front_stream_ignores_late_older_snapshots(spark, tmp_path):
    folder, target, checkpoint = str(tmp_path / "live"), str(tmp_path / "front"), str(tmp_path / "ck")
    values = [None] * 17

    def snap(token, minute, price):
        row = list(values)
        row[0] = price
        return (token, *row, None if minute is None else hour(0) + dt.timedelta(minutes=minute))

    _write(spark, [snap(1, 10, 1.0), snap(2, 5, 2.0), snap(2, 5, 2.0)], "live_price", folder)
    stream = feed_stream(spark, folder, FEED_SCHEMAS["live_price"], 1)
    start_front_stream(spark, stream, target, checkpoint).awaitTermination()
    # A late older snapshot, a tie at the newest instant, a newer one, a row without a time.
    _write(spark, [snap(1, 3, 9.0), snap(2, 5, 2.5), snap(3, 1, 3.0), snap(3, None, 4.0)], "live_price", folder)
    stream = feed_stream(spark, folder, FEED_SCHEMAS["live_price"], 1)
    start_front_stream(spark, stream, target, checkpoint).awaitTermination()
    everything = spark.read.schema(FEED_SCHEMAS["live_price"]).parquet(folder)
    assert _sorted(read_table(spark, target)) == _sorted(live_price_front(everything))
    assert sorted(r["current_price"] for r in read_table(spark, target).collect()) == [1.0, 2.0, 2.5, 3.0]
