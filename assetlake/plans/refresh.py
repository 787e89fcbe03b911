"""Incremental maintenance of the stored datasets and the scheduled daily run.

Chart refreshes are mark-based: the mark is the greatest time already
stored, every dated feed is cut to times on or after it before the joins,
and the rebuilt rows are upserted by (token_id, time).  Rows older than the
mark are never reloaded, so late arrivals before it are missed; the streaming
jobs in ``assetlake.streaming`` apply them.  A missing or empty table gets a
full load, and a second run on unchanged feeds changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assetlake.operators.checks import run_checks
from assetlake.plans import charts, hubs
from assetlake.plans.quality import CONFIGURED_CHECKS, feed_load_report
from assetlake.sources.tables import read_table, recover, replace, table_mark, upsert, write_snapshot


@dataclass(frozen=True)
class Store:
    """Folder holding the stored datasets, their quarantine tables and journals."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_quarantine/{name}"


def refresh_chart_hourly(spark: SparkSession, feeds, store: Store, name: str = "chart_hourly") -> DataFrame:
    """Rebuild hourly chart rows from the stored table's latest hour onward and upsert them."""
    target = store.table(name)
    mark = table_mark(spark, target, "timestamp")
    new_rows = charts.chart_hourly(feeds["ohlcv_hourly"], feeds["price_hourly"], feeds["chart_grades_hourly"],
                                   feeds["signals_hourly"], feeds["tokens"], since=mark)
    return upsert(spark, new_rows, target, ["token_id", "timestamp"], "timestamp", store.quarantine(name),
                  bucket="day")


def refresh_chart_daily(spark: SparkSession, feeds, store: Store, name: str = "chart_daily") -> DataFrame:
    """Rebuild daily chart rows from the stored table's latest date onward and upsert them."""
    target = store.table(name)
    mark = table_mark(spark, target, "date")
    new_rows = charts.chart_daily(feeds["ohlcv_daily"], feeds["price_daily"], feeds["trader_grades"],
                                  feeds["signals_daily"], feeds["investor_grades"], feeds["forecasts"],
                                  feeds["resistance_support"], feeds["tokens"], since=mark)
    return upsert(spark, new_rows, target, ["token_id", "date"], "date", store.quarantine(name))


def refresh_hub_histories(spark: SparkSession, feeds, store: Store, as_of,
                          trader_hub: DataFrame | None = None, investor_hub: DataFrame | None = None
                          ) -> dict[str, DataFrame]:
    """Recompute the three hub histories with today's snapshots and upsert them by (token_id, date).

    The investor history is built in its full-history form, so that an
    upsert never blanks grades of earlier days.
    """
    trader_hub = trader_hub if trader_hub is not None else hubs.trader_hub_current(feeds, as_of)
    investor_hub = investor_hub if investor_hub is not None else hubs.investor_hub_current(feeds, as_of)
    trader_history = hubs.trader_hub_history(feeds, trader_hub, as_of)
    investor_history = hubs.investor_hub_history(feeds, investor_hub, as_of, full_history=True)
    results = {}
    for name, df in (("trader_hub_history", trader_history), ("investor_hub_history", investor_history)):
        results[name] = upsert(spark, df, store.table(name), ["token_id", "date"], "date", store.quarantine(name))
    combined = hubs.analytics_hub_history(results["trader_hub_history"], results["investor_hub_history"])
    results["analytics_hub_history"] = upsert(spark, combined, store.table("analytics_hub_history"),
                                              ["token_id", "date"], "date", store.quarantine("analytics_hub_history"))
    return results


STORED_DATASETS = ("trader_hub_current", "investor_hub_current", "analytics_hub_current", "trader_hub_history",
                   "investor_hub_history", "analytics_hub_history", "chart_daily", "chart_hourly")


def _store_current(spark: SparkSession, df: DataFrame, store: Store, name: str) -> DataFrame:
    """Replace a current dataset by ``df``, so that a stop on the way is made good by the next run."""
    recover(spark, store.table(name), ("token_id",))
    replace(spark, df, store.table(name), ("token_id",))
    return read_table(spark, store.table(name))


def scheduled_refresh(spark: SparkSession, feeds, store: Store, as_of, tags=None) -> DataFrame:
    """The daily run: store every published dataset in dependency order, refresh charts and
    histories, then report data quality over the stored results.

    Current hubs are written and read back before the datasets built on
    them, so each is computed once.  The live datasets are stored too, as of
    this run; ``published_views`` gives any later session all twelve, with
    the live ones as fresh as the read.  Returns the quality report, of the
    checks with one of ``tags`` if any are given.
    """
    trader_hub = _store_current(spark, hubs.trader_hub_current(feeds, as_of), store, "trader_hub_current")
    investor_hub = _store_current(spark, hubs.investor_hub_current(feeds, as_of), store, "investor_hub_current")
    _store_current(spark, hubs.analytics_hub_current(trader_hub, investor_hub, feeds, as_of), store, "analytics_hub_current")
    refresh_hub_histories(spark, feeds, store, as_of, trader_hub, investor_hub)
    refresh_chart_daily(spark, feeds, store)
    refresh_chart_hourly(spark, feeds, store)
    for name, df in live_datasets(spark, feeds, store, as_of).items():
        _store_current(spark, df, store, name)
    tables = {name: read_table(spark, store.table(name)) for name in STORED_DATASETS}
    report = run_checks(CONFIGURED_CHECKS, tables, tags)
    write_snapshot(report, store.table("quality_report"), cluster_by=("dataset", "check"))
    return read_table(spark, store.table("quality_report"))


def store_feed_load_report(spark: SparkSession, root: str, store: Store) -> DataFrame:
    """Load every feed below ``root``, store the report of it as a table and return that."""
    target = store.table("feed_load_report")
    write_snapshot(feed_load_report(spark, root), target, cluster_by=("table",))
    return read_table(spark, target)


def live_datasets(spark: SparkSession, feeds, store: Store, as_of) -> dict[str, DataFrame]:
    """Read-time datasets over the stored hubs and charts and the live feed.

    They are built per call, so prices are as fresh as the read while grades
    are as fresh as the last refresh.
    """
    analytics = read_table(spark, store.table("analytics_hub_current"))
    winners = hubs.largest_assets(analytics, feeds["live_price"], 100)
    return {
        "info_hub_current": hubs.info_hub_current(analytics, feeds["live_price"]),
        "info_hub_top_10": hubs.info_hub_top(analytics, feeds["live_price"], winners[:10]),
        "info_hub_top_100": hubs.info_hub_top(analytics, feeds["live_price"], winners),
        "chart_live": charts.chart_live(read_table(spark, store.table("chart_daily")), feeds["ohlcv_daily"],
                                        feeds["live_price"], as_of),
    }


def published_views(spark: SparkSession, feeds, store: Store, as_of) -> dict[str, DataFrame]:
    """All twelve published datasets of a store as views of this session, the live ones built at read time."""
    views = {name: read_table(spark, store.table(name)) for name in STORED_DATASETS}
    views |= live_datasets(spark, feeds, store, as_of)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


# Rows read from each feed by the development build; the correlation feed keeps one more.
DEVELOPMENT_ROWS = 2
DEVELOPMENT_ROWS_BY_FEED = {"correlations": 3}


class CappedFeeds:
    """A view of ``feeds`` reading only the first rows of each feed."""

    def __init__(self, feeds, rows: int = DEVELOPMENT_ROWS, rows_by_feed: dict[str, int] | None = None):
        self.feeds = feeds
        self.rows = rows
        self.rows_by_feed = DEVELOPMENT_ROWS_BY_FEED if rows_by_feed is None else rows_by_feed

    def __getitem__(self, name: str) -> DataFrame:
        return self.feeds[name].limit(self.rows_by_feed.get(name, self.rows))


def development_build(feeds, as_of) -> DataFrame:
    """Build every published dataset from a few rows of each feed; one row per dataset with its row count.

    This is the quick build used while developing and in continuous
    integration: it shows that every dataset still plans and runs, not
    what the full feeds produce.
    """
    from functools import reduce as fold

    from pyspark.sql import functions as F

    capped = CappedFeeds(feeds)
    trader_hub, investor_hub = hubs.trader_hub_current(capped, as_of), hubs.investor_hub_current(capped, as_of)
    analytics = hubs.analytics_hub_current(trader_hub, investor_hub, capped, as_of)
    info = hubs.info_hub_current(analytics, capped["live_price"])
    trader_history = hubs.trader_hub_history(capped, trader_hub, as_of)
    investor_history = hubs.investor_hub_history(capped, investor_hub, as_of)
    daily = charts.chart_daily(capped["ohlcv_daily"], capped["price_daily"], capped["trader_grades"],
                               capped["signals_daily"], capped["investor_grades"], capped["forecasts"],
                               capped["resistance_support"], capped["tokens"])
    datasets = {
        "trader_hub_current": trader_hub,
        "investor_hub_current": investor_hub,
        "analytics_hub_current": analytics,
        "trader_hub_history": trader_history,
        "investor_hub_history": investor_history,
        "analytics_hub_history": hubs.analytics_hub_history(trader_history, investor_history),
        "info_hub_current": info,
        "info_hub_top_10": hubs.build_info_hub_top(capped, as_of, 10),
        "info_hub_top_100": hubs.build_info_hub_top(capped, as_of, 100),
        "chart_daily": daily,
        "chart_hourly": charts.chart_hourly(capped["ohlcv_hourly"], capped["price_hourly"],
                                            capped["chart_grades_hourly"], capped["signals_hourly"],
                                            capped["tokens"]),
        "chart_live": charts.chart_live(daily, capped["ohlcv_daily"], capped["live_price"], as_of),
    }
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name, df in datasets.items()]
    return fold(DataFrame.unionByName, counts)
