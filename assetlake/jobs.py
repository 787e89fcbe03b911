"""``(spark, root)`` entry points: read the feeds of a folder and build one dataset.

``root`` is a folder holding one Parquet feed per name (see
``assetlake.sources.schemas``).  Each job returns a lazy DataFrame; nothing
is collected to the driver.  Jobs whose result is kept write it to a new
folder below the session's shared one, unless given a ``store``, and return
the stored table.  Jobs that need a run day take the newest day of the bars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.plans import charts, forecasting, identity, leaderboards, market, periods, returns, trader
from assetlake.plans.refresh import Store
from assetlake.operators.checks import run_checks
from assetlake.session import fresh_folder
from assetlake.sources.feeds import Feeds
from assetlake.sources.tables import read_table, write_snapshot


def _kept(spark: SparkSession, df: DataFrame, name: str, store: Store | None = None,
          cluster_by: tuple[str, ...] = ("token_id",)) -> DataFrame:
    """The rows, stored as the table ``name`` and read from there."""
    path = (store or Store(fresh_folder(spark, name))).table(name)
    write_snapshot(df, path, cluster_by)
    return read_table(spark, path)


def chart_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly chart series: hourly bars full-joined with market data, plus grade, signal and names."""
    f = Feeds(spark, root)
    return charts.chart_hourly(f["ohlcv_hourly"], f["price_hourly"], f["chart_grades_hourly"],
                               f["signals_hourly"], f["tokens"])


def live_price_front(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's newest snapshot in the live price log."""
    return market.live_price_front(Feeds(spark, root)["live_price"])


def live_market(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned live market figures per asset."""
    return market.live_market(Feeds(spark, root)["live_price"])


def market_changes(spark: SparkSession, root: str) -> DataFrame:
    """Latest one-day changes of volume, valuation and supply."""
    return market.market_changes(Feeds(spark, root)["price_daily"])


def launch_dates(spark: SparkSession, root: str) -> DataFrame:
    """First priced date per asset."""
    return market.launch_dates(Feeds(spark, root)["price_daily"])


def token_identity(spark: SparkSession, root: str) -> DataFrame:
    """Active assets with name, ticker, slug and page link."""
    f = Feeds(spark, root)
    return identity.token_identity(f["tokens"], f["app_config"])


def token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Active asset profiles."""
    f = Feeds(spark, root)
    return identity.token_profile(f["tokens"], f["app_config"])


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned community links per active asset."""
    f = Feeds(spark, root)
    return identity.token_links(f["tokens"], f["app_config"])


def trader_grade_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest daily trader grade with its change against the previous row."""
    return trader.trader_grade_change(Feeds(spark, root)["trader_grades"])


def signal_state_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current daily trading signal state per asset."""
    return trader.signal_state_daily(Feeds(spark, root)["signals_daily"])


def signal_state_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly trading signal state per asset."""
    return trader.signal_state_hourly(Feeds(spark, root)["signals_hourly"])


def forward_forecast_band(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows paired with the same asset's rows one to seven days later."""
    return trader.forward_forecast_band(Feeds(spark, root)["forecasts"])


def top_assets_trader_grade(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest active non-stablecoin assets by live market cap, with today's trader grade."""
    f = Feeds(spark, root)
    ident = identity.token_identity(f["tokens"], f["app_config"])
    return leaderboards.top_assets_trader_grade(ident, trader.trader_grade_change(f["trader_grades"]),
                                                f["live_price"])


def top_100_by_market_cap(spark: SparkSession, root: str) -> DataFrame:
    """Hundred largest active non-stablecoin assets by live market cap."""
    f = Feeds(spark, root)
    return leaderboards.top_100_by_market_cap(identity.token_identity(f["tokens"], f["app_config"]),
                                              f["live_price"])


def token_identity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and completeness of the asset key and slug among active assets."""
    from assetlake.plans.quality import token_identity_checks as checks

    f = Feeds(spark, root)
    return checks(identity.token_identity(f["tokens"], f["app_config"]))


def feed_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load every feed with its declared schema and report counts, missing and repeated keys, coverage."""
    from assetlake.plans.quality import feed_load_report as report

    return report(spark, root)


def signal_trend_periods(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Periods of unchanged trading trend per asset, stored, with a completeness check of the open ones."""
    f, store = Feeds(spark, root), store or Store(fresh_folder(spark, "signal-trend-periods"))
    found = _kept(spark, periods.signal_trend_periods(f["signals_daily"], f["ohlcv_daily"]), "signal_trend_periods",
                  store, ("token_id", "valid_from"))
    _kept(spark, run_checks(periods.TREND_PERIOD_CHECKS, {"signal_trend_periods": found}),
          "signal_trend_periods_checks", store, ("check",))
    return found


def return_correlations(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """For each asset, the ten whose daily returns moved most with it and the ten that moved least with it."""
    found = returns.return_correlations(Feeds(spark, root)["ohlcv_daily"])
    return _kept(spark, found, "return_correlations", store, ("token_id", "other_token_id"))


def risk_statistics(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Risk and return statistics of each asset's daily closes."""
    return _kept(spark, returns.risk_statistics(Feeds(spark, root)["ohlcv_daily"]), "risk_statistics", store)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error, bias and band coverage of past price forecasts per asset."""
    f = Feeds(spark, root)
    return forecasting.forecast_accuracy(f["forecasts"], f["ohlcv_daily"])


def price_forecasts(spark: SparkSession, root: str, as_of=None, store: Store | None = None) -> DataFrame:
    """Each asset's price forecasts for 14 days, stored, with a report on forecasts made on earlier days."""
    bars, store = Feeds(spark, root)["ohlcv_daily"], store or Store(fresh_folder(spark, "price-forecasts"))
    _kept(spark, forecasting.held_out_forecasts(bars, as_of), "price_forecasts_held_out", store, ("days_ahead",))
    return _kept(spark, forecasting.price_forecasts(bars, as_of), "price_forecasts", store, ("token_id", "date"))


GRADE_FEEDS = {"trader_grades": "trader_grade", "ta_grades": "ta_grade", "quant_grades": "quant_grade",
               "investor_grades": "investor_grade", "fundamental_grades": "fundamental_grade",
               "technology_grades": "technology_grade", "valuation_grades": "valuation_grade"}


def grade_predictive_power(spark: SparkSession, root: str) -> DataFrame:
    """How well each grade ranks assets by their returns of the following day, week and month."""
    f = Feeds(spark, root)
    grades = [f[feed].select("token_id", "date", F.lit(grade).alias("grade"), F.col(grade).alias("value"))
              for feed, grade in GRADE_FEEDS.items()]
    return returns.grade_predictive_power(reduce(DataFrame.unionByName, grades), f["ohlcv_daily"])


def category_market_history(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Value, volume, share, median valuation and return of each category of assets by day."""
    f = Feeds(spark, root)
    found = market.category_market_history(f["price_daily"], f["token_categories"], f["categories"])
    return _kept(spark, found, "category_market_history", store, ("category_id", "date"))
