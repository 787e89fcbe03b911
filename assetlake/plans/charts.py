"""Daily and hourly chart series, and the published daily chart with today's live prices.

The daily chart is spined on the daily bars: every feed is left-joined on
(token_id, date), so the feeds are each shuffled once on the same key and
the joins reuse that partitioning.  The hourly chart full-joins bars and
market data, since either may lack an hour.  Asset names come from the asset
dimension, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.numeric import impute_fdv, zero_to_null
from assetlake.operators.joins import enrich
from assetlake.plans.market import live_price_front
from assetlake.plans.trader import today_of

BAR_COLUMNS = ("open", "high", "low", "close", "volume")
MARKET_COLUMNS = ("price", "market_cap", "fully_diluted_valuation", "circulating_supply")

CHART_DAILY_COLUMNS = (
    "date", "token_id", "name", "token_symbol", "cg_id", *BAR_COLUMNS, *MARKET_COLUMNS,
    "trader_grade", "investor_grade", "signal", "last_signal", "holding_cumulative_roi",
    "strategy_cumulative_roi", "forecast", "forecast_upper", "forecast_lower", "resistance_support_level")

CHART_HOURLY_COLUMNS = (
    "timestamp", "token_id", "name", "token_symbol", "cg_id", *BAR_COLUMNS, *MARKET_COLUMNS,
    "trader_grade", "signal", "position", "holding_cum_roi", "strategy_cum_roi")


def asset_names(tokens: DataFrame) -> DataFrame:
    """Name, upper-case ticker and slug per asset id, broadcast when small enough."""
    names = tokens.select(F.col("id").alias("token_id"), "name", F.upper("symbol").alias("token_symbol"), "cg_id")
    return names


def _since(df: DataFrame, time_col: str, mark) -> DataFrame:
    if mark is None:
        return df
    return df.where(F.col(time_col) >= F.lit(str(mark)).cast(df.schema[time_col].dataType))


def chart_daily(ohlcv_daily: DataFrame, price_daily: DataFrame, trader_grades: DataFrame,
                signals_daily: DataFrame, investor_grades: DataFrame, forecasts: DataFrame,
                resistance_support: DataFrame, tokens: DataFrame, since=None) -> DataFrame:
    """Daily chart series: bars left-joined with market data, grades, signals, forecasts and levels.

    ``since`` cuts every dated feed (and the result) to dates on or after
    it, for incremental refreshes; the asset dimension is never cut.
    """
    key = ["token_id", "date"]

    def cut(df, *columns):
        return _since(df.select(*key, *columns), "date", since)

    spine = cut(ohlcv_daily, *BAR_COLUMNS)
    feeds = [
        cut(price_daily, *MARKET_COLUMNS),
        cut(trader_grades, "trader_grade"),
        cut(investor_grades, "investor_grade"),
        cut(signals_daily, "signal", "last_signal", "holding_cumulative_roi", "strategy_cumulative_roi"),
        cut(forecasts, "forecast", "forecast_upper", "forecast_lower"),
        cut(resistance_support, F.col("level").alias("resistance_support_level")),
    ]
    joined = enrich(spine, feeds, key).join(asset_names(tokens), "token_id", "left")
    return _since(joined.select(*CHART_DAILY_COLUMNS), "date", since)


def chart_hourly(ohlcv_hourly: DataFrame, price_hourly: DataFrame, chart_grades_hourly: DataFrame,
                 signals_hourly: DataFrame, tokens: DataFrame, since=None) -> DataFrame:
    """Hourly chart series: bars full-joined with market data, plus grade, signal and names."""
    key = ["token_id", "timestamp"]

    def cut(df, *columns):
        return _since(df.select(*key, *columns), "timestamp", since)

    bars_and_market = cut(ohlcv_hourly, *BAR_COLUMNS).join(cut(price_hourly, *MARKET_COLUMNS), key, "full")
    feeds = [cut(chart_grades_hourly, "trader_grade"),
             cut(signals_hourly, "signal", "position", "holding_cum_roi", "strategy_cum_roi")]
    joined = enrich(bars_and_market, feeds, key).join(asset_names(tokens), "token_id", "left")
    return joined.select(*CHART_HOURLY_COLUMNS)


def chart_live(chart: DataFrame, ohlcv_daily: DataFrame, live_price: DataFrame, as_of) -> DataFrame:
    """The daily chart as published: past rows unchanged, today's rows with live prices.

    Today's rows take their bars from today's daily bars and their price,
    market cap, valuation and supply from the live front.  With no live row
    the prices are NULL; rows after today are dropped.
    """
    today = F.lit(today_of(as_of))
    past = chart.where(F.col("date") < today)
    front = live_price_front(live_price).select(
        "token_id",
        F.col("current_price").alias("price"),
        zero_to_null("market_cap").alias("market_cap"),
        impute_fdv("fully_diluted_valuation", "total_supply", "current_price", "market_cap")
        .alias("fully_diluted_valuation"),
        F.round("circulating_supply", 0).alias("circulating_supply"))
    bars = ohlcv_daily.where(F.col("date") == today).select("token_id", *BAR_COLUMNS)
    stored_today = chart.where(F.col("date") == today).drop(*BAR_COLUMNS, *MARKET_COLUMNS)
    current = stored_today.join(front, "token_id", "left").join(bars, "token_id", "left")
    return past.unionByName(current.select(*CHART_DAILY_COLUMNS))
