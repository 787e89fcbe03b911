"""Trader features: grades and their changes, signal state, forecasts, scenarios, levels, value locked.

Each function takes feed DataFrames and returns one table keyed by
``token_id`` (plus ``date`` in history form).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.functions.numeric import pct_change, return_since, trend
from assetlake.functions.text import horizon_label
from assetlake.operators.joins import forward_band, priority_union
from assetlake.operators.nest import collect_map, collect_objects
from assetlake.operators.snapshot import (Lag, first_rows_per_key, latest_per_key, latest_with_lags,
                                          table_latest, with_lags)
from assetlake.sources.schemas import QUANT_STATISTICS, SCENARIO_CASES, SCENARIO_MEASURES

# First day kept in the history hubs.
HISTORY_START = dt.date(2021, 1, 1)

# Number of forecast steps published, and how far ahead (in days) history forecasts may lie.
FORECAST_STEPS = 7
FORECAST_BAND_DAYS = (1, 7)

FORECAST_FIELDS = ("forecast", "forecast_upper", "forecast_lower")


def today_of(as_of) -> dt.date:
    """The calendar day of the run clock."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.datetime.fromisoformat(str(as_of)).date()


def in_history(time_col: str, as_of) -> "F.Column":
    """Half-open history range: from the history start up to, not including, today."""
    return (F.col(time_col) >= F.lit(HISTORY_START)) & (F.col(time_col) < F.lit(today_of(as_of)))


# --- grade changes -----------------------------------------------------------------------------

def grade_change(feed: DataFrame, grade: str, out_grade: str, change: str, offset: int = 1,
                 round_grade: bool = True, compare_rounded: bool = False, time_col: str = "date",
                 order: tuple[str, ...] | None = None, as_of=None, extra: tuple = ()) -> DataFrame:
    """A grade and its percentage change against the row ``offset`` places earlier.

    Without ``as_of`` the result holds the rows on the feed's greatest time
    (current form); with it, every row in the history range (history form).
    ``compare_rounded`` measures the rounded grade against the raw earlier
    value, as the trader and investor grades are published.
    """
    order = order or (time_col, grade)
    lag = Lag(grade, offset, alias="_previous")
    if as_of is None:
        rows = latest_with_lags(feed, time_col, order, [lag])
        keys = ["token_id"]
    else:
        rows = with_lags(feed, ["token_id"], order, [lag]).where(in_history(time_col, as_of))
        keys = ["token_id", time_col]
    rounded = F.round(grade, 2)
    current = rounded if compare_rounded else F.col(grade)
    return rows.select(*keys, (rounded if round_grade else F.col(grade)).alias(out_grade),
                       pct_change(current, "_previous").alias(change), *extra)


def trader_grade_change(trader_grades: DataFrame, as_of=None) -> DataFrame:
    """Daily trader grade rounded to 2 places with its change against the previous row."""
    return grade_change(trader_grades, "trader_grade", "trader_grade", "trader_grade_24h_pct_change",
                        compare_rounded=True, as_of=as_of)


def ta_grade_change(ta_grades: DataFrame, as_of=None) -> DataFrame:
    """Technical-analysis grade rounded to 2 places with its raw change against the previous row."""
    return grade_change(ta_grades, "ta_grade", "ta_grade", "ta_grade_24h_pct_change", as_of=as_of)


def quant_metrics(quant_grades: DataFrame, as_of=None) -> DataFrame:
    """Quantitative grade with its change, the all-time return and the risk statistics."""
    extra = (F.col("cumulative_return").alias("all_time_return"), *QUANT_STATISTICS)
    return grade_change(quant_grades, "quant_grade", "quant_grade", "quant_grade_24h_pct_change",
                        as_of=as_of, extra=extra)


def trader_grade_hourly_change(trader_grades_hourly: DataFrame) -> DataFrame:
    """Latest hourly trader grade rounded to 2 places with its one-hour change."""
    return grade_change(trader_grades_hourly, "trader_grade", "trader_grade_hourly",
                        "trader_grade_hourly_1h_pct_change", compare_rounded=True, time_col="timestamp")


# --- signals -----------------------------------------------------------------------------------

def _last_signals(signals: DataFrame, time_col: str) -> DataFrame:
    """Per asset, its rows with a non-zero signal at its greatest such time."""
    return latest_per_key(signals.where(F.col("signal") != 0), ["token_id"], time_col)


def signal_state_daily(signals_daily: DataFrame) -> DataFrame:
    """Current daily signal, trend and rounded returns, plus the last non-zero signal and return since."""
    current = table_latest(signals_daily, "date").select(
        "token_id", F.col("signal").alias("trading_signal"), F.col("last_signal").alias("token_trend"),
        F.round("strategy_cumulative_roi", 4).alias("trading_signals_returns"),
        F.round("holding_cumulative_roi", 4).alias("holding_returns"))
    last = _last_signals(signals_daily, "date").select(
        "token_id", F.col("signal").alias("_value"), F.col("date").cast("timestamp_ntz").alias("_timestamp"),
        F.col("strategy_cumulative_roi").alias("_roi_then"))
    joined = current.join(last, "token_id", "full")
    return joined.select(
        "token_id", "trading_signal", "token_trend",
        F.struct(F.col("_value").alias("value"), F.col("_timestamp").alias("timestamp"),
                 return_since("trading_signals_returns", "_roi_then").alias("returns_since_last_signal"))
        .alias("last_trading_signal"),
        "trading_signals_returns", "holding_returns")


def signal_state_hourly(signals_hourly: DataFrame) -> DataFrame:
    """Current hourly signal, position trend and returns; assets that never signalled are absent."""
    current = table_latest(signals_hourly, "timestamp").select(
        "token_id", F.col("signal").alias("trading_signal_hourly"),
        trend("position").alias("token_trend_hourly"),
        F.round("strategy_cum_roi", 4).alias("trading_signals_returns_hourly"),
        F.round("holding_cum_roi", 4).alias("holding_returns_hourly"))
    last = _last_signals(signals_hourly, "timestamp").select(
        "token_id", F.col("signal").alias("_value"), F.col("timestamp").alias("_timestamp"),
        F.col("strategy_cum_roi").alias("_roi_then"))
    joined = current.join(last, "token_id", "inner")
    return joined.select(
        "token_id", "trading_signal_hourly",
        F.struct(F.col("_value").alias("value"), F.col("_timestamp").alias("timestamp"),
                 return_since("trading_signals_returns_hourly", "_roi_then").alias("returns_since_last_signal"))
        .alias("last_trading_signal_hourly"),
        "token_trend_hourly", "trading_signals_returns_hourly", "holding_returns_hourly")


def signal_history(signals_daily: DataFrame, as_of) -> DataFrame:
    """Daily signal, trend and rounded returns for every past day."""
    return signals_daily.where(in_history("date", as_of)).select(
        "token_id", "date", F.col("signal").alias("trading_signal"), F.col("last_signal").alias("token_trend"),
        F.round("strategy_cumulative_roi", 4).alias("trading_signals_returns"),
        F.round("holding_cumulative_roi", 4).alias("holding_returns"))


# --- forecasts ---------------------------------------------------------------------------------

def _forecast_value():
    return F.struct(*[F.col(c) for c in FORECAST_FIELDS])


def forecast_next_7_days(forecasts: DataFrame, as_of) -> DataFrame:
    """Each asset's next seven forecasts after today, labelled by rank, as a map."""
    future = forecasts.where(F.col("date") > F.lit(today_of(as_of)))
    ranked = first_rows_per_key(future, ["token_id"], ["date", *FORECAST_FIELDS], FORECAST_STEPS)
    return collect_map(ranked, ["token_id"], "forecasts_for_next_7_days",
                       horizon_label("rank"), _forecast_value())


def latest_predicted_returns(forecast_returns: DataFrame) -> DataFrame:
    return table_latest(forecast_returns, "date").select(
        "token_id", F.round("predicted_return", 4).alias("predicted_returns_7d"))


def forecast_current(forecasts: DataFrame, forecast_returns: DataFrame, as_of) -> DataFrame:
    """Next seven forecasts plus the latest predicted seven-day return; both must exist."""
    return forecast_next_7_days(forecasts, as_of).join(latest_predicted_returns(forecast_returns),
                                                        "token_id", "inner")


def forward_forecast_band(forecasts: DataFrame) -> DataFrame:
    """Each forecast row paired with the same asset's forecast rows one to seven days later."""
    anchors = forecasts.select("token_id", "date")
    targets = forecasts.select("token_id", "date", *FORECAST_FIELDS)
    low, high = FORECAST_BAND_DAYS
    pairs = forward_band(anchors, targets, "token_id", "date", low, high)
    return pairs.select("token_id", "anchor_date", "date",
                        F.datediff("date", "anchor_date").alias("days_ahead"),
                        "forecast", "forecast_upper", "forecast_lower")


def forecast_history(forecasts: DataFrame, forecast_returns: DataFrame, as_of) -> DataFrame:
    """Forecast block for every past forecast date, with that date's predicted return.

    Each asset's days are gathered first and then look ahead in the asset's own rows, so that every feed row is
    shuffled once.  A date with n forecast rows counts each forecast ahead of it n times, as each row pairs with each.
    """
    # NULLs come last, also within a struct.
    forecast = F.struct(*[part for c in FORECAST_FIELDS for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    predicted = F.struct(F.round("predicted_return", 4).alias("predicted_returns_7d"))
    rows = forecasts.select("token_id", "date", forecast.alias("_forecast")).unionByName(
        forecast_returns.select("token_id", "date", predicted.alias("_return")), allowMissingColumns=True)
    days = rows.where(F.col("token_id").isNotNull() & F.col("date").isNotNull()).groupBy("token_id", "date").agg(
        F.slice(F.array_sort(F.collect_list("_forecast")), 1, FORECAST_STEPS).alias("_forecasts"),
        F.count("_forecast").cast("int").alias("_count"), F.collect_list("_return").alias("_returns"))
    ahead = Window.partitionBy("token_id").orderBy(F.unix_date("date")).rangeBetween(*FORECAST_BAND_DAYS)
    first = F.slice(F.flatten(F.collect_list("_forecasts").over(ahead)), 1, FORECAST_STEPS)
    steps = F.slice(F.flatten(F.transform("_ahead", lambda x: F.array_repeat(x, F.least("_count", F.lit(FORECAST_STEPS))))),
                    1, FORECAST_STEPS)
    labelled = F.transform(steps, lambda x, i: F.struct(
        horizon_label(i + 1).alias("key"), F.struct(*[x[c].alias(c) for c in FORECAST_FIELDS]).alias("value")))
    return days.withColumn("_ahead", first) \
        .where((F.col("date") <= F.lit(today_of(as_of))) & (F.col("_count") > 0) & (F.size("_ahead") > 0)) \
        .select("token_id", "date", F.map_from_entries(labelled).alias("forecasts_for_next_7_days"), F.inline("_returns"))


# --- scenarios, levels, correlations, value locked ---------------------------------------------

SCENARIO_CONTEXT = ("predicted_date", "category_name", "current_price", "token_mcap", "self_past_performance",
                    "avg_past_performance", "similar_tokens_info", "total_mcap")


def scenario_prediction(scenario_predictions: DataFrame) -> DataFrame:
    """Latest scenario prediction document: context figures plus one item per scenario row."""
    latest = table_latest(scenario_predictions, "date")
    item_fields = ["scenario", "total_mcap_scenario",
                   *[f"predicted_{m}_{c}" for c in SCENARIO_CASES for m in SCENARIO_MEASURES]]
    grouped = latest.groupBy("token_id").agg(
        F.min(F.struct(*SCENARIO_CONTEXT)).alias("_context"),
        F.array_sort(F.collect_list(F.struct(*item_fields))).alias("_items"))
    return grouped.select("token_id", F.struct(
        *[F.col(f"_context.{c}").alias(c) for c in SCENARIO_CONTEXT],
        F.col("_items").alias("scenario_prediction")).alias("scenario_prediction"))


def support_history(resistance_support: DataFrame) -> DataFrame:
    """All resistance and support levels per asset, ordered by date then level, NULLs last."""
    keyed = F.struct(F.col("date").isNull().alias("_no_date"), F.col("date"),
                     F.col("level").isNull().alias("_no_level"), F.col("level"))
    grouped = resistance_support.groupBy("token_id").agg(F.array_sort(F.collect_list(keyed)).alias("_levels"))
    return grouped.select("token_id", F.transform(
        "_levels", lambda e: F.struct(e["date"].alias("date"), e["level"].alias("level")))
        .alias("historical_resistance_support_levels"))


def risk_reward_levels(risk_reward: DataFrame) -> DataFrame:
    """Current resistance and support levels and the risk-reward ratio."""
    return risk_reward.select("token_id", F.col("resistance").alias("current_resistance_level"),
                              F.col("support").alias("current_support_level"), "risk_reward_ratio")


def scenario_analysis_list(scenario_analysis: DataFrame) -> DataFrame:
    """Current dominance and the list of outcomes under market-cap scenarios."""
    return collect_objects(
        scenario_analysis, ["token_id"], "scenario_analysis",
        {"crypto_market_cap_trillion": "total_market_cap", "token_dominance": "dominance",
         "price_prediction": "prediction"},
        extra_aggs=[F.max("current_dominance").alias("current_dominance")]) \
        .select("token_id", "current_dominance", "scenario_analysis")


def top_correlations(correlations: DataFrame) -> DataFrame:
    """Most and least correlated assets per asset, correlation to three decimals."""
    return collect_objects(
        correlations.withColumnRenamed("token_id_1", "token_id"), ["token_id"], "top_correlation",
        {"token": "token_name_2", "correlation": F.col("correlation").try_cast("decimal(8,3)")})


def tvl_current(token_tvl: DataFrame, chain_tvl: DataFrame) -> DataFrame:
    """Latest value locked per asset, chain-level rows winning over token-level ones."""
    columns = ["token_id", "tvl", "tvl_percent_change"]
    chain = table_latest(chain_tvl, "date").select(*columns)
    token = table_latest(token_tvl, "date").select(*columns)
    return priority_union(chain, token, ["token_id"])

