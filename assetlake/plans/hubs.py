"""Published hubs: current and historical trader, investor and combined hubs, the live info hub
and its market-cap leaderboards.

Every current-hub feature is one row per asset (or a few, where a feed
repeats a key), so the hubs are left-join chains onto the active-asset
profile: each feature is reduced per asset before it is joined, and
adaptive execution broadcasts the small sides.  Histories align all their
daily features in one grouping by asset and date, with one row for each, and
attach the per-asset identity and lists after that.  Leaderboards rank the
assets first and build documents for the winners alone.

``feeds`` is any mapping from feed name to DataFrame, such as
``assetlake.sources.feeds.Feeds``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.operators.joins import align_grouped, dealt_by, merge_preferring, one_per_key, partitions_for
from assetlake.operators.snapshot import table_max
from assetlake.plans import identity as ident
from assetlake.plans import investor as inv
from assetlake.plans import market as mkt
from assetlake.plans import trader as trd
from assetlake.sources.schemas import FUNDAMENTAL_SCORE_FEEDS, QUANT_STATISTICS

PROFILE_COLUMNS = ("token_id", "token_name", "token_symbol", "cg_id", "token_url", "is_stablecoin", "summary",
                   "images", "platforms", "explorer", "all_time_high", "all_time_low")

TRADER_HUB_COLUMNS = (
    "date", "timestamp", *PROFILE_COLUMNS, "exchange_list", "category_list",
    "tm_trader_grade", "tm_trader_grade_24h_pct_change", "tm_trader_grade_hourly",
    "tm_trader_grade_hourly_1h_pct_change", "ta_grade", "ta_grade_24h_pct_change", "quant_grade",
    "quant_grade_24h_pct_change", "all_time_return", *QUANT_STATISTICS,
    "trading_signal", "token_trend", "last_trading_signal", "trading_signals_returns", "holding_returns",
    "trading_signal_hourly", "last_trading_signal_hourly", "token_trend_hourly",
    "trading_signals_returns_hourly", "holding_returns_hourly", "forecasts_for_next_7_days",
    "predicted_returns_7d", "scenario_prediction", "historical_resistance_support_levels",
    "current_resistance_level", "current_support_level", "risk_reward_ratio", "current_dominance",
    "scenario_analysis", "top_correlation", "tvl", "tvl_percent_change")

INVESTOR_HUB_COLUMNS = (
    "date", "timestamp", *PROFILE_COLUMNS, "category_list", "exchange_list",
    "tm_investor_grade", "tm_investor_grade_7d_pct_change", "community_score", "defi_usage_score",
    "tokenomics_score", "vc_score", "exchange_score", "onchain_score", "fundamental_grade",
    "fundamental_grade_7d_pct_change", "reddit_metrics", "twitter_metrics", "telegram_metrics",
    "website_metrics", "fundraising_metrics", "liquidity_metrics", "liquiditypools", "creator_metrics",
    "holder_metrics", "fundamental_issues", "liquidity_issues", "holder_issues", "defi_scanner_metrics",
    "technology_issues", "defi_scanner_score", "security_score", "activity_score", "repository_score",
    "collaboration_score", "technology_grade", "technology_grade_7d_pct_change", "github_metrics",
    "valuation_grade", "valuation_grade_7d_pct_change", "valuation_metrics")

ANALYTICS_HUB_COLUMNS = (
    "date", "timestamp", *PROFILE_COLUMNS, "launch_date",
    "tm_trader_grade", "tm_trader_grade_24h_pct_change", "tm_trader_grade_hourly",
    "tm_trader_grade_hourly_1h_pct_change", "ta_grade", "ta_grade_24h_pct_change", "quant_grade",
    "quant_grade_24h_pct_change", "tm_investor_grade", "tm_investor_grade_7d_pct_change", "fundamental_grade",
    "fundamental_grade_7d_pct_change", "technology_grade", "technology_grade_7d_pct_change", "valuation_grade",
    "valuation_grade_7d_pct_change", "valuation_metrics", "all_time_return", *QUANT_STATISTICS,
    "tvl", "tvl_percent_change", "trading_signal", "last_trading_signal", "token_trend", "trading_signals_returns",
    "holding_returns", "trading_signal_hourly", "last_trading_signal_hourly", "token_trend_hourly",
    "trading_signals_returns_hourly", "holding_returns_hourly", "forecasts_for_next_7_days",
    "predicted_returns_7d", "scenario_prediction", "liquidity_metrics", "liquiditypools", "creator_metrics",
    "holder_metrics", "defi_scanner_metrics", "historical_resistance_support_levels", "current_resistance_level",
    "current_support_level", "risk_reward_ratio", "current_dominance", "scenario_analysis", "top_correlation",
    "liquidity_issues", "holder_issues", "fundamental_issues", "defi_usage_score", "community_score",
    "exchange_score", "vc_score", "onchain_score", "tokenomics_score", "reddit_metrics", "twitter_metrics",
    "telegram_metrics", "website_metrics", "fundraising_metrics", "defi_scanner_score", "security_score",
    "activity_score", "repository_score", "collaboration_score", "technology_issues", "github_metrics",
    "exchange_list", "category_list", "volume_24h_pct_change", "fdv_24h_pct_change",
    "circulating_supply_24h_pct_change")

LIVE_COLUMNS = ("current_price", "volume_24h", "market_cap", "market_cap_rank", "market_cap_24h_pct_change",
                "circulating_supply", "total_supply", "max_supply", "fully_diluted_valuation", "high_24h", "low_24h")

INFO_HUB_COLUMNS = (*ANALYTICS_HUB_COLUMNS, *LIVE_COLUMNS, "price_change_percentage")

IDENTITY_LIST_COLUMNS = ("token_id", "token_name", "token_symbol", "cg_id", "token_url", "is_stablecoin",
                         "exchange_list", "category_list")

TRADER_HISTORY_COLUMNS = (
    *IDENTITY_LIST_COLUMNS, "date", "tm_trader_grade", "tm_trader_grade_24h_pct_change", "ta_grade",
    "ta_grade_24h_pct_change", "quant_grade", "quant_grade_24h_pct_change", "all_time_return", *QUANT_STATISTICS,
    "trading_signal", "token_trend", "trading_signals_returns", "holding_returns", "forecasts_for_next_7_days",
    "predicted_returns_7d")

INVESTOR_HISTORY_COLUMNS = (
    *IDENTITY_LIST_COLUMNS, "date", "tm_investor_grade", "tm_investor_grade_7d_pct_change", "community_score",
    "defi_usage_score", "tokenomics_score", "vc_score", "exchange_score", "onchain_score", "fundamental_grade",
    "fundamental_grade_7d_pct_change", "defi_scanner_score", "security_score", "activity_score",
    "repository_score", "collaboration_score", "technology_grade", "technology_grade_7d_pct_change",
    "valuation_grade", "valuation_grade_7d_pct_change")

ANALYTICS_HISTORY_COLUMNS = (
    "date", "token_id", "token_name", "token_symbol", "cg_id", "token_url", "is_stablecoin", "tm_trader_grade",
    "tm_trader_grade_24h_pct_change", "ta_grade", "ta_grade_24h_pct_change", "quant_grade",
    "quant_grade_24h_pct_change", "tm_investor_grade", "tm_investor_grade_7d_pct_change", "fundamental_grade",
    "fundamental_grade_7d_pct_change", "technology_grade", "technology_grade_7d_pct_change", "valuation_grade",
    "valuation_grade_7d_pct_change", "all_time_return", *QUANT_STATISTICS, "trading_signal", "token_trend",
    "trading_signals_returns", "holding_returns", "forecasts_for_next_7_days", "predicted_returns_7d",
    "community_score", "exchange_score", "onchain_score", "vc_score", "tokenomics_score", "defi_scanner_score",
    "security_score", "activity_score", "repository_score", "collaboration_score", "exchange_list",
    "category_list")

def run_stamp(as_of) -> tuple:
    """(today's date, the run time cut to the hour) as literal columns."""
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    hour = moment.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    return F.lit(moment.date()).alias("date"), F.lit(hour.isoformat(sep=" ")).cast("timestamp_ntz").alias("timestamp")


def _chain(spine: DataFrame, parts) -> DataFrame:
    """The spine with every part's columns; parts that repeat an asset give it one row."""
    return reduce(lambda acc, part: acc.join(one_per_key(part), "token_id", "left"), parts, spine)


def _lists(feeds) -> list[DataFrame]:
    return [ident.exchange_list(feeds["token_exchanges"]),
            ident.category_list(feeds["token_categories"], feeds["categories"])]


def trader_hub_current(feeds, as_of) -> DataFrame:
    """One document per active asset: profile, lists, grades, signals, forecasts, scenarios, levels, TVL."""
    profile = one_per_key(ident.token_profile(feeds["tokens"], feeds["app_config"]))
    trader_grade = trd.trader_grade_change(feeds["trader_grades"]).select(
        "token_id", F.col("trader_grade").alias("tm_trader_grade"),
        F.col("trader_grade_24h_pct_change").alias("tm_trader_grade_24h_pct_change"))
    hourly = trd.trader_grade_hourly_change(feeds["trader_grades_hourly"]).select(
        "token_id", F.col("trader_grade_hourly").alias("tm_trader_grade_hourly"),
        F.col("trader_grade_hourly_1h_pct_change").alias("tm_trader_grade_hourly_1h_pct_change"))
    parts = [
        *_lists(feeds), trader_grade, hourly,
        trd.ta_grade_change(feeds["ta_grades"]),
        trd.quant_metrics(feeds["quant_grades"]),
        trd.signal_state_daily(feeds["signals_daily"]),
        trd.signal_state_hourly(feeds["signals_hourly"]),
        trd.forecast_current(feeds["forecasts"], feeds["forecast_returns"], as_of),
        trd.scenario_prediction(feeds["scenario_predictions"]),
        trd.support_history(feeds["resistance_support"]),
        trd.risk_reward_levels(feeds["risk_reward"]),
        trd.scenario_analysis_list(feeds["scenario_analysis"]),
        trd.top_correlations(feeds["correlations"]),
        trd.tvl_current(feeds["token_tvl"], feeds["chain_tvl"]),
    ]
    return _chain(profile, parts).select(*run_stamp(as_of), *TRADER_HUB_COLUMNS[2:])


def investor_features(feeds, links: DataFrame, spine: DataFrame) -> DataFrame:
    """Investor grades, fundamentals, social objects with fallbacks, fundraising, scan, technology, valuation."""
    investor_grade = inv.investor_grade_change(feeds["investor_grades"]).select(
        "token_id", F.col("investor_grade").alias("tm_investor_grade"),
        F.col("investor_grade_7d_pct_change").alias("tm_investor_grade_7d_pct_change"))
    fundamentals = inv.fundamental_metrics(feeds["fundamental_grades"],
                                           {name: feeds[name] for name in FUNDAMENTAL_SCORE_FEEDS})
    social = [inv.reddit_metrics(feeds["reddit_stats"]), inv.twitter_metrics(feeds["twitter_stats"]),
              inv.telegram_metrics(feeds["telegram_stats"]), inv.website_metrics(feeds["website_stats"]),
              inv.github_metrics(feeds["github_stats"])]
    parts = [investor_grade, fundamentals, *social, inv.fundraising_metrics(feeds["fundraising_stats"]),
             inv.defi_scanner_metrics(feeds["defi_stats"]), inv.technology_metrics(feeds["technology_grades"]),
             inv.valuation_metrics(feeds["valuation_grades"])]
    return inv.with_link_fallbacks(_chain(spine, parts), links)


def investor_hub_current(feeds, as_of) -> DataFrame:
    """One document per active asset: profile, lists, investor, fundamental, social, scan and valuation data."""
    profile = one_per_key(ident.token_profile(feeds["tokens"], feeds["app_config"]))
    links = ident.token_links(feeds["tokens"], feeds["app_config"])
    with_lists = _chain(profile, _lists(feeds))
    return investor_features(feeds, links, with_lists).select(*run_stamp(as_of), *INVESTOR_HUB_COLUMNS[2:])


def analytics_hub_current(trader_hub: DataFrame, investor_hub: DataFrame, feeds, as_of) -> DataFrame:
    """Trader and investor hubs merged per asset, trader values first, plus market changes and launch date."""
    shared = [c for c in trader_hub.columns if c in investor_hub.columns and c != "token_id"]
    merged = merge_preferring(trader_hub, investor_hub, ["token_id"], shared)
    merged = _chain(merged, [mkt.market_changes(feeds["price_daily"]), mkt.launch_dates(feeds["price_daily"])])
    return merged.drop("date", "timestamp").select(*run_stamp(as_of), *ANALYTICS_HUB_COLUMNS[2:])


def info_hub_current(analytics_hub: DataFrame, live_price: DataFrame) -> DataFrame:
    """The combined hub joined to cleaned live figures and the price change object, one row per asset."""
    front = one_per_key(mkt.live_price_front(live_price))
    live = front.select("token_id", *mkt.live_market_columns(front), *mkt.PRICE_CHANGE_HORIZONS.values())
    joined = analytics_hub.join(live, "token_id", "left")
    return joined.withColumn("price_change_percentage", mkt.price_change_struct("all_time_return")) \
        .select(*INFO_HUB_COLUMNS)


def _by_market_cap():
    return F.col("market_cap").desc_nulls_last(), F.col("token_id").asc_nulls_last()


def largest_assets(assets: DataFrame, live_price: DataFrame, k: int) -> list[int]:
    """Ids of the k largest non-stablecoins of ``assets`` (token_id, is_stablecoin) by live market cap."""
    front = one_per_key(mkt.live_price_front(live_price).select("token_id", "market_cap"))
    caps = front.select("token_id", mkt.zero_to_null("market_cap").alias("market_cap"))
    kept = assets.where(F.col("is_stablecoin").cast("int") != 1).select("token_id").distinct()
    return [row[0] for row in kept.join(caps, "token_id", "left").orderBy(*_by_market_cap()).limit(k).collect()]


def info_hub_top(analytics_hub: DataFrame, live_price: DataFrame, winners: list[int]) -> DataFrame:
    """The info hub's rows of ``winners``, largest market cap first."""
    chosen = lambda df: df.where(F.col("token_id").isin(winners))
    return info_hub_current(chosen(analytics_hub), chosen(live_price)).orderBy(*_by_market_cap())


def build_info_hub_top(feeds, as_of, k: int) -> DataFrame:
    """The k largest non-stablecoins of the info hub, from the feeds.

    Only the winners' documents are built: their ids, k at most, are a filter on both hubs, which Spark moves
    below the features' windows and groupings to the scans.
    """
    identity = ident.token_identity(feeds["tokens"], feeds["app_config"])
    winners = largest_assets(identity, feeds["live_price"], k)
    trader, investor = (hub(feeds, as_of).where(F.col("token_id").isin(winners))
                        for hub in (trader_hub_current, investor_hub_current))
    return info_hub_top(analytics_hub_current(trader, investor, feeds, as_of), feeds["live_price"], winners)


def _identity_with_lists(feeds) -> DataFrame:
    return _chain(one_per_key(ident.token_identity(feeds["tokens"], feeds["app_config"])), _lists(feeds))


def _dealt_feeds(feeds, names) -> tuple[dict[str, DataFrame], int]:
    """The named feeds dealt by asset, and to how many partitions: the more rows, the more, so that tasks stay small."""
    partitions = partitions_for([feeds[name] for name in names])
    return {name: dealt_by(feeds[name], "token_id", partitions=partitions) for name in names}, partitions


def trader_hub_history(feeds, trader_hub: DataFrame, as_of) -> DataFrame:
    """Per active asset and past date: grades, quant metrics, signals and forecasts; plus today's hub rows."""
    dealt, partitions = _dealt_feeds(feeds, ("trader_grades", "ta_grades", "quant_grades", "signals_daily", "forecasts",
                                             "forecast_returns"))
    trader_grade = trd.trader_grade_change(dealt["trader_grades"], as_of=as_of).select(
        "token_id", "date", F.col("trader_grade").alias("tm_trader_grade"),
        F.col("trader_grade_24h_pct_change").alias("tm_trader_grade_24h_pct_change"))
    daily = [trader_grade,
             trd.ta_grade_change(dealt["ta_grades"], as_of=as_of),
             trd.quant_metrics(dealt["quant_grades"], as_of=as_of),
             trd.signal_history(dealt["signals_daily"], as_of),
             trd.forecast_history(dealt["forecasts"], dealt["forecast_returns"], as_of)]
    aligned = align_grouped(daily, ["token_id", "date"], partitions=partitions).where(trd.in_history("date", as_of))
    history = _identity_with_lists(feeds).join(aligned, "token_id", "inner").select(*TRADER_HISTORY_COLUMNS)
    return history.unionByName(trader_hub.select(*TRADER_HISTORY_COLUMNS))


def investor_hub_history(feeds, investor_hub: DataFrame, as_of, full_history: bool = False) -> DataFrame:
    """Per active asset and past date: investor, fundamental, technology and valuation grades; plus today's rows.

    By default the fundamental grade, technology and valuation columns are
    filled only on their feeds' latest date, as published; ``full_history``
    fills them for every date, which a stored history needs so that an
    upsert never blanks earlier days.
    """
    dealt, partitions = _dealt_feeds(feeds, ("investor_grades", "fundamental_grades", *FUNDAMENTAL_SCORE_FEEDS,
                                             "technology_grades", "valuation_grades"))
    investor_grade = inv.investor_grade_change(dealt["investor_grades"], as_of=as_of).select(
        "token_id", "date", F.col("investor_grade").alias("tm_investor_grade"),
        F.col("investor_grade_7d_pct_change").alias("tm_investor_grade_7d_pct_change"))
    scores = {name: dealt[name] for name in FUNDAMENTAL_SCORE_FEEDS}
    technology = inv.technology_metrics(dealt["technology_grades"], as_of=as_of)
    valuation = inv.valuation_metrics(dealt["valuation_grades"], as_of=as_of)
    if not full_history:
        technology = technology.where(F.col("date") == table_max(feeds["technology_grades"], "date"))
        valuation = valuation.where(F.col("date") == table_max(feeds["valuation_grades"], "date"))
    daily = [investor_grade,
             *inv.fundamental_history_parts(dealt["fundamental_grades"], scores, as_of, not full_history),
             technology, valuation]
    aligned = align_grouped(daily, ["token_id", "date"], partitions=partitions).where(trd.in_history("date", as_of))
    history = _identity_with_lists(feeds).join(aligned, "token_id", "inner").select(*INVESTOR_HISTORY_COLUMNS)
    return history.unionByName(investor_hub.select(*INVESTOR_HISTORY_COLUMNS))


def analytics_hub_history(trader_history: DataFrame, investor_history: DataFrame) -> DataFrame:
    """Trader and investor histories merged per asset and date, trader values first."""
    investor = investor_history.drop("defi_usage_score")
    shared = [c for c in trader_history.columns if c in investor.columns and c not in ("token_id", "date")]
    merged = merge_preferring(trader_history, investor, ["token_id", "date"], shared)
    return merged.select(*ANALYTICS_HISTORY_COLUMNS)
