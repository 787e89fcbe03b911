"""Declared schemas of the 43 feeds the warehouse reads.

Feeds carry no schema of their own in the warehouse, so each one is declared
here and checked on load.  Every column is nullable.  Asset ids are
``bigint``; times are ``date`` (daily feeds) or ``timestamp_ntz`` (hourly
feeds and snapshot logs, UTC wall clock).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def _daily(values: str) -> T.StructType:
    return _schema(f"token_id bigint, date date, {values}")


def _hourly(values: str) -> T.StructType:
    return _schema(f"token_id bigint, timestamp timestamp_ntz, {values}")


_LIVE_VALUES = ", ".join(f"{c} double" for c in (
    "current_price", "total_volume", "market_cap", "market_cap_rank",
    "market_cap_change_percentage_24h", "circulating_supply", "total_supply", "max_supply",
    "fully_diluted_valuation", "high_24h", "low_24h",
    "price_change_percentage_1h_in_currency", "price_change_percentage_24h",
    "price_change_percentage_7d_in_currency", "price_change_percentage_30d_in_currency",
    "price_change_percentage_200d_in_currency", "price_change_percentage_1y_in_currency"))

QUANT_STATISTICS = (
    "max_drawdown", "cagr", "sharpe", "sortino", "volatility", "skew", "kurtosis",
    "daily_value_at_risk", "expected_shortfall_cvar", "profit_factor", "tail_ratio",
    "daily_return_avg", "daily_return_std",
)

SCENARIO_CASES = ("moon", "base", "bear")
SCENARIO_MEASURES = ("price", "roi", "mcap", "fdv")

# Grouping of the flat on-chain scan feed into the objects the investor hub publishes.
DEFI_GROUPS = {
    "liquidity_metrics": (
        "totalliquidity double, totallockedpercent double, totalunlockedpercent double, "
        "totalburnedpercent double, burned double, burnedpercentage double, tokentotalsupply double, "
        "isadequateliquiditypresent boolean, isenoughliquiditylocked boolean"),
    "creator_metrics": (
        "creator string, owner string, initialfunder string, creatorbalancepercentage double, "
        "creatorbalance double, ownerbalance double, ownerbalancepercentage double, "
        "initialfunding double, firsttxdate date"),
    "holder_metrics": "topholderstotalpercentage double, topholderstotal double, topholders string",
    "defi_scanner_metrics": (
        "compilerversion string, protocol string, defi_link string, outdatedcompiler boolean, "
        "whitelisted boolean, is_scam boolean"),
}
DEFI_PASS_THROUGH = ("liquiditypools", "fundamental_issues", "liquidity_issues", "holder_issues",
                     "technology_issues")

FUNDAMENTAL_SCORE_FEEDS = {
    "community_scores": "community_score",
    "defi_usage_scores": "defi_usage_score",
    "tokenomics_scores": "tokenomics_score",
    "vc_scores": "vc_score",
    "exchange_scores": "exchange_score",
    "onchain_scores": "onchain_score",
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    # market-data feeds
    "tokens": _schema(
        "id bigint, symbol string, name string, cg_id string, status string, is_stablecoin boolean, "
        "summary string, github_url string, cg_subreddit_url string, cg_telegram_channel string, "
        "twitter string, website string, images string, platforms string, explorer string, "
        "all_time_high double, ath_change_percentage double, all_time_high_date timestamp_ntz, "
        "all_time_low double, atl_change_percentage double, all_time_low_date timestamp_ntz"),
    "token_exchanges": _schema("token_id bigint, exchange string, name string"),
    "token_categories": _schema("token_id bigint, category_id bigint"),
    "categories": _schema("id bigint, category_id string, name string"),
    "ohlcv_daily": _daily("open double, high double, low double, close double, volume double"),
    "ohlcv_hourly": _hourly("open double, high double, low double, close double, volume double"),
    "price_daily": _daily("price double, market_cap double, fully_diluted_valuation double, "
                          "circulating_supply double, volume double"),
    "price_hourly": _hourly("price double, market_cap double, fully_diluted_valuation double, "
                            "circulating_supply double"),
    "live_price": _schema(f"token_id bigint, {_LIVE_VALUES}, last_updated timestamp_ntz"),
    # analytics feeds
    "app_config": _schema("key string, value string"),
    "quant_grades": _daily("quant_grade double, cumulative_return double, "
                           + ", ".join(f"{c} double" for c in QUANT_STATISTICS)),
    "ta_grades": _daily("ta_grade double"),
    "trader_grades": _daily("trader_grade double"),
    "trader_grades_hourly": _hourly("trader_grade double"),
    "chart_grades_hourly": _hourly("trader_grade double"),
    "signals_daily": _daily("signal int, last_signal int, strategy_cumulative_roi double, "
                            "holding_cumulative_roi double"),
    "signals_hourly": _hourly("signal int, position int, strategy_cum_roi double, holding_cum_roi double"),
    "forecasts": _daily("name string, forecast double, forecast_lower double, forecast_upper double"),
    "forecast_returns": _daily("predicted_return double"),
    "scenario_predictions": _daily(
        "predicted_date date, category_name string, similar_tokens_info string, scenario double, "
        "current_price double, token_mcap double, self_past_performance double, "
        "avg_past_performance double, total_mcap double, total_mcap_scenario double, "
        + ", ".join(f"predicted_{m}_{c} double" for c in SCENARIO_CASES for m in SCENARIO_MEASURES)),
    "resistance_support": _daily("level double"),
    "risk_reward": _schema("token_id bigint, resistance double, support double, risk_reward_ratio double"),
    "scenario_analysis": _schema("token_id bigint, current_dominance double, total_market_cap double, "
                                 "dominance double, prediction double"),
    "correlations": _schema("token_id_1 bigint, token_name_2 string, correlation double"),
    "investor_grades": _daily("investor_grade double"),
    "technology_grades": _daily("technology_grade double, defi_scanner_score double, security_score double, "
                                "activity_score double, repository_score double, collaboration_score double"),
    "valuation_grades": _daily("valuation_grade double, fdv double, category_fdv_median double, "
                               "project_age double"),
    "fundamental_grades": _daily("fundamental_grade double"),
    **{feed: _daily(f"{column} double") for feed, column in FUNDAMENTAL_SCORE_FEEDS.items()},
    # value-locked, community, fundraising and on-chain statistics feeds
    "token_tvl": _daily("tvl double, tvl_percent_change double"),
    "chain_tvl": _daily("tvl double, tvl_percent_change double"),
    "github_stats": _daily(
        "org_name string, total_commits bigint, total_forks bigint, pull_requests bigint, "
        "contributors bigint, watchers bigint, pulls bigint, closed_issues bigint, open_issues bigint, "
        "stars bigint, last_commit_date date, languages string"),
    "reddit_stats": _daily("subreddit string, subscribers double"),
    "telegram_stats": _daily("telegram string, member_count double"),
    "twitter_stats": _daily("username string, followers_count double, following_count double, "
                            "tweet_count double, listed_count double, verified boolean"),
    "website_stats": _daily("website string, domain_rating double, org_traffic double, paid_traffic double, "
                            "org_keywords double, org_keywords_1_3 double, paid_keywords double, "
                            "ahrefs_rank bigint"),
    "fundraising_stats": _schema(
        "token_id bigint, total_value_raised double, number_of_rounds double, last_round_date date, "
        "last_round_type string, unique_investors string, rounds_data string"),
    "defi_stats": _schema(
        "token_id bigint, " + ", ".join(DEFI_GROUPS.values()) + ", "
        + ", ".join(f"{c} string" for c in DEFI_PASS_THROUGH)),
}

# Feeds made by the analytics department, which may lie in a folder of their own.
ANALYTICS_FEEDS = (
    "trader_grades", "trader_grades_hourly", "chart_grades_hourly", "signals_daily", "signals_hourly", "ta_grades",
    "quant_grades", "investor_grades", "technology_grades", "fundamental_grades", *FUNDAMENTAL_SCORE_FEEDS,
    "valuation_grades", "forecasts", "forecast_returns", "scenario_predictions", "resistance_support", "risk_reward",
    "scenario_analysis", "correlations", "app_config")

# Feeds that may come packed: one table with a struct column per feed, of which each row fills one.
PACKED_FEEDS = {
    "daily_feeds": (
        "quant_grades", "ta_grades", "investor_grades", "fundamental_grades", "technology_grades", "valuation_grades",
        *FUNDAMENTAL_SCORE_FEEDS, "forecast_returns", "token_tvl", "chain_tvl", "resistance_support",
        "scenario_predictions", "github_stats", "reddit_stats", "telegram_stats", "twitter_stats", "website_stats"),
    "latest_feeds": ("risk_reward", "fundraising_stats", "defi_stats", "scenario_analysis", "correlations",
                     "token_exchanges", "token_categories"),
}

# Key and time columns of each feed, used by load reports and upserts.
DAILY_FEEDS = ("ohlcv_daily", "price_daily", "trader_grades", "signals_daily", "forecasts")
HOURLY_FEEDS = ("ohlcv_hourly", "price_hourly", "chart_grades_hourly", "signals_hourly")


def feed_key(name: str) -> tuple[tuple[str, ...], str | None]:
    """(key columns, time column) of a feed."""
    if name == "tokens":
        return ("id",), None
    if name == "app_config":
        return ("key",), None
    if name == "live_price":
        return ("token_id", "last_updated"), "last_updated"
    fields = FEED_SCHEMAS[name].fieldNames()
    if "date" in fields:
        return ("token_id", "date"), "date"
    if "timestamp" in fields:
        return ("token_id", "timestamp"), "timestamp"
    return (fields[0],), None
