"""Market-cap leaderboards of active, non-stablecoin assets.

A leaderboard is a global top-k; Spark plans ``orderBy(...).limit(k)`` as a
per-partition top-k followed by a merge of k rows per partition, so no full
sort happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.plans.market import live_market


def non_stablecoins(df: DataFrame) -> DataFrame:
    """Rows flagged as not a stablecoin; a NULL flag is dropped too."""
    return df.where(F.col("is_stablecoin").cast("int") != 1)


def top_assets_trader_grade(identity: DataFrame, trader_change: DataFrame, live_price: DataFrame,
                            k: int = 10) -> DataFrame:
    """The k largest active non-stablecoin assets by live market cap, with today's trader grade."""
    market = live_market(live_price).select("token_id", "market_cap", "current_price")
    rows = non_stablecoins(identity).join(trader_change, "token_id", "left").join(market, "token_id", "left")
    ranked = rows.orderBy(F.col("market_cap").desc_nulls_last(), F.col("token_id").asc_nulls_last(),
                          F.col("trader_grade").asc_nulls_last()).limit(k)
    return ranked.select("token_id", "token_name", "token_symbol", "cg_id", "token_url", "market_cap",
                         "current_price", "trader_grade", "trader_grade_24h_pct_change")


def top_100_by_market_cap(identity: DataFrame, live_price: DataFrame, k: int = 100) -> DataFrame:
    """The k largest active non-stablecoin assets by live market cap with their cleaned live figures."""
    market = live_market(live_price).select("token_id", "market_cap", "market_cap_rank", "current_price",
                                            "volume_24h", "fully_diluted_valuation", "price_pct_change_24h")
    rows = non_stablecoins(identity).join(market, "token_id", "left")
    ranked = rows.orderBy(F.col("market_cap").desc_nulls_last(), F.col("token_id").asc_nulls_last()).limit(k)
    return ranked.select("token_id", "token_name", "token_symbol", "market_cap", "market_cap_rank",
                         "current_price", "volume_24h", "fully_diluted_valuation", "price_pct_change_24h")
