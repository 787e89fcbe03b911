"""Market features: the live front, cleaned live figures, daily changes and launch dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.functions.numeric import (impute_fdv, pct_change, to_fixed, to_whole, zero_to_null)
from assetlake.operators.snapshot import Lag, latest_per_key, latest_with_lags, table_latest

# Published names of the live price-change horizons and the feed column behind each.
PRICE_CHANGE_HORIZONS = {
    "1h": "price_change_percentage_1h_in_currency",
    "24h": "price_change_percentage_24h",
    "7d": "price_change_percentage_7d_in_currency",
    "30d": "price_change_percentage_30d_in_currency",
    "200d": "price_change_percentage_200d_in_currency",
    "1y": "price_change_percentage_1y_in_currency",
}


def _horizon_digits(horizon: str) -> int:
    return 3 if horizon == "24h" else 2


def live_price_front(live_price: DataFrame) -> DataFrame:
    """Each asset's newest snapshot in the live price log.

    Rows at an asset's greatest non-NULL ``last_updated`` qualify; identical
    rows count once and distinct rows tied on that instant are all kept.
    Arrival order plays no part, so a late older snapshot never wins.
    """
    return latest_per_key(live_price, ["token_id"], "last_updated").dropDuplicates()


def live_market_columns(front: DataFrame) -> list:
    """Cleaned live figures, computed in one projection over raw front columns."""
    return [
        F.col("current_price"),
        F.col("total_volume").alias("volume_24h"),
        zero_to_null("market_cap").alias("market_cap"),
        to_whole(zero_to_null("market_cap_rank")).alias("market_cap_rank"),
        F.col("market_cap_change_percentage_24h").alias("market_cap_24h_pct_change"),
        to_whole("circulating_supply").alias("circulating_supply"),
        to_whole("total_supply").alias("total_supply"),
        to_whole("max_supply").alias("max_supply"),
        impute_fdv("fully_diluted_valuation", "total_supply", "current_price", "market_cap")
        .alias("fully_diluted_valuation"),
        F.col("high_24h"),
        F.col("low_24h"),
        *[to_fixed(source, _horizon_digits(h)).alias(f"price_pct_change_{h}")
          for h, source in PRICE_CHANGE_HORIZONS.items()],
    ]


def live_market(live_price: DataFrame) -> DataFrame:
    """Cleaned live market figures per asset from its newest snapshot."""
    front = live_price_front(live_price)
    return front.select("token_id", *live_market_columns(front))


def market_changes(price_daily: DataFrame) -> DataFrame:
    """Latest one-day changes of volume, valuation and supply, as unrounded fractions."""
    measures = ["volume", "fully_diluted_valuation", "circulating_supply"]
    latest = latest_with_lags(price_daily, "date", ["date", *measures],
                              [Lag(m, 1, alias=f"_prev_{m}") for m in measures])
    return latest.select(
        "token_id",
        pct_change("volume", "_prev_volume", scale=1, digits=None).alias("volume_24h_pct_change"),
        pct_change("fully_diluted_valuation", "_prev_fully_diluted_valuation", scale=1, digits=None)
        .alias("fdv_24h_pct_change"),
        pct_change("circulating_supply", "_prev_circulating_supply", scale=1, digits=None)
        .alias("circulating_supply_24h_pct_change"))


def launch_dates(price_daily: DataFrame) -> DataFrame:
    """First priced date of every asset in the daily market data."""
    return price_daily.groupBy("token_id").agg(F.min("date").alias("launch_date"))


def price_change_struct(cumulative_return="cumulative_return"):
    """The price-change object over live front columns and the all-time return."""
    fields = [to_fixed(source, _horizon_digits(h)).alias(h) for h, source in PRICE_CHANGE_HORIZONS.items()]
    fields.append(F.round(F.col(cumulative_return) * F.lit(100.0), 2).alias("all_time"))
    return F.struct(*fields)


def price_change_percentage(identity: DataFrame, quant_grades: DataFrame, live_price: DataFrame) -> DataFrame:
    """Price change object per active asset: live 1h..1y changes plus the all-time return in percent."""
    quant = table_latest(quant_grades, "date").select("token_id", "cumulative_return")
    front = live_price_front(live_price).select("token_id", *PRICE_CHANGE_HORIZONS.values())
    rows = identity.select("token_id").join(quant, "token_id", "left").join(front, "token_id", "left")
    return rows.select("token_id", price_change_struct().alias("price_change_percentage"))


def category_market_history(price_daily: DataFrame, token_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Market by category and day: assets, value, share of the whole market, volume, median valuation and return.

    An asset counts fully in each of its categories.  Its figures on a date are the greatest of its rows that day;
    those not above 0 are missing.  The return weighs its members by their market cap the day before.
    """
    members = token_categories.select("token_id", "category_id") \
        .join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi").distinct()
    figure = lambda c: F.max(F.when(F.col(c) > 0, F.col(c)))
    days = price_daily.groupBy("token_id", "date").agg(
        figure("price").alias("price"), figure("market_cap").alias("market_cap"), figure("volume").alias("volume"),
        figure("fully_diluted_valuation").alias("fdv"))
    order = Window.partitionBy("token_id").orderBy("date")
    before = F.lag(F.struct("date", "price", "market_cap")).over(order)
    moved = days.withColumn("_before", F.when(before["date"] == F.date_sub("date", 1), before))
    moved = moved.withColumn("_return", F.col("price") / F.col("_before.price") - 1)
    weight = F.when(F.col("_return").isNotNull(), F.col("_before.market_cap"))
    whole = days.groupBy("date").agg(F.sum("market_cap").alias("_whole"))
    grouped = moved.withColumn("_weight", weight).join(members, "token_id").groupBy("category_id", "date").agg(
        F.count("market_cap").alias("assets"), F.sum("market_cap").alias("market_cap"), F.sum("volume").alias("volume"),
        F.median("fdv").alias("fdv_median"),
        (F.sum(F.col("_return") * F.col("_weight")) / F.sum("_weight")).alias("return_24h"))
    return grouped.where(F.col("assets") > 0).join(whole, "date").select(
        "category_id", "date", "assets", "market_cap", (F.col("market_cap") / F.col("_whole")).alias("market_share"),
        "volume", "fdv_median", "return_24h")
