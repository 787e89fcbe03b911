"""Validity periods: runs of an unchanged value over an asset's dates, as a trade log of its signals.

A period is valid from its first date up to, not including, the first date of the next one. The latest period of
an asset is open: its end is NULL until the value changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlake.operators.checks import Check

#: An open period without an entry price has no return when it closes; closed ones can no longer be mended.
TREND_PERIOD_CHECKS = (
    Check("signal_trend_periods", "not_null_in_columns", ("entry_price",), "data_completeness", valid_to="valid_to"),
)


def value_periods(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """``key``, ``value``, ``valid_from`` and ``valid_to`` of each longest run of equal values over a key's dates.

    ``df`` has one row per key and date; dates may be missing within a run.  One window over the key serves both
    the start of runs and, over the few starts, their end.
    """
    order = Window.partitionBy(key).orderBy(date)
    starts = df.withColumn("_before", F.lag(value).over(order)) \
        .where(F.col("_before").isNull() | (F.col("_before") != F.col(value)))
    return starts.select(key, value, F.col(date).alias("valid_from"), F.lead(date).over(order).alias("valid_to"))


def signal_trend_periods(signals_daily: DataFrame, ohlcv_daily: DataFrame) -> DataFrame:
    """Each period of unchanged trend per asset, with entry and exit price and the return between them.

    The trend of a date is the greatest ``last_signal`` of its rows.  An exit price is the next period's entry
    price, so closing prices are joined once.
    """
    trends = signals_daily.where(F.col("last_signal").isNotNull()) \
        .groupBy("token_id", "date").agg(F.max("last_signal").alias("trend"))
    closes = ohlcv_daily.groupBy("token_id", F.col("date").alias("valid_from")).agg(F.max("close").alias("entry_price"))
    periods = value_periods(trends, "token_id", "date", "trend").join(closes, ["token_id", "valid_from"], "left")
    following = F.lead("entry_price").over(Window.partitionBy("token_id").orderBy("valid_from"))
    priced = periods.withColumn("exit_price", following)
    returned = F.when(F.col("entry_price") != 0, F.col("exit_price") / F.col("entry_price") - 1)
    return priced.select("token_id", "trend", "valid_from", "valid_to", "entry_price", "exit_price",
                         returned.alias("price_return"))
