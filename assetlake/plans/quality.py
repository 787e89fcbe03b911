"""Data-quality reports: the configured checks of the published datasets, the chart checks,
the asset identity checks, and the feed load report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.operators.checks import Check, run_checks
from assetlake.sources.feeds import read_feed
from assetlake.sources.schemas import DAILY_FEEDS, HOURLY_FEEDS, feed_key

COMPLETENESS = "data_completeness"
KEY_QUALITY = "data_quality"

# The eighteen checks configured on the published datasets; all warn.
CONFIGURED_CHECKS = (
    Check("trader_hub_current", "not_null_in_columns", ("timestamp", "token_id"), COMPLETENESS),
    Check("trader_hub_current", "unique", ("token_id",)),
    Check("trader_hub_current", "not_null", ("token_id",)),
    Check("trader_hub_current", "unique", ("cg_id",)),
    Check("trader_hub_current", "not_null", ("cg_id",)),
    Check("investor_hub_current", "not_null_in_columns", ("timestamp", "token_id", "cg_id"), COMPLETENESS),
    Check("investor_hub_current", "unique_combination_of_columns", ("timestamp", "token_id"), KEY_QUALITY),
    Check("analytics_hub_current", "not_null_in_columns", ("timestamp", "token_id", "cg_id"), COMPLETENESS),
    Check("analytics_hub_current", "unique_combination_of_columns", ("timestamp", "token_id"), KEY_QUALITY),
    Check("trader_hub_history", "not_null_in_columns", ("date", "token_id"), COMPLETENESS),
    Check("trader_hub_history", "unique_combination_of_columns", ("date", "token_id"), KEY_QUALITY),
    Check("investor_hub_history", "not_null_in_columns", ("date", "token_id", "cg_id"), COMPLETENESS),
    Check("investor_hub_history", "unique_combination_of_columns", ("date", "token_id"), KEY_QUALITY),
    Check("analytics_hub_history", "not_null_in_columns", ("date", "token_id", "cg_id"), COMPLETENESS),
    Check("analytics_hub_history", "unique_combination_of_columns", ("date", "token_id"), KEY_QUALITY),
    Check("chart_daily", "not_null_in_columns", ("date", "token_id"), COMPLETENESS),
    Check("chart_daily", "unique_combination_of_columns", ("date", "token_id"), KEY_QUALITY),
    Check("chart_hourly", "not_null_in_columns", ("timestamp", "token_id"), COMPLETENESS),
)

CHART_CHECKS = tuple(c for c in CONFIGURED_CHECKS if c.dataset in ("chart_daily", "chart_hourly"))


def quality_report(tables: dict[str, DataFrame], checks=CONFIGURED_CHECKS, tags=None) -> DataFrame:
    """One row per configured check, or per check with one of ``tags``, with its failures and status."""
    return run_checks(checks, tables, tags)


def chart_quality_report(chart_daily: DataFrame, chart_hourly: DataFrame) -> DataFrame:
    """The three checks configured on the daily and hourly chart series."""
    return run_checks(CHART_CHECKS, {"chart_daily": chart_daily, "chart_hourly": chart_hourly})


def token_identity_checks(identity: DataFrame) -> DataFrame:
    """Uniqueness and completeness of the asset key and slug among active assets."""
    checks = [Check("token_identity", check, (column,), tag=column)
              for column in ("token_id", "cg_id") for check in ("unique", "not_null")]
    return run_checks(checks, {"token_identity": identity}).select(F.col("tag").alias("column"), "check", "failures")


LOAD_REPORT_FEEDS = ("tokens", "app_config", "live_price", *DAILY_FEEDS, *HOURLY_FEEDS)


def feed_load_summary(name: str, df: DataFrame) -> DataFrame:
    """Row count, missing keys, repeated keys, identical repeats and time coverage of one feed."""
    keys, time_col = feed_key(name)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    time = F.col(time_col).cast("timestamp_ntz") if time_col else F.lit(None).cast("timestamp_ntz")
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(null_key, 1)).alias("null_key_rows"),
                    F.min(time).alias("first_time"), F.max(time).alias("last_time")) \
        .withColumn("table", F.lit(name))
    repeated = df.where(~null_key).groupBy(*keys).count().where(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("repeated_keys")).withColumn("table", F.lit(name))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("table", F.lit(name))
    joined = totals.join(repeated, "table").join(distinct, "table")
    return joined.select("table", F.col("rows").cast("bigint"), F.col("null_key_rows").cast("bigint"),
                         F.col("repeated_keys").cast("bigint"),
                         (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("identical_repeats"),
                         "first_time", "last_time")


def feed_load_report(spark: SparkSession, root: str, feeds=LOAD_REPORT_FEEDS) -> DataFrame:
    """Load every feed with its declared schema (failing on a missing or mistyped column) and report it."""
    frames = {name: read_feed(spark, root, name) for name in feeds}
    return reduce(DataFrame.unionByName, [feed_load_summary(name, df) for name, df in frames.items()])
