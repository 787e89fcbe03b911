"""Asset identity, profile, links and the per-asset exchange and category lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.text import clean_platforms, first_url, prefixed, sentinel_to_null
from assetlake.operators.nest import collect_objects

# Status of assets that are published, and the settings key of the asset page prefix.
ACTIVE_STATUS = "ACTIVE"
PAGE_PREFIX_KEY = "APP_URL"

# Link prefixes for community handles, and the forum root that means "no subreddit".
TELEGRAM_PREFIX = "https://telegram.me/"
TWITTER_PREFIX = "twitter.com/"
FORUM_ROOT_URL = "https://www.reddit.com"
FORUM_WORD = "reddit"

IDENTITY_COLUMNS = ("token_id", "token_name", "token_symbol", "cg_id", "token_url", "is_stablecoin")


def active_assets(tokens: DataFrame, app_config: DataFrame) -> DataFrame:
    """Active tokens, each paired with every page-prefix setting, as ``_page_prefix``.

    No setting yields no rows and two settings yield each asset twice.  The
    settings side is a handful of rows; it is broadcast after a size check
    and joined on a constant key, so the asset side is never shuffled.
    """
    settings = app_config.where(F.col("key") == PAGE_PREFIX_KEY) \
        .select(F.col("key").alias("_setting"), F.col("value").alias("_page_prefix"))
    active = tokens.where(F.col("status") == ACTIVE_STATUS) \
        .withColumn("_setting", F.lit(PAGE_PREFIX_KEY))
    return active.join(settings, "_setting", "inner").drop("_setting")


def _identity_columns():
    return [F.col("id").alias("token_id"), F.col("name").alias("token_name"),
            F.upper("symbol").alias("token_symbol"), F.col("cg_id"),
            F.concat(F.col("_page_prefix"), F.col("cg_id")).alias("token_url"), F.col("is_stablecoin")]


def token_identity(tokens: DataFrame, app_config: DataFrame) -> DataFrame:
    """Active assets with display name, upper-case ticker, slug and asset page link."""
    return active_assets(tokens, app_config).select(*_identity_columns())


def token_profile(tokens: DataFrame, app_config: DataFrame) -> DataFrame:
    """Identity plus description, images, cleaned platforms, explorers and all-time extremes."""
    return active_assets(tokens, app_config).select(
        *_identity_columns(), "summary", "images",
        clean_platforms("platforms").alias("platforms"), "explorer",
        F.struct(F.col("all_time_high").alias("ath"), F.to_date("all_time_high_date").alias("ath_date"),
                 F.col("ath_change_percentage")).alias("all_time_high"),
        F.struct(F.col("all_time_low").alias("atl"), F.to_date("all_time_low_date").alias("atl_date"),
                 F.col("atl_change_percentage")).alias("all_time_low"))


def link_columns() -> list:
    """Cleaned community links, as columns over a tokens row."""
    subreddit = sentinel_to_null("cg_subreddit_url")
    website = sentinel_to_null("website")
    stray_forum_link = website.contains(FORUM_WORD) & ~F.coalesce(
        F.lower("name").contains(FORUM_WORD), F.lit(True))
    return [
        first_url("github_url").alias("github_url"),
        F.when(subreddit != FORUM_ROOT_URL, subreddit).alias("subreddit"),
        prefixed(TELEGRAM_PREFIX, "cg_telegram_channel").alias("telegram_channel"),
        prefixed(TWITTER_PREFIX, "twitter").alias("twitter_url"),
        F.when(~stray_forum_link, website).alias("website"),
    ]


def token_links(tokens: DataFrame, app_config: DataFrame) -> DataFrame:
    """First GitHub URL, subreddit, Telegram and Twitter links and a website that is not a stray forum link."""
    return active_assets(tokens, app_config).select(F.col("id").alias("token_id"), *link_columns())


def exchange_list(token_exchanges: DataFrame) -> DataFrame:
    """Per asset, the exchanges that list it."""
    return collect_objects(token_exchanges, ["token_id"], "exchange_list",
                           {"exchange_id": "exchange", "exchange_name": "name"})


def category_list(token_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Per asset, its categories with id, slug and name.

    Both inputs carry a ``category_id`` with different meanings: the bridge's
    is the numeric id, the dimension's is the slug.
    """
    dimension = categories.select(F.col("id").alias("_category"), F.col("category_id").alias("category_slug"),
                                  F.col("name").alias("category_name"))
    bridge = token_categories.select("token_id", F.col("category_id").alias("_category"))
    pairs = bridge.join(dimension, "_category", "inner")
    return collect_objects(pairs, ["token_id"], "category_list",
                           {"category_id": "_category", "category_slug": "category_slug",
                            "category_name": "category_name"})
