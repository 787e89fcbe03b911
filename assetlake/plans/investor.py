"""Investor features: investor, fundamental, technology and valuation grades; social, website,
GitHub, fundraising and on-chain scan objects; and link fallbacks for missing social objects.

Audience counts are whole numbers (``decimal(38,0)``, rounded half away
from zero).  The '7d' and '15d' labels of social and GitHub changes are
one row back, while grade '7d' changes are seven rows back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlake.functions.numeric import pct_change, to_whole
from assetlake.functions.text import json_string_array
from assetlake.operators.joins import align, align_grouped, one_per_key
from assetlake.operators.snapshot import Lag, latest_with_lags, table_latest, table_max, with_lags
from assetlake.plans.trader import grade_change, in_history
from assetlake.sources.schemas import DEFI_GROUPS, DEFI_PASS_THROUGH, FUNDAMENTAL_SCORE_FEEDS

# Link prefixes of the social objects.
REDDIT_PREFIX = "http://reddit.com/r/"
TELEGRAM_PREFIX = "https://telegram.me/"
TWITTER_PREFIX = "twitter.com/"
GITHUB_PREFIX = "https://github.com/"

TECHNOLOGY_SCORES = ("defi_scanner_score", "security_score", "activity_score", "repository_score",
                     "collaboration_score")


def _value_order(df: DataFrame, time_col: str = "date") -> list[str]:
    """Time first, then every value column: rows tied on it are identical."""
    return [time_col, *[c for c in df.columns if c not in ("token_id", time_col)]]


def investor_grade_change(investor_grades: DataFrame, as_of=None) -> DataFrame:
    """Investor grade rounded to 2 places with its change against seven rows earlier."""
    return grade_change(investor_grades, "investor_grade", "investor_grade", "investor_grade_7d_pct_change",
                        offset=7, compare_rounded=True, as_of=as_of)


def technology_metrics(technology_grades: DataFrame, as_of=None) -> DataFrame:
    """Technology grade (unrounded) with its 7-row change and five component scores rounded to 2."""
    extra = [F.round(c, 2).alias(c) for c in TECHNOLOGY_SCORES]
    rows = grade_change(technology_grades, "technology_grade", "technology_grade",
                        "technology_grade_7d_pct_change", offset=7, round_grade=False,
                        order=tuple(_value_order(technology_grades)), as_of=as_of, extra=tuple(extra))
    keys = ["token_id"] if as_of is None else ["token_id", "date"]
    return rows.select(*keys, *TECHNOLOGY_SCORES, "technology_grade", "technology_grade_7d_pct_change")


def valuation_metrics(valuation_grades: DataFrame, as_of=None) -> DataFrame:
    """Valuation grade (unrounded) with its 7-row change; the current form adds the valuation figures."""
    extra = () if as_of is not None else (F.struct(
        "fdv", "category_fdv_median", to_whole("project_age").alias("project_age")).alias("valuation_metrics"),)
    return grade_change(valuation_grades, "valuation_grade", "valuation_grade", "valuation_grade_7d_pct_change",
                        offset=7, round_grade=False, order=tuple(_value_order(valuation_grades)),
                        as_of=as_of, extra=extra)


def fundamental_history_parts(fundamental_grades: DataFrame, score_feeds: dict[str, DataFrame], as_of,
                              latest_grade_only: bool = False) -> list[DataFrame]:
    """Past fundamental grades with their 7-row change, and each component score, to be aligned on asset and date.

    ``latest_grade_only`` keeps the grade only on its feed's latest date (its lag still counts every row).
    """
    lag = Lag("fundamental_grade", 7, alias="_previous")
    grade = with_lags(fundamental_grades, ["token_id"], ["date", "fundamental_grade"], [lag]).select(
        "token_id", "date", "fundamental_grade",
        pct_change("fundamental_grade", "_previous").alias("fundamental_grade_7d_pct_change"))
    if latest_grade_only:
        grade = grade.where(F.col("date") == table_max(fundamental_grades, "date"))
    parts = [score_feeds[feed].select("token_id", "date", column) for feed, column in FUNDAMENTAL_SCORE_FEEDS.items()]
    return [part.where(in_history("date", as_of)) for part in (grade, *parts)]


def fundamental_metrics(fundamental_grades: DataFrame, score_feeds: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Fundamental grade with its 7-row change, aligned with the six component scores.

    Current form: each feed is cut to its own latest date and the feeds are
    aligned on the asset.  History form: every combination of the feeds' rows
    of an asset and past date.
    """
    lag = Lag("fundamental_grade", 7, alias="_previous")
    order = ["date", "fundamental_grade"]
    change = pct_change("fundamental_grade", "_previous").alias("fundamental_grade_7d_pct_change")
    scores = list(FUNDAMENTAL_SCORE_FEEDS.values())
    if as_of is None:
        grade = latest_with_lags(fundamental_grades, "date", order, [lag]) \
            .select("token_id", "fundamental_grade", change)
        parts = [table_latest(score_feeds[feed], "date").select("token_id", column)
                 for feed, column in FUNDAMENTAL_SCORE_FEEDS.items()]
        aligned = align([grade, *parts], ["token_id"])
        return aligned.select("token_id", *scores, "fundamental_grade", "fundamental_grade_7d_pct_change")
    aligned = align_grouped(fundamental_history_parts(fundamental_grades, score_feeds, as_of), ["token_id", "date"], every_row=True)
    return aligned.select("token_id", "date", *scores, "fundamental_grade", "fundamental_grade_7d_pct_change")


def _latest_with_previous(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows on the feed's greatest date, each with ``_prev_<c>`` from the row before it."""
    return latest_with_lags(feed, "date", _value_order(feed), [Lag(c, 1, alias=f"_prev_{c}") for c in columns])


def reddit_metrics(reddit_stats: DataFrame) -> DataFrame:
    """Latest subreddit link, subscriber count and change against the previous row."""
    rows = _latest_with_previous(reddit_stats, ["subscribers"])
    count = to_whole("subscribers")
    return rows.select("token_id", F.struct(
        F.concat(F.lit(REDDIT_PREFIX), "subreddit").alias("subreddit"),
        count.alias("subscribers_count"),
        (count - to_whole("_prev_subscribers")).alias("subscribers_count_7d_change")).alias("reddit_metrics"))


def telegram_metrics(telegram_stats: DataFrame) -> DataFrame:
    """Latest Telegram channel link, member count and change against the previous row."""
    rows = _latest_with_previous(telegram_stats, ["member_count"])
    count = to_whole("member_count")
    return rows.select("token_id", F.struct(
        F.concat(F.lit(TELEGRAM_PREFIX), "telegram").alias("telegram_channel"),
        count.alias("members_count"),
        (count - to_whole("_prev_member_count")).alias("members_count_7d_change")).alias("telegram_metrics"))


def twitter_metrics(twitter_stats: DataFrame) -> DataFrame:
    """Latest Twitter audience: link, followers, following, tweets, listings, verification."""
    rows = _latest_with_previous(twitter_stats, ["followers_count", "tweet_count"])
    followers, tweets = to_whole("followers_count"), to_whole("tweet_count")
    return rows.select("token_id", F.struct(
        F.concat(F.lit(TWITTER_PREFIX), "username").alias("twitter_url"),
        followers.alias("followers_count"),
        (followers - to_whole("_prev_followers_count")).alias("followers_count_7d_change"),
        to_whole("following_count").alias("following_count"),
        tweets.alias("tweet_count"),
        (tweets - to_whole("_prev_tweet_count")).alias("tweet_count_7d_change"),
        to_whole("listed_count").alias("listed_count"),
        F.col("verified")).alias("twitter_metrics"))


def website_metrics(website_stats: DataFrame) -> DataFrame:
    """Latest website traffic and keyword figures; the traffic change is a fraction rounded to 4."""
    rows = _latest_with_previous(website_stats, ["org_traffic"])
    return rows.select("token_id", F.struct(
        "website", "domain_rating", "org_traffic",
        (F.col("org_traffic") - F.col("_prev_org_traffic")).alias("org_traffic_7d_change"),
        pct_change("org_traffic", "_prev_org_traffic", scale=1, digits=4).alias("org_traffic_7d_pct_change"),
        "paid_traffic",
        to_whole("org_keywords").alias("org_keywords"),
        to_whole("org_keywords_1_3").alias("org_keywords_1_3"),
        to_whole("paid_keywords").alias("paid_keywords"),
        "ahrefs_rank").alias("website_metrics"))


def github_metrics(github_stats: DataFrame) -> DataFrame:
    """Latest repository activity with one-row changes of commits, contributors, watchers and closed issues."""
    changed = ["total_commits", "contributors", "watchers", "closed_issues"]
    rows = _latest_with_previous(github_stats, changed)

    def change(c):
        return (F.col(c) - F.col(f"_prev_{c}")).alias(f"{c}_15d_change")

    return rows.select("token_id", F.struct(
        F.col("org_name").alias("organization_name"),
        F.concat(F.lit(GITHUB_PREFIX), "org_name").alias("github_url"),
        "total_commits", change("total_commits"), "total_forks", "pull_requests",
        "contributors", change("contributors"), "watchers", change("watchers"), "pulls",
        "closed_issues", change("closed_issues"), "open_issues",
        (F.col("closed_issues") + F.col("open_issues")).alias("total_issues"),
        "stars", "last_commit_date", "languages").alias("github_metrics"))


def fundraising_metrics(fundraising_stats: DataFrame) -> DataFrame:
    """Fundraising summary per row: totals, last round, investor list and round details."""
    return fundraising_stats.select("token_id", F.struct(
        to_whole("total_value_raised").alias("total_value_raised"),
        to_whole("number_of_rounds").alias("number_of_rounds"),
        "last_round_date", "last_round_type",
        json_string_array("unique_investors").alias("unique_investors"),
        "rounds_data").alias("fundraising_metrics"))


def defi_scanner_metrics(defi_stats: DataFrame) -> DataFrame:
    """On-chain scan regrouped from the flat feed into liquidity, creator, holder and scanner objects."""
    groups = [F.struct(*[item.split()[0] for item in spec.split(",")]).alias(name)
              for name, spec in DEFI_GROUPS.items()]
    return defi_stats.select("token_id", *groups, *DEFI_PASS_THROUGH)


# Published order of the social objects and the link each falls back to.
SOCIAL_FALLBACKS = {
    "reddit_metrics": ("subreddit", "subreddit"),
    "twitter_metrics": ("twitter_url", "twitter_url"),
    "telegram_metrics": ("telegram_channel", "telegram_channel"),
    "website_metrics": ("website", "website"),
    "github_metrics": ("github_url", "github_url"),
}


def with_link_fallbacks(df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace a missing social object by one holding only the cleaned profile link.

    The fallback has the full object's fields, all NULL except the link,
    so both branches share one struct type.
    """
    named = links.select("token_id", *[F.col(c).alias(f"_link_{c}") for _, c in SOCIAL_FALLBACKS.values()])
    joined = df.join(one_per_key(named), "token_id", "left")
    replaced = {}
    for name, (field, link) in SOCIAL_FALLBACKS.items():
        struct_type = df.schema[name].dataType
        padded = F.struct(*[(F.col(f"_link_{link}") if f.name == field else F.lit(None).cast(f.dataType)).alias(f.name)
                            for f in struct_type.fields])
        replaced[name] = F.coalesce(F.col(name), padded)
    return joined.withColumns(replaced).drop(*[f"_link_{c}" for _, c in SOCIAL_FALLBACKS.values()])


def social_metrics(identity: DataFrame, links: DataFrame, reddit: DataFrame, twitter: DataFrame,
                   telegram: DataFrame, website: DataFrame, github: DataFrame) -> DataFrame:
    """Per active asset, the five social objects with link fallbacks."""
    spine = identity.select("token_id").distinct()
    joined = reduce(lambda acc, part: acc.join(one_per_key(part), "token_id", "left"),
                    [reddit, twitter, telegram, website, github], spine)
    return with_link_fallbacks(joined, links).select("token_id", *SOCIAL_FALLBACKS)
