"""Values of the published hubs and histories over a few feed rows. All values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from assetlake.plans import hubs, investor, refresh, trader
from assetlake.sources.feeds import Feeds
from assetlake.sources.schemas import FEED_SCHEMAS

AS_OF = dt.datetime(2025, 6, 30, 23, 30)
TODAY, BEFORE = dt.date(2025, 6, 30), dt.date(2025, 6, 29)


def rows_of(name, number, **given):
    """A feed row whose columns hold ``number`` in their type, but for those given."""
    made = {T.LongType: int(number), T.IntegerType: int(number), T.DoubleType: float(number), T.StringType: f"text{number}", T.BooleanType: False,
            T.DateType: TODAY, T.TimestampNTZType: dt.datetime(2025, 6, 30, 23)}
    return tuple(given.get(f.name, made[type(f.dataType)]) for f in FEED_SCHEMAS[name].fields)


@pytest.fixture(scope="module")
def feeds(spark):
    """Two assets; every dated feed has yesterday's row of asset 1 twice, once restated, and one row of today."""
    frames = {}
    for name, schema in FEED_SCHEMAS.items():
        fields = schema.fieldNames()
        key = "token_id_1" if name == "correlations" else "token_id"
        if "date" in fields:
            rows = [rows_of(name, 10, token_id=1, date=BEFORE), rows_of(name, 11, token_id=1, date=BEFORE), rows_of(name, 20, token_id=1)]
        elif key in fields:
            rows = [rows_of(name, 20, **{key: 1})]
        else:
            continue
        frames[name] = spark.createDataFrame(rows, schema)
    tokens = [rows_of("tokens", i, id=i, status="ACTIVE", symbol=s, github_url=None, cg_telegram_channel="chan", twitter="bird") for i, s in ((1, "aa"), (2, "bb"))]
    frames["tokens"] = spark.createDataFrame(tokens, FEED_SCHEMAS["tokens"])
    frames["app_config"] = spark.createDataFrame([("APP_URL", "x/")], FEED_SCHEMAS["app_config"])
    frames["categories"] = spark.createDataFrame([(20, "cat", "Cat")], FEED_SCHEMAS["categories"])
    # Two snapshots of asset 1 share its newest instant.
    live = [rows_of("live_price", n, token_id=i, market_cap=cap) for n, i, cap in ((5, 1, 50.0), (6, 1, 60.0), (7, 2, 900.0))]
    frames["live_price"] = spark.createDataFrame(live, FEED_SCHEMAS["live_price"])
    return Feeds(spark, "no folder is read", overrides=frames)


def test_trader_hub_values(feeds):
    one, two = hubs.trader_hub_current(feeds, AS_OF).orderBy("token_id").collect()
    assert (one["token_symbol"], one["token_url"], one["date"]) == ("AA", "x/text1", TODAY)
    # The rounded grade is compared with the restated row, the later of yesterday's two.
    assert (one["tm_trader_grade"], one["tm_trader_grade_24h_pct_change"]) == (20.0, 81.82)
    assert [tuple(x) for x in one["exchange_list"]] == [("text20", "text20")]
    assert [tuple(x) for x in one["category_list"]] == [(20, "cat", "Cat")]
    assert (one["tvl"], one["current_resistance_level"], one["risk_reward_ratio"]) == (20.0, 20.0, 20.0)
    assert [(x["date"], x["level"]) for x in one["historical_resistance_support_levels"]] == [(BEFORE, 10.0), (BEFORE, 11.0), (TODAY, 20.0)]
    assert two["tm_trader_grade"] is None and two["token_id"] == 2


def test_investor_hub_values(feeds):
    one, two = hubs.investor_hub_current(feeds, AS_OF).orderBy("token_id").collect()
    assert (one["fundamental_grade"], one["community_score"], one["technology_grade"]) == (20.0, 20.0, 20.0)
    github = one["github_metrics"]
    assert (github["github_url"], github["total_commits"], github["total_commits_15d_change"], github["total_issues"]) == ("https://github.com/text20", 20, 9, 40)
    twitter = one["twitter_metrics"]
    assert (twitter["twitter_url"], twitter["followers_count"], twitter["followers_count_7d_change"]) == ("twitter.com/text20", 20, 9)
    website = one["website_metrics"]
    assert (website["org_traffic_7d_change"], website["org_traffic_7d_pct_change"]) == (9.0, 0.8182)
    # Asset 2 has no statistics, only the links of its profile.
    assert two["twitter_metrics"]["twitter_url"] == "twitter.com/bird" and two["twitter_metrics"]["followers_count"] is None
    assert two["telegram_metrics"]["telegram_channel"] == "https://telegram.me/chan" and two["github_metrics"]["github_url"] is None


def test_scan_is_regrouped(feeds):
    scan = investor.defi_scanner_metrics(feeds["defi_stats"]).first()
    assert scan["liquidity_metrics"]["totalliquidity"] == 20.0 and scan["creator_metrics"]["creator"] == "text20"


def test_scenarios_share_their_context(spark):
    rows = [rows_of("scenario_predictions", 5, token_id=1, scenario=s, predicted_price_moon=s * 10) for s in (2.0, 1.0)] + [rows_of("scenario_predictions", 4, token_id=1, date=BEFORE)]
    document = trader.scenario_prediction(spark.createDataFrame(rows, FEED_SCHEMAS["scenario_predictions"])).first()["scenario_prediction"]
    assert document["current_price"] == 5.0
    assert [(x["scenario"], x["predicted_price_moon"], x["predicted_price_bear"]) for x in document["scenario_prediction"]] == [(1.0, 10.0, 5.0), (2.0, 20.0, 5.0)]


def test_daily_run_keeps_every_asset_day_and_serves_new_sessions(spark, feeds, tmp_path):
    store = refresh.Store(str(tmp_path))
    report = refresh.scheduled_refresh(spark, feeds, store, AS_OF, tags=["data_quality"])
    assert {r["dataset"] for r in report.where("failures > 0").collect()} <= {"chart_daily"} and report.count() == 6
    later = spark.newSession()
    views = refresh.published_views(later, feeds, store, AS_OF)
    assert len(views) == 12
    for name in ("trader_hub_history", "investor_hub_history", "analytics_hub_history"):
        days = [(r["token_id"], r["date"]) for r in later.table(name).collect()]
        assert sorted(days) == [(1, BEFORE), (1, TODAY), (2, TODAY)]
    assert [(r["token_id"], r["market_cap"]) for r in later.table("info_hub_top_10").collect()] == [(2, 900.0), (1, 50.0)]
    assert later.read.parquet(store.table("info_hub_current")).count() == 2
