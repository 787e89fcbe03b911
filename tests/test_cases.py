"""Hand-worked cases for the column functions, operators, features and stored-table upserts."""

import datetime as dt

import pytest
from helpers import normalize
from pyspark.sql import functions as F

from assetlake.functions import (clean_platforms, first_url, impute_fdv, pct_change, return_since, to_fixed,
                                 to_whole)
from assetlake.operators import (Lag, align, align_grouped, forward_band, joins, latest_with_lags, split_by_key,
                                 with_lags)
from assetlake.operators.checks import Check, run_checks
from assetlake.plans import hubs, identity, trader
from assetlake.sources.tables import read_table, table_mark, upsert

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_pct_change(spark):
    df = spark.createDataFrame([(55.0, 50.0), (1.0, 0.0), (1.0, -2.0), (1.0, None)], "cur double, prev double")
    assert rows(df.select(pct_change("cur", "prev").alias("c")), "c") == [(10.0,), (None,), (None,), (None,)]


def test_fraction_and_percentage_units(spark):
    df = spark.createDataFrame([(400.0, 300.0)], "cur double, prev double")
    out = df.select(pct_change("cur", "prev").alias("pct"), pct_change("cur", "prev", 1, 4).alias("frac"),
                    pct_change("cur", "prev", 1, None).alias("raw")).first()
    assert out["pct"] == 33.33 and out["frac"] == 0.3333 and out["raw"] == pytest.approx(1 / 3)


def test_whole_and_fixed_rounding(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1e20,), (1.234996,)], "x double")
    out = df.select(to_whole("x").alias("w"), to_fixed("x", 2).alias("f")).collect()
    assert [int(r["w"]) for r in out] == [3, -3, 10**20, 1]
    assert float(out[3]["f"]) == 1.24


def test_impute_fdv(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 0.0), (0.0, 10.5, 2.0, 7.0), (None, 10.0, 2.0, 7.0)],
                               "fdv double, supply double, price double, cap double")
    out = df.select(impute_fdv("fdv", "supply", "price", "cap").alias("v"))
    assert rows(out, "v") == [(0.0,), (21.0,), (None,)]


def test_clean_platforms_and_first_url(spark):
    df = spark.createDataFrame([('{ "": "" }',), ('{"":null}',), (None,), ('{"eth":"0x1"}',)], "p string")
    assert rows(df.select(clean_platforms("p").alias("c")), "c") == [("{}",), ("{}",), ("{}",), ('{"eth":"0x1"}',)]
    urls = spark.createDataFrame([("",), ("null",), ("u",), ('["u","v"]',), ("[]",), ("[bad",), (None,)], "g string")
    assert rows(urls.select(first_url("g").alias("u")), "u") == [(None,), (None,), ("u",), ("u",), (None,), (None,),
                                                                 (None,)]


def test_return_since(spark):
    df = spark.createDataFrame([(0.50004, 0.2), (0.50004, -1.0)], "now double, then double")
    out = df.select(return_since(F.round("now", 4), "then").alias("r")).collect()
    assert out[0]["r"] == pytest.approx(0.25) and out[1]["r"] is None


def _tokens(spark, data):
    schema = ("id bigint, symbol string, name string, cg_id string, status string, is_stablecoin boolean, "
              "github_url string, cg_subreddit_url string, cg_telegram_channel string, twitter string, website string")
    return spark.createDataFrame(data, schema)


def test_identity_needs_exact_setting_and_status(spark):
    tokens = _tokens(spark, [(1, "abc", "A", "a", "ACTIVE", False, None, None, None, None, None),
                             (2, "def", "B", "b", "active", False, None, None, None, None, None)])
    none = spark.createDataFrame([("app_url", "x/")], "key string, value string")
    two = spark.createDataFrame([("APP_URL", "x/"), ("APP_URL", "y/")], "key string, value string")
    assert identity.token_identity(tokens, none).count() == 0
    out = sorted(rows(identity.token_identity(tokens, two), "token_id", "token_symbol", "token_url"))
    assert out == [(1, "ABC", "x/a"), (1, "ABC", "y/a")]


def test_website_forum_rule(spark):
    site = "https://reddit.com/r/x"
    tokens = _tokens(spark, [(1, "a", "Foo", "a", "ACTIVE", False, None, None, None, None, site),
                             (2, "b", "Reddit Coin", "b", "ACTIVE", False, None, None, None, None, site),
                             (3, "c", None, "c", "ACTIVE", False, None, None, None, None, site)])
    config = spark.createDataFrame([("APP_URL", "x/")], "key string, value string")
    out = dict(rows(identity.token_links(tokens, config), "token_id", "website"))
    assert out == {1: None, 2: site, 3: site}


def test_rounded_against_raw_lag(spark):
    grades = spark.createDataFrame([(1, D(2025, 1, 1), 1.004), (1, D(2025, 1, 2), 1.004)],
                                   "token_id bigint, date date, trader_grade double")
    trader_out = trader.trader_grade_change(grades).first()
    ta_out = trader.ta_grade_change(grades.withColumnRenamed("trader_grade", "ta_grade")).first()
    assert trader_out["trader_grade_24h_pct_change"] == -0.4
    assert ta_out["ta_grade_24h_pct_change"] == 0.0


def test_seven_row_lag_counts_rows(spark):
    data = [(1, D(2025, 1, 1) + dt.timedelta(days=4 * i), 10.0 + i) for i in range(8)]
    grades = spark.createDataFrame(data, "token_id bigint, date date, investor_grade double")
    from assetlake.plans.investor import investor_grade_change
    assert investor_grade_change(grades.where(F.col("investor_grade") < 17)).first()[
        "investor_grade_7d_pct_change"] is None
    out = investor_grade_change(grades).first()
    assert out["investor_grade_7d_pct_change"] == 70.0


def test_latest_with_lags_matches_full_window(spark):
    data = [(k, D(2025, 1, 1) + dt.timedelta(days=d), float((k * 7 + d * 3) % 11) if d % 5 else None)
            for k in range(1, 6) for d in range(0, 30) if (k + d) % 4] + [(2, D(2025, 1, 30), 4.0)] * 2
    df = spark.createDataFrame(data, "token_id bigint, date date, g double")
    lags = [Lag("g", 1, alias="p1"), Lag("g", 7, 0.0, alias="p7")]
    fast = latest_with_lags(df, "date", ["date", "g"], lags)
    full = with_lags(df, ["token_id"], ["date", "g"], lags).where(F.col("date") == D(2025, 1, 30))
    assert sorted(map(normalize, fast.collect()), key=repr) == sorted(map(normalize, full.collect()), key=repr)


def test_forecast_labels_follow_rank(spark):
    t = D(2025, 6, 30)
    forecasts = spark.createDataFrame(
        [(1, t + dt.timedelta(days=d), float(d), float(d) + 1, float(d) - 1) for d in (0, 1, 3, 9)],
        "token_id bigint, date date, forecast double, forecast_upper double, forecast_lower double")
    returns = spark.createDataFrame([(1, t, 0.123456)], "token_id bigint, date date, predicted_return double")
    as_of = dt.datetime(2025, 6, 30, 23, 30)
    current = trader.forecast_current(forecasts, returns, as_of).first()
    labels = {k: v["forecast"] for k, v in current["forecasts_for_next_7_days"].items()}
    assert labels == {"1-day-forecast": 1.0, "2-day-forecast": 3.0, "3-day-forecast": 9.0}
    assert current["predicted_returns_7d"] == 0.1235
    history = trader.forecast_history(forecasts, returns, as_of).first()
    assert sorted(history["forecasts_for_next_7_days"]) == ["1-day-forecast", "2-day-forecast"]


def test_forward_band_matches_brute_force(spark):
    data = [(k, D(2025, 1, 1) + dt.timedelta(days=d), float(d)) for k in (1, 2) for d in range(0, 20, 3)]
    data += [(1, D(2025, 1, 4), 99.0), (None, D(2025, 1, 5), 1.0), (1, None, 2.0)]
    df = spark.createDataFrame(data, "token_id bigint, date date, v double")
    fast = forward_band(df.select("token_id", "date"), df, "token_id", "date", 1, 7)
    expected = [(a[0], a[1], b[1], b[2]) for a in data for b in data
                if a[0] is not None and a[0] == b[0] and a[1] and b[1] and 1 <= (b[1] - a[1]).days <= 7]
    assert sorted(rows(fast, "token_id", "anchor_date", "date", "v"), key=repr) == sorted(expected, key=repr)


def test_grouped_alignment_matches_full_join_chain(spark):
    a = spark.createDataFrame([(1, D(2025, 1, 1), 1.0), (1, D(2025, 1, 1), 2.0), (None, D(2025, 1, 1), 3.0),
                               (2, D(2025, 1, 2), 4.0)], "token_id bigint, date date, a double")
    b = spark.createDataFrame([(1, D(2025, 1, 1), 5.0), (3, D(2025, 1, 3), 6.0), (3, None, 7.0)],
                              "token_id bigint, date date, b double")
    c = spark.createDataFrame([(2, D(2025, 1, 2), 8.0), (2, D(2025, 1, 2), 9.0)], "token_id bigint, date date, c double")
    keys = ["token_id", "date"]
    plain = align([a, b, c], keys).select("token_id", "date", "a", "b", "c")
    grouped = align_grouped([a, b, c], keys, every_row=True).select("token_id", "date", "a", "b", "c")
    assert sorted(map(normalize, plain.collect()), key=repr) == sorted(map(normalize, grouped.collect()), key=repr)
    once = align_grouped([a, b, c], keys).where("token_id is not null and date is not null")
    assert sorted(rows(once, "token_id", "a", "b", "c")) == [(1, 1.0, 5.0, None), (2, 4.0, None, 8.0), (3, None, 6.0, None)]


def test_split_by_key(spark):
    df = spark.createDataFrame([(1, D(2025, 1, 1), 1.0), (1, D(2025, 1, 1), 1.0), (2, D(2025, 1, 1), 1.0),
                                (2, D(2025, 1, 1), 2.0), (None, D(2025, 1, 1), 1.0)],
                               "token_id bigint, date date, v double")
    accepted, rejected = split_by_key(df, ["token_id", "date"])
    assert rows(accepted, "token_id", "v") == [(1, 1.0)]
    assert sorted(rows(rejected, "token_id", "reason"), key=repr) == sorted(
        [(2, "repeated key"), (2, "repeated key"), (None, "null key")], key=repr)


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(None, None), (1, D(2025, 1, 1)), (1, D(2025, 1, 1)), (1, D(2025, 1, 1))],
                               "token_id bigint, date date")
    checks = [Check("x", "not_null_in_columns", ("date", "token_id")), Check("x", "unique_combination_of_columns", ("date", "token_id")),
              Check("x", "unique", ("token_id",), "key"), Check("x", "not_null", ("token_id",), row_condition="date > '2025-01-01'"),
              Check("x", "not_null", ("token_id",), valid_to="date")]
    assert rows(run_checks(checks, {"x": df}), "failures", "status") == [(1, "warn"), (1, "warn"), (1, "warn"), (0, "pass"), (1, "warn")]
    assert rows(run_checks(checks, {"x": df}, tags=["key"]), "check") == [("unique",)]
    assert rows(run_checks(checks, {"x": df.limit(0)}), "failures") == [(0,)] * 5


def test_upsert_mark_semantics(spark, tmp_path):
    schema = "token_id bigint, date date, v double"
    target, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    first = spark.createDataFrame([(1, D(2025, 1, d), float(d)) for d in range(1, 5)], schema)
    upsert(spark, first, target, ["token_id", "date"], "date", quarantine)
    mark = table_mark(spark, target, "date")
    assert mark == D(2025, 1, 4)
    # Restated rows for days 3, 4 and a new day 5; only those on or after the mark are applied.
    feed = spark.createDataFrame([(1, D(2025, 1, 3), 30.0), (1, D(2025, 1, 4), 40.0), (1, D(2025, 1, 5), 50.0)],
                                 schema)
    new_rows = feed.where(F.col("date") >= F.lit(mark))
    upsert(spark, new_rows, target, ["token_id", "date"], "date", quarantine)
    again = upsert(spark, new_rows, target, ["token_id", "date"], "date", quarantine)
    assert sorted(rows(again, "date", "v")) == [(D(2025, 1, 1), 1.0), (D(2025, 1, 2), 2.0), (D(2025, 1, 3), 3.0),
                                                (D(2025, 1, 4), 40.0), (D(2025, 1, 5), 50.0)]
    assert read_table(spark, quarantine) is None or read_table(spark, quarantine).count() == 0


def test_histories_are_aligned_without_another_shuffle(spark, capsys):
    keys = ["token_id", "date"]
    feeds = [spark.createDataFrame([(1, D(2025, 1, 1), 1.0)], f"token_id bigint, date date, {c} double") for c in "ab"]
    lagged = [with_lags(df, ["token_id"], ["date"], [Lag(c)]) for df, c in zip(feeds, "ab", strict=True)]
    align_grouped(lagged, keys).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_histories_of_many_rows_are_dealt_to_more_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    feeds = {c: spark.createDataFrame([(i, D(2025, 1, 1), 1.0) for i in range(10)], f"token_id bigint, date date, {c} double") for c in "ab"}
    dealt, partitions = hubs._dealt_feeds(feeds, "ab")
    lagged = [with_lags(dealt[c], ["token_id"], ["date"], [Lag(c)]) for c in "ab"]
    joins.align_grouped(lagged, ["token_id", "date"], partitions=partitions).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert partitions == 10 and len(exchanges) == 2 and all(", 10)" in line for line in exchanges)


def test_forecast_history_shuffles_each_forecast_once(spark, capsys):
    day = lambda d, *values: (1, D(2025, 1, d), *values)
    forecasts = spark.createDataFrame([day(1, 1.0, 1.0, 1.0), day(1, 2.0, 2.0, 2.0), day(2, None, 3.0, 3.0), day(2, 4.0, 4.0, 4.0), day(9, 5.0, 5.0, 5.0)],
                                      "token_id bigint, date date, forecast double, forecast_upper double, forecast_lower double")
    returns = spark.createDataFrame([day(1, 0.5), day(2, 0.6)], "token_id bigint, date date, predicted_return double")
    dealt = [joins.dealt_by(df, "token_id") for df in (forecasts, returns)]
    history = trader.forecast_history(*dealt, D(2025, 1, 10))
    first, second = history.orderBy("date").collect()
    # Both rows of the first day pair with both of the next; NULLs come last.
    assert [first["forecasts_for_next_7_days"][f"{i}-day-forecast"]["forecast"] for i in range(1, 5)] == [4.0, 4.0, None, None]
    assert {k: v["forecast"] for k, v in second["forecasts_for_next_7_days"].items()} == {"1-day-forecast": 5.0, "2-day-forecast": 5.0}
    history.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "explode(sequence" not in plan
