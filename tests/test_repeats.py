"""Repeated feed rows, rejected keys and the run stamp. All values are made up for the tests."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from assetlake.operators import keys
from assetlake.operators.joins import one_per_key
from assetlake.plans import hubs
from assetlake.sources import tables
from assetlake.sources.tables import read_table, recover, replace, upsert


def test_one_row_per_key_is_chosen_by_value(spark):
    rows = spark.createDataFrame([(1, "b", {"k": 2}), (1, "a", {"k": 1}), (1, "a", {"k": 1}), (2, None, None)], "token_id long, x string, m map<string,int>")
    assert sorted(map(tuple, one_per_key(rows).collect())) == [(1, "a", {"k": 1}), (2, None, None)]


def test_parts_that_repeat_an_asset_do_not_multiply_it(spark):
    spine = spark.createDataFrame([(1,), (2,)], "token_id long")
    parts = [spark.createDataFrame([(1, i), (1, i), (1, i + 1)], f"token_id long, c{i} int") for i in range(4)]
    assert sorted(map(tuple, hubs._chain(spine, parts).collect())) == [(1, 0, 1, 2, 3), (2, None, None, None, None)]


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_run_stamp_ignores_the_local_time_zone(spark, new_york):
    row = spark.range(1).select(*hubs.run_stamp(dt.datetime(2025, 6, 30, 23, 30))).select("date", F.col("timestamp").cast("string").alias("at")).first()
    assert (row["date"], row["at"]) == (dt.date(2025, 6, 30), "2025-06-30 23:00:00")


def _bars(spark, *rows):
    return spark.createDataFrame([(k, dt.date(2025, m, 1), v) for k, m, v in rows], "token_id long, date date, x int")


def test_rejection_that_empties_a_month_removes_its_old_row(spark, tmp_path):
    store = lambda rows: upsert(spark, rows, str(tmp_path / "t"), ["token_id", "date"], "date", str(tmp_path / "q"))
    store(_bars(spark, (1, 1, 10), (1, 2, 20)))
    after = store(_bars(spark, (1, 2, 21), (1, 2, 22)))
    assert [r["x"] for r in after.collect()] == [10]
    assert [r["x"] for r in store(_bars(spark, (1, 2, 23))).orderBy("date").collect()] == [10, 23]


def test_first_load_of_rejected_rows_gives_an_empty_table(spark, tmp_path):
    after = upsert(spark, _bars(spark, (1, 1, 1), (1, 1, 2)), str(tmp_path / "t"), ["token_id", "date"], "date", str(tmp_path / "q"))
    assert after.columns == ["token_id", "date", "x"] and after.count() == 0


def test_unreadable_table_is_no_missing_one(spark, tmp_path):
    (tmp_path / "t.parquet").write_text("deliberately no Parquet file")
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path)).count()


def _stops_midway(monkeypatch, folder):
    """Writes from now on stop when the old files are gone and the new ones not yet in place."""
    def stopped(*_):
        shutil.rmtree(folder)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(tables, "_put_in_place", stopped)


def test_stopped_upsert_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    store = lambda rows: upsert(spark, rows, str(tmp_path / "t"), ["token_id", "date"], "date", str(tmp_path / "q"))
    store(_bars(spark, (1, 1, 10), (2, 1, 20), (1, 2, 30)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stops_midway(patch, tmp_path / "t" / "period=202501")
        store(_bars(spark, (2, 1, 21)))
    after = store(_bars(spark, (3, 2, 40)))
    assert sorted((r["token_id"], r["x"]) for r in after.collect()) == [(1, 10), (1, 30), (2, 21), (3, 40)]


def test_stopped_replacement_loses_no_row(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    replace(spark, _bars(spark, (1, 1, 10)), path, ("token_id",))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stops_midway(patch, tmp_path / "t")
        replace(spark, read_table(spark, path).union(_bars(spark, (2, 1, 20))), path, ("token_id",))
    recover(spark, path, ("token_id",))
    assert sorted(r["x"] for r in read_table(spark, path).collect()) == [10, 20]


def test_only_rows_that_share_a_key_are_compared(spark, tmp_path, monkeypatch):
    compared, distinct_rows = [], keys.distinct_rows

    def watched(df):
        compared.append(sorted(r["x"] for r in df.collect()))
        return distinct_rows(df)

    monkeypatch.setattr(keys, "distinct_rows", watched)
    rows = _bars(spark, (1, 1, 10), (2, 1, 20), (2, 1, 20), (3, 1, 30), (3, 1, 31))
    after = upsert(spark, rows, str(tmp_path / "t"), ["token_id", "date"], "date", str(tmp_path / "q"))
    assert compared == [[20, 20, 30, 31]]
    assert sorted(r["x"] for r in after.collect()) == [10, 20]


def test_new_rows_are_put_together_once_for_a_table(spark, tmp_path, monkeypatch):
    store = lambda rows: upsert(spark, rows, str(tmp_path / "t"), ["token_id", "date"], "date", str(tmp_path / "q"))
    store(_bars(spark, (1, 1, 10), (1, 2, 20)))
    plans, put = [], tables.replace

    def watched(spark, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return put(spark, df, *args)

    monkeypatch.setattr(tables, "replace", watched)
    after = store(_bars(spark, (2, 2, 30)))
    assert sorted(r["x"] for r in after.collect()) == [10, 20, 30]
    assert plans[0].count("Anti") == 2  # new rows without the repeated ones, stored rows without the new ones' keys
