"""Price forecasts on made-up price series and on the bars of the test data."""

import datetime as dt
import os

import numpy as np
import pytest

from assetlake import jobs
from assetlake.plans.refresh import Store
from assetlake.sources.tables import read_table

END = dt.date(2025, 3, 1)


def bars(spark, series):
    """Bars that end on END less the given number of days."""
    rows = [(token, END - dt.timedelta(late + len(closes) - 1 - i), float(c)) for token, (late, closes) in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "token_id long, date date, close double")


def test_held_out_forecasts_are_stored_and_good(spark, tmp_path):
    store = Store(str(tmp_path))
    found = jobs.price_forecasts(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", store=store)
    assert found.where("not (0 < forecast_lower and forecast_lower <= forecast and forecast <= forecast_upper)").count() == 0
    assert found.count() == 14 * found.select("token_id").distinct().count() > 0
    report = read_table(spark, store.table("price_forecasts_held_out")).toPandas()
    weight = report["forecasts"] / report["forecasts"].sum()
    assert len(report) == 14 and report["forecasts"].min() > 100
    assert (weight * report["mean_error"]).sum() <= 1.05 * (weight * report["repeated_error"]).sum()
    assert 0.8 <= (weight * report["in_band"]).sum() <= 0.97
