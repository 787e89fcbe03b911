"""Latest-snapshot selection and row-offset lags.

"Latest" means the rows on the greatest time of the whole feed, not of each
asset: an asset missing from the newest period is simply absent.  Changes are
measured against the row n places earlier in the asset's own history, where
n counts rows, not days.

``latest_with_lags`` never sorts a whole history: the rows before the newest
period are cut to the last ``max(n)`` rows per asset with a ranked-row filter,
which Spark evaluates as a partial top-k before the shuffle, so only a few
rows per asset cross the network however long the history is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_max(df: DataFrame, time_col: str) -> Column:
    """The feed-wide greatest value of ``time_col`` as a scalar subquery."""
    return df.select(F.max(time_col)).scalar()


def table_latest(df: DataFrame, time_col: str) -> DataFrame:
    """Rows on the feed-wide greatest time."""
    return df.where(F.col(time_col) == table_max(df, time_col))


@dataclass(frozen=True)
class Lag:
    """``column`` taken ``offset`` rows earlier, ``default`` when there is no such row."""

    column: str
    offset: int = 1
    default: object = None
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or f"{self.column}_lag{self.offset}"


def _ascending(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _descending(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in order]


def with_lags(df: DataFrame, keys: Sequence[str], order: Sequence[str], lags: Sequence[Lag]) -> DataFrame:
    """Add each lag over the asset's rows in ``order`` (ascending, NULLs last)."""
    window = Window.partitionBy(*keys).orderBy(*_ascending(order))
    return df.withColumns({
        lag.name: F.lag(lag.column, lag.offset, lag.default).over(window) for lag in lags})


def last_rows_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows of each key in ``order`` (ascending, NULLs last)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_descending(order)))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def first_rows_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int,
                       rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order`` (ascending, NULLs last), ranked 1..n."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_ascending(order)))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def latest_with_lags(df: DataFrame, time_col: str, order: Sequence[str], lags: Sequence[Lag],
                     keys: Sequence[str] = ("token_id",)) -> DataFrame:
    """Rows on the feed-wide greatest time, each with lags over its key's full history.

    ``order`` must start with ``time_col`` and should list every column a
    lag reads, so that rows tied in ``order`` are interchangeable.  Rows
    before the newest time are reduced to the last ``max(offset)`` rows per
    key; they are the only ones a lag of a newest-time row can reach.
    """
    if not lags:
        return table_latest(df, time_col)
    mark = table_max(df, time_col)
    depth = max(lag.offset for lag in lags)
    newest = df.where(F.col(time_col) == mark)
    earlier = last_rows_per_key(df.where(F.col(time_col) < mark), keys, order, depth)
    lagged = with_lags(newest.withColumn("_newest", F.lit(True))
                       .unionByName(earlier.withColumn("_newest", F.lit(False))), keys, order, lags)
    return lagged.where(F.col("_newest")).drop("_newest")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Each key's rows at its own greatest non-NULL time; ties are all kept.

    The per-key maximum is a partially aggregated group-by, so a key holding
    a large share of the rows adds no skew; the rows are then matched back
    with a semi join.
    """
    marks = df.where(F.col(time_col).isNotNull()).groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return df.join(marks, [*keys, time_col], "left_semi").select(*df.columns)
