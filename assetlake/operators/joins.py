"""Join building blocks.

Joins are declared logically; Spark's adaptive execution picks broadcast or
sort-merge from measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of all feeds together that one task sorts and aligns.
ROWS_PER_TASK = 250_000


def partitions_for(feeds: Sequence[DataFrame]) -> int:
    """How many partitions the feeds' rows are dealt to: as the session's shuffles have, or more for many rows."""
    rows = reduce(DataFrame.union, [df.select(F.lit(1)) for df in feeds]).count()
    return max(_session_partitions(feeds[0]), -(-rows // ROWS_PER_TASK))


def _session_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """The rows dealt by ``keys`` to ``partitions``, by default as many as the session's shuffles have.

    Naming their number keeps Spark from merging partitions whose rows are small only while they are compressed.
    """
    return df.repartition(partitions or _session_partitions(df), *keys)


def one_per_key(df: DataFrame, key: str = "token_id") -> DataFrame:
    """One row for each ``key``; of several, the one whose values come first as JSON text."""
    rest = F.struct(*[c for c in df.columns if c != key])
    return df.groupBy(key).agg(F.min_by(rest, F.to_json(rest)).alias("_row")).select(key, "_row.*")


def enrich(spine: DataFrame, feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each feed to the spine on ``keys``; spine rows are never lost."""
    return reduce(lambda acc, feed: acc.join(feed, list(keys), "left"), feeds, spine)


def align(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of all frames on ``keys``; key columns come from whichever side has them."""
    return reduce(lambda acc, frame: acc.join(frame, list(keys), "full"), frames[1:], frames[0])


def merge_preferring(preferred: DataFrame, other: DataFrame, keys: Sequence[str],
                     shared: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``; each shared column takes the preferred side's value when not NULL."""
    left = preferred.select(*keys, *[F.col(c).alias(f"_p_{c}") if c in shared else F.col(c)
                                     for c in preferred.columns if c not in keys])
    right = other.select(*keys, *[F.col(c).alias(f"_o_{c}") if c in shared else F.col(c)
                                  for c in other.columns if c not in keys])
    joined = left.join(right, list(keys), "full")
    return joined.withColumns({c: F.coalesce(F.col(f"_p_{c}"), F.col(f"_o_{c}")) for c in shared}) \
        .drop(*[f"_p_{c}" for c in shared], *[f"_o_{c}" for c in shared])


def priority_union(preferred: DataFrame, fallback: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All preferred rows, plus fallback rows whose key the preferred side lacks."""
    missing = fallback.join(preferred.select(*keys), list(keys), "left_anti")
    return preferred.unionByName(missing)


def forward_band(anchors: DataFrame, targets: DataFrame, key: str, time_col: str,
                 low: int, high: int, anchor_col: str = "anchor_date") -> DataFrame:
    """Pair each anchor row with the same key's target rows ``low``..``high`` days later.

    Written as an equi-join: each target row is expanded to the
    ``high - low + 1`` anchor dates it can belong to, so the join key is
    (key, date) and work stays linear in the rows, never quadratic in a
    key's history.  The anchor frame keeps its columns, with its time column
    renamed to ``anchor_col``.
    """
    expanded = targets.withColumn(
        anchor_col,
        F.explode(F.sequence(F.date_sub(F.col(time_col), high), F.date_sub(F.col(time_col), low))))
    left = anchors.withColumnRenamed(time_col, anchor_col)
    left, expanded = (dealt_by(df, key, anchor_col) for df in (left, expanded))
    return left.join(expanded, [key, anchor_col], "inner")


def align_grouped(frames: Sequence[DataFrame], keys: Sequence[str], every_row: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """The frames side by side on ``keys``; each frame is read and shuffled once.

    The rows of all frames, each as one struct column, are grouped by key.  By default a key has one row: of
    several rows of a frame it takes the one whose values come first as JSON text, and so repeated and restated
    rows don't multiply.  With ``every_row`` a key has every combination of the frames' rows, as in ``align``, and
    rows with a NULL key part, which match nothing, stand alone.  Frames of feeds that were ``dealt_by`` the first key
    to ``partitions`` are aligned where they are.
    """
    keys = list(keys)
    if not every_row:  # grouping by key and date needs no shuffle beyond the one that the frames' own steps need
        frames = [dealt_by(frame, keys[0], partitions=partitions) for frame in frames]
    rest = [F.struct(*[c for c in frame.columns if c not in keys]) for frame in frames]
    types = [frame.select(row.alias("row")).schema["row"].dataType for frame, row in zip(frames, rest)]
    lone = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), F.monotonically_increasing_id())
    tagged = []
    for i, frame in enumerate(frames):
        columns = [(rest[i] if i == j else F.lit(None).cast(kind)).alias(f"_{j}") for j, kind in enumerate(types)]
        own = [lone.alias("_lone"), F.when(lone.isNotNull(), F.lit(i)).alias("_frame")] if every_row else []
        tagged.append(frame.select(*keys, *columns, *own))
    names = [f"_{i}" for i in range(len(frames))]
    together = reduce(DataFrame.unionByName, tagged)
    if every_row:
        grouped = together.groupBy(*keys, "_lone", "_frame").agg(*[F.collect_list(n).alias(n) for n in names])
        grouped = reduce(lambda df, n: df.withColumn(n, F.explode_outer(n)), names, grouped)
    else:
        grouped = together.groupBy(*keys).agg(*[F.min_by(n, F.to_json(n)).alias(n) for n in names])
    return grouped.select(*keys, *[f"{n}.*" for n in names])
