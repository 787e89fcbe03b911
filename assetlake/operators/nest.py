"""Folding child rows into per-asset lists and maps.

Lists are collected per asset with a partial aggregation and sorted, so the
output is repeatable even though element order carries no meaning.  Their
length is bounded by what one asset owns (its exchanges, categories, or one
entry per calendar day).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_objects(df: DataFrame, keys: Sequence[str], name: str, fields: dict[str, Column | str],
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key with ``name`` = sorted array of struct(fields), one element per row."""
    item = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias(name), *extra_aggs)


def collect_map(df: DataFrame, keys: Sequence[str], name: str, key: Column, value: Column) -> DataFrame:
    """One row per key with ``name`` = map from ``key`` to ``value``; NULL map keys are skipped."""
    entries = df.where(key.isNotNull()).groupBy(*keys).agg(
        F.collect_list(F.struct(key.alias("key"), value.alias("value"))).alias("_entries"))
    return entries.select(*keys, F.map_from_entries(F.array_sort("_entries")).alias(name))
