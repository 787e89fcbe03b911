"""Key checks applied before rows are written to a keyed table.

Feeds promise no unique key.  Before an upsert, identical rows count once;
a key with a NULL part, or one that still holds several distinct rows, is
rejected with its reason so that it can be written to a quarantine table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_KEY = "null key"
REPEATED_KEY = "repeated key"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once; map columns are compared by their sorted entries."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    surrogates = {f"_cmp_{c}": F.to_json(F.array_sort(F.map_entries(c))) for c in maps}
    subset = [c for c in df.columns if c not in maps] + list(surrogates)
    return df.withColumns(surrogates).dropDuplicates(subset).drop(*surrogates)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that several rows have; only keys are shuffled."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(*keys)


def split_by_key(df: DataFrame, keys: Sequence[str], repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column).

    Only rows that share a key are compared.  ``repeated`` gives the ``repeated_keys`` if they are stored: Spark then
    knows their size, and sends few of them to the rows instead of shuffling all rows.
    """
    repeated = repeated_keys(df, keys) if repeated is None else repeated
    null_part = reduce_or([F.col(k).isNull() for k in keys])
    keyed = df.where(~null_part)
    alone, sharing = (keyed.join(repeated, list(keys), how).select(*df.columns) for how in ("left_anti", "left_semi"))
    distinct = distinct_rows(sharing.unionByName(df.where(null_part)))
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    reason = F.when(null_part, F.lit(NULL_KEY)).when(F.col("_rows") > 1, F.lit(REPEATED_KEY))
    marked = counted.withColumn("reason", reason).drop("_rows")
    accepted = alone.unionByName(marked.where(F.col("reason").isNull()).drop("reason"))
    rejected = marked.where(F.col("reason").isNotNull())
    return accepted, rejected


def reduce_or(conditions):
    result = conditions[0]
    for condition in conditions[1:]:
        result = result | condition
    return result
