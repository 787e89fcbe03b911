"""Exact ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096


def _part(order: Column) -> Column:
    return F.pmod(F.shiftright(order, 40), F.lit(PARTS)).cast("int")


def up_to(unique: Column, last: Column, seed: int = 0) -> Column:
    """Whether a row's rank in `ranked` is at most that of the row that `last` tells apart."""
    own, its = F.xxhash64(unique, F.lit(seed)), F.xxhash64(last, F.lit(seed))
    return (_part(own) < _part(its)) | ((_part(own) == _part(its)) & (own <= its))


def ranked(rows: DataFrame, by: list[str], unique: Column, seed: int = 0, name: str = "rank") -> DataFrame:
    """`rows` with their place, from 0, in a seeded random order of their group.

    `unique` tells the rows of a group apart, so that reruns agree; rows that it doesn't tell apart are
    interchangeable. A group is cut into PARTS by hash. The parts' counts, aggregated before the shuffle,
    say where each part begins, and only the rows of one part are sorted together.
    """
    rows = rows.withColumn("__order", F.xxhash64(unique, F.lit(seed))).withColumn("__part", _part(F.col("__order")))
    counts = rows.groupBy(*by, "__part").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*[F.col(c).alias(f"__{c}") for c in by], F.col("__part").alias("__of"), F.coalesce(before, F.lit(0)).alias("__before"))
    at = F.row_number().over(Window.partitionBy(*by, "__part").orderBy("__order", unique)) - 1
    same = F.col("__part") == F.col("__of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    placed = rows.withColumn("__at", at).join(counts, same)
    return placed.withColumn(name, F.col("__before") + F.col("__at")).drop("__order", "__part", "__at", "__n", "__of", "__before", *[f"__{c}" for c in by])
