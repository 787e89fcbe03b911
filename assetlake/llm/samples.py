"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import keep


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, each: tuple[int, int], without: Column | None = None, characters: int = 20_000_000, seed: int = 1) -> DataFrame:
    """`doc_id`, `text`, `label` and `weight` of at most `each[0]` documents labelled 0 and `each[1]` labelled 1.

    They are the first in a seeded order of doc_id, whole texts of any length, until those of a label have
    `characters` characters. The weight is the number of labelled documents that each stands for. Documents that
    `without` holds for, with contradictory or null labels, without an id or with a null text are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if without is not None:
        known = known.where(~without)
    known = keep(known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other")).where("label = other").drop("other"))
    order = F.xxhash64("doc_id", F.lit(seed))
    first = [known.where(F.col("label") == x).orderBy(order, "doc_id").limit(each[x]) for x in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))
    found = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    found = keep(found.groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    # The windows see only the sample's ids and lengths.
    before = Window.partitionBy("label").orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    fitting = found.select("doc_id", "label", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)).alias("before")).where(F.col("before") < characters)
    fitting = fitting.withColumn("n", F.count("*").over(Window.partitionBy("label"))).join(F.broadcast(known.groupBy("label").agg(F.count("*").alias("all"))), "label")
    return found.join(F.broadcast(fitting.select("doc_id", (F.col("all") / F.col("n")).alias("weight"))), "doc_id")
