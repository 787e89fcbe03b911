"""A mixture of sources in target proportions, filled to the word by subset sums over document lengths.

Documents are counted by source and length, so that only these counts, not documents, meet in one task.
A source's target is whole copies of it and a remaining budget. The budget is first shared among the lengths
in proportion to their counts; what rounding adds or takes at one length is made up for at the next, so short
and long documents keep their shares in sources of any size. The words of about ROOM documents are left for a
bounded knapsack: dynamic programming over all their sums, with documents in a seeded random order, finds
those that together miss the budget by the least. Which documents of a length are taken follows from a seeded
hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranks import ranked, up_to
from .stored import keep
from .words import WORD

#: Words that the knapsack fills at most, and documents of mean length that it has room for.
BUDGET, ROOM = 1 << 16, 24
#: Documents that the knapsack tries one by one, before all others of a length at once.
SINGLE = 1000


def _shares(lengths: np.ndarray, counts: np.ndarray, words: int, most: int) -> np.ndarray:
    """Documents of each length, in proportion to the counts, of about `words` words and at most `most`. Lengths ascend."""
    shares = np.cumsum(lengths * counts) * min(1.0, words / max(1, int(lengths @ counts)))
    taken, sum_ = np.zeros(len(lengths), np.int64), 0
    for i, (length, count, share) in enumerate(zip(lengths.tolist(), counts.tolist(), shares.tolist(), strict=True)):
        taken[i] = max(0, min(count, int((share - sum_) / length + 0.5), (most - sum_) // length))
        sum_ += int(taken[i]) * length
    return taken


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 6) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to `budget` from below."""
    taken, left, ascending = np.zeros(len(lengths), np.int64), budget, np.argsort(lengths)
    room = min(BUDGET // 2, ROOM * int(lengths @ counts) // max(1, int(counts.sum())))
    while left > room:  # again only if long documents left a gap
        fit = ascending[lengths[ascending] <= left]
        more = _shares(lengths[fit], (counts - taken)[fit], left - room, left)
        if not more.any():
            break
        taken[fit] += more
        left -= int(lengths[fit] @ more)
    if left > BUDGET:
        return taken

    draw, rest = np.random.default_rng(seed), (counts - taken)[ascending]
    singles = draw.choice(int(rest.sum()), min(int(rest.sum()), SINGLE), replace=False) if rest.any() else np.zeros(0, np.int64)
    singles = ascending[np.searchsorted(np.cumsum(rest), singles, "right")]
    others = counts - taken - np.bincount(singles, minlength=len(lengths))
    tried = [(i, 1) for i in singles] + [(i, int(others[i])) for i in ascending[draw.permutation(len(lengths))]]
    reached, steps, came = 1, [], np.full(left + 1, -1, np.int64)
    for i, n in tried:
        spare, part = min(n, left // int(lengths[i])), 1
        while spare > 0 and not reached >> left & 1:
            part = min(part, spare)
            new = (reached << part * int(lengths[i])) & ~reached & ((1 << left + 1) - 1)
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(left // 8 + 1, "little"), np.uint8), bitorder="little")
                came[np.flatnonzero(bits)] = len(steps)
                steps.append((i, part))
                reached |= new
            spare, part = spare - part, part * 2
    at = reached.bit_length() - 1
    while at:
        i, part = steps[came[at]]
        taken[i] += part
        at -= part * int(lengths[i])
    return taken


def _fitted(lengths: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Copies of every document of a length, and how many of them get one copy more."""
    size, target = int(lengths["source_size"].iloc[0]), int(round(lengths["target"].iloc[0]))
    copies = target // size if size else 0
    extra = fill(lengths["size"].to_numpy(), lengths["n"].to_numpy(), target - copies * size, seed)
    return lengths[["at", "size"]].assign(copies=np.int32(copies), extra=extra)


def targets(sources: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """`at` and `target` of each source (columns source and source_size), one row for each.

    Sources in the order of their code points, null last, get the weights in turn. Together the targets are
    as large as the sources. None is above `most` times its source; the level that shares the rest by weight
    is the greatest of those that result when the sources of least room for their weight are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("at", F.row_number().over(order) - 1)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("at") % len(weights) + 1))
    room = Window.orderBy(F.col("source_size") / F.col("weight"), "at")
    full = F.coalesce(F.sum(most * F.col("source_size")).over(room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_ = F.sum("weight").over(room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - full) / open_
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
    target = F.least((most * F.col("source_size")).cast("double"), F.col("weight") * F.col("level"))
    return sources.withColumn("target", target).drop("weight", "level")


def mixed(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 6) -> DataFrame:
    """`docs` with `size` in words, `source_size`, `target` of the source, and `copies`, from 0 to `most`, to take.

    Null texts and texts without words have size 0 and are not taken. Null is a source of its own. Columns of
    these names are replaced. Repeated rows count one by one, and those equal in id and text are taken alike.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order: Column = F.xxhash64("doc_id", "text", F.lit(seed))
    sized = keep(docs.select("source", size.alias("size"), order.alias("order")))
    lengths = keep(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = keep(targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most))

    of = sources.withColumnRenamed("source", "named")
    known = lengths.where("size > 0").join(of, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    fitted = known.groupBy("at").applyInPandas(lambda x: _fitted(x, seed), "at int, size long, copies int, extra long")
    fitted = keep(known.select("source", "at", "size", "n").join(fitted, ["at", "size"]))

    some = fitted.where("extra > 0 and extra < n").select(F.col("source").alias("of"), F.col("size").alias("long"), "extra")
    drawn = ranked(sized.where("size > 0"), ["source", "size"], F.col("order"), seed)
    last = drawn.join(some, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")) & (F.col("rank") == F.col("extra") - 1))
    last = last.select(F.col("source").alias("of"), F.col("size").alias("long"), F.col("order").alias("last"))
    cut = fitted.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")), "left").drop("of", "long")
    cut = keep(cut.select(*[F.col(c).alias(f"__{c}") for c in ("source", "size", "copies", "extra", "n", "last")]))

    docs = docs.withColumn("size", size).withColumn("__order", order)
    of = sources.select(F.col("source").alias("__named"), "source_size", "target")
    docs = docs.join(of, F.col("source").eqNullSafe(F.col("__named")), "left")
    docs = docs.join(cut, F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")), "left")
    one_more = F.when(F.col("__extra") >= F.col("__n"), 1).when(F.col("__extra") > 0, up_to(F.col("__order"), F.col("__last"), seed).cast("int")).otherwise(0)
    docs = docs.withColumn("copies", F.coalesce(F.col("__copies") + one_more, F.lit(0)))
    return docs.drop("__order", "__named", *cut.columns)
