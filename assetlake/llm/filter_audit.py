"""How the filters of a corpus interact: what each removes, in every order in which they could be applied.

Documents are counted by part of the corpus and by which filters they fail. The counts of a part, as a tensor
with an axis of pass and fail for each filter, answer every question about an order: a step contracts each axis
with a vector that selects those who pass, those who fail, or all. The documents themselves are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import keep
from .words import pieces, split

#: The filters, one letter each, in the order of their bits in `failed`.
FILTERS = "ABCDE"
MARKS = np.zeros(256, bool)
MARKS[[ord(x) for x in "#$%&*|"]] = True

PASS, FAIL, ALL = [1, 0], [0, 1], [1, 1]


def failures(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails.

    A: under 200 words. B: under half of the words distinct. C: over 2 % capitals A to Z. D: one of #$%&*|.
    """
    words = split(texts)
    n, size = words.count, np.diff(words.text_at)
    order = np.lexsort((hashes := words.hashes(), of := words.text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    text = np.repeat(np.arange(len(size)), size)
    distinct, capitals, followers, marks = (
        np.bincount(x, minlength=len(size))
        for x in (of[order][new], text[(words.data >= ord("A")) & (words.data <= ord("Z"))], text[words.data >> 6 == 2], text[MARKS[words.data]]))
    return (n < 200) + 2 * (100 * distinct < 50 * n) + 4 * (100 * capitals > 2 * (size - followers)) + 8 * (marks > 0)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = pa.array(failures(batch.column("text")).astype(np.int32))
        yield pa.RecordBatch.from_arrays([found, *(batch.column(c) for c in ("doc_id", "part", "one", "two"))], ["failed", "doc_id", "part", "one", "two"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`n`, `good` and `toxic` documents for each `part`, a value of source, and each set of filters `failed`.

    E fails documents whose text a smaller doc_id has too, in any part; of rows that share id and text one passes.
    Null texts and sources count as empty. A document is good or toxic if any row of `labels` says so.
    Only the first document of each text passes E. So those are counted apart, and what the counts of all
    documents have beyond them has failed: no document looks for its copies, however many there are.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(F.lit(1), text).alias("one"), F.xxhash64(F.lit(2), text).alias("two"))
    judged = rows.mapInArrow(_judged, "failed int, doc_id long, part string, one long, two long")
    label = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    known = keep(judged.join(label, "doc_id", "left").fillna(0, ["good", "toxic"]))
    row = F.struct("part", "failed", "good", "toxic")
    first = known.groupBy("one", "two").agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("row")).select("row.*")
    every, first = (x.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")) for x in (known, first))
    first = keep(first)
    copies = [x.select("part", (F.col("failed") + 16).alias("failed"), *(F.col(c) * sign for c in ("n", "good", "toxic"))) for x, sign in ((every, 1), (first, -1))]
    counts = first.union(copies[0]).union(copies[1]).toDF("part", "failed", "n", "good", "toxic")
    return counts.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).where("n > 0")


def contracted(counts: np.ndarray) -> dict[str, np.ndarray]:
    """What each step of each order does, from `counts`: part x (n, good, toxic) x set of failed filters.

    Each result has a row for each part and a column for each order and step, orders first.
    """
    orders = np.array([*permutations(range(len(FILTERS)))])
    tensor = counts.reshape(*counts.shape[:2], *[2] * len(FILTERS))
    own = np.repeat(orders, len(FILTERS), axis=0)  # the order of each column
    rank = np.argsort(own, axis=1)  # when each filter's turn is
    step = np.tile(np.arange(len(FILTERS)), len(orders))[:, None]

    def count(before: list[int], here: list[int], after: list[int]) -> np.ndarray:
        chosen = np.array([before, here, after])[np.sign(rank - step) + 1]
        return np.einsum("pmedcba,ka,kb,kc,kd,ke->mpk", tensor, *chosen.transpose(1, 0, 2), optimize=True)

    removed, good, toxic = count(PASS, FAIL, ALL)
    letter = np.eye(len(FILTERS), dtype=np.int64)[orders.ravel()]
    return {
        "kept": count(PASS, PASS, ALL)[0], "removed": removed, "redundant": count(ALL, FAIL, ALL)[0] - removed, "unique_fails": count(PASS, FAIL, PASS)[0],
        "good_lost": good, "toxic_lost": toxic, "shapley": removed @ letter @ letter.T,
    }


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = ["".join(x) for x in permutations(FILTERS)]
    for batch in batches:
        for at in range(0, len(batch), 200):
            some = batch.slice(at, 200)
            cells = some.column("cells")
            part = np.repeat(np.arange(len(some)), cells.value_lengths().to_numpy())
            failed, *numbers = (x.to_numpy() for x in cells.flatten().flatten())
            counts = np.zeros((len(some), 3, 2 ** len(FILTERS)), np.int64)
            counts[part, :, failed] = np.stack(numbers, axis=1)
            found = contracted(counts)
            names = pa.array(np.repeat(np.arange(len(some)), len(orders) * len(FILTERS)))
            steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders) * len(some))
            columns = [some.column("part").take(names), pa.array(np.tile(np.repeat(orders, len(FILTERS)), len(some))), pa.array(steps)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(x.ravel()) for x in found.values()], ["part", "filter_order", "step", *found])


def filter_audit(counts: DataFrame) -> DataFrame:
    """What each `step`, from 1, of each `filter_order` does to each `part`, from the columns of `failure_counts`.

    Documents of the part: `kept` after the step, `removed` by it, `redundant` as its filter fails them but an
    earlier one has removed them; `unique_fails` fail its filter alone. `good_lost` and `toxic_lost` are the good
    and toxic ones among the removed. `shapley` sums what its filter removes over all orders. Parts without
    documents have no rows, all others 5 for each of 120 orders.
    """
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    names = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    return cells.mapInArrow(_audited, "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in names))
