"""Links between vectors of high cosine, found by binary codes of randomly rotated vectors.

A vector's code is the signs of its rotated coordinates. With its correction factor, the inner product of
vector and code, and another vector rounded to four bits a coordinate, a few bit counts give an estimate of
their cosine that is right on average, and its spread is known. Only pairs that may reach the limit within
MARGIN times the spread are computed exactly, in double precision.

Pairs to estimate come from tables: vectors meet where the axes nearest to them agree under two further
rotations. Wider vectors meet less often in a table and get more of them, so that at a cosine of 0.9 fewer than
one pair in a thousand meets in none, above it still fewer. A pair counts in the first table in which it meets. Equal vectors are one from the start. A crowded meeting place is
cut into blocks, and every two of its blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from .components import components
from .stored import keep

MARGIN, BITS = 4.0, 4
#: Vectors in a block, and pairs that are estimated at once.
BLOCK, AT_ONCE = 2000, 1 << 18


#: Numbers in the rotations that a worker keeps, about; wide vectors share a few, after flips of their own.
KEPT = 1 << 22


def tables(dimensions: int) -> int:
    """Tables that vectors of this width need."""
    return max(24, int(np.ceil(10.5 * np.log(dimensions) - 13)))


@lru_cache(maxsize=2)
def rotations(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Random rotations, the first one for the codes, and the flips of coordinates between it and each further one."""
    draw, turns = np.random.default_rng(dimensions), 2 * tables(dimensions)
    turned = [np.linalg.qr(draw.normal(size=(dimensions, dimensions))) for _ in range(1 + min(turns, max(2, KEPT // dimensions**2)))]
    return np.stack([q * np.sign(np.diag(r)) for q, r in turned]), draw.choice([-1.0, 1.0], (turns, dimensions))


def places(unit: np.ndarray) -> np.ndarray:
    """Where each vector lies in each table: its nearest axes, signs included, under two rotations."""
    nearest = []
    turns, flips = rotations(unit.shape[1])
    once = unit @ turns[0]
    for i, flip in enumerate(flips):
        seen = (once * flip) @ turns[1 + i % (len(turns) - 1)]
        axis = np.abs(seen).argmax(axis=1)
        nearest.append(2 * axis + (seen[np.arange(len(unit)), axis] > 0))
    return np.stack([a * 2 * unit.shape[1] + b for a, b in zip(nearest[::2], nearest[1::2], strict=True)], axis=1)


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


class Codes:
    """Codes, correction factors and rounded coordinates of unit vectors."""

    def __init__(self, unit: np.ndarray) -> None:
        turned = unit @ rotations(unit.shape[1])[0][0]
        self.dimensions = n = unit.shape[1]
        self.sign = _packed(turned > 0)
        self.ones = np.bitwise_count(self.sign).sum(axis=1).astype(float)
        self.factor = np.abs(turned).sum(axis=1) / np.sqrt(n)
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**BITS - 1), 1e-12)
        dither = np.random.default_rng(n).random(n)
        level = np.clip(np.floor((turned - self.low[:, None]) / self.step[:, None] + dither), 0, 2**BITS - 1).astype(np.uint8)
        self.planes = [_packed(level >> i & 1) for i in range(BITS)]
        self.total = n * self.low + self.step * level.sum(axis=1)
        self.spread = np.sqrt(np.maximum(1 - self.factor**2, 0) / (n - 1 or 1)) / self.factor + self.step / 2

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Cosine of each pair, from the code of a and the rounded coordinates of b."""
        shared = sum(2**i * np.bitwise_count(self.sign[a] & plane[b]).sum(axis=1).astype(float) for i, plane in enumerate(self.planes))
        inner = 2 * (self.low[b] * self.ones[a] + self.step[b] * shared) - self.total[b]
        return inner / np.sqrt(self.dimensions) / self.factor[a]


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        sizes = lists.value_lengths().to_numpy()
        for n in np.unique(sizes):
            some = pa.array(np.flatnonzero(sizes == n))
            values = lists.take(some).flatten().to_numpy().reshape(-1, n).astype(float)
            found = places(values / np.linalg.norm(values, axis=1)[:, None])
            each = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel().astype(np.int32)), found.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("a").take(some), batch.column("copies").take(some), lists.take(some), each], ["a", "copies", "vector", "places"])


def _pairs(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places in the ascending `key` that hold the same value, in portions."""
    later = np.searchsorted(key, key, "right") - np.arange(len(key)) - 1
    upto, at = np.cumsum(later), 0
    while at < len(key):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + AT_ONCE, "right")))
        n = later[at:stop]
        a = np.repeat(np.arange(at, stop), n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        at = stop


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Each vector's number of links in this group, copies counted, and the smallest id that they lead to."""
    table = table.sort_by([("place", "ascending"), ("a", "ascending")]).combine_chunks()
    names = ("a", "copies", "place", "own", "i", "j", "turn")
    ids, copies, place, own, i, j, turn = (table.column(c).to_numpy() for c in names)
    vectors = table.column("vector").chunk(0).flatten().to_numpy().reshape(len(ids), -1).astype(float)
    places_ = table.column("places").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    codes, links, ends = Codes(unit), np.zeros(len(ids), np.int64), []
    for a, b in _pairs(place):
        new = (own[a] != own[b]) | (i[a] == j[a])
        a, b = a[new], b[new]
        near = codes.estimate(a, b) + MARGIN * codes.spread[a] >= least
        a, b = a[near], b[near]
        near = (np.einsum("ij,ij->i", unit[a], unit[b]) >= least) & ~(places_[a, : turn[0]] == places_[b, : turn[0]]).any(axis=1)
        a, b = a[near], b[near]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        ends.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*ends, strict=True))
    name, before = ids.copy(), None
    while before is None or (before != name).any():
        before = name.copy()
        low = np.minimum(name[a], name[b])
        np.minimum.at(name, a, low)
        np.minimum.at(name, b, low)
    some = links > 0
    return pa.table({"a": ids[some], "b": name[some], "n": links[some]})


def vector_links(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` of each vector, from columns vec_id and embedding.

    Two vectors are linked when their cosine is `least` or more. component_id is the smallest vec_id reachable
    by links, and kept marks the vector that has it. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing, nor do vectors of different length. Rows without a vec_id are
    not compared. Rows with the same vec_id count as that many vectors.
    """
    stored = vectors.schema["embedding"].dataType.elementType
    kind = "array<float>" if isinstance(stored, FloatType) else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    sound = vectors.where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    first = keep(sound.groupBy("vector").agg(F.min("vec_id").alias("a"), F.count("*").alias("copies"), F.max("vec_id").alias("other")))
    placed = keep(first.drop("other").mapInArrow(_placed, f"a long, copies long, vector {kind}, places array<int>"))

    meet = placed.select(F.size("vector").alias("dimensions"), F.posexplode("places").alias("turn", "place"))
    crowds = meet.groupBy("dimensions", "turn", "place").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    groups = max(1, placed.count() // (4 * BLOCK)) * 16
    member = placed.withColumn("dimensions", F.size("vector")).select("*", F.posexplode("places").alias("turn", "place")).join(crowds, ["dimensions", "turn", "place"])
    member = member.withColumn("own", F.pmod(F.xxhash64("a"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = member.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).withColumn("group", F.pmod(F.hash("place"), F.lit(groups)))
    found = member.drop("blocks", "other").groupBy("dimensions", "turn", "group", "i", "j").applyInArrow(lambda x: _linked(x, least), "a long, b long, n long")
    found = keep(found)

    same = F.col("vector") == F.col("of")
    classes = first.where("copies > 1").select(F.col("vector").alias("of"), F.col("a").alias("b"), "copies")
    copies = sound.join(classes, same).select(F.col("vec_id").alias("a"), "b", "copies")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    of_copies = copies.join(counts.withColumnRenamed("a", "b"), "b", "left").select("a", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    single = counts.join(copies.select("a").distinct(), "a", "left_anti")
    n_links = single.union(of_copies.groupBy("a").agg(F.max("n").alias("n"))).withColumnRenamed("a", "vec_id")
    joined = components(found.select("a", "b").union(copies.select("a", "b"))).withColumnRenamed("id", "vec_id")
    out = vectors.select("vec_id").join(n_links, "vec_id", "left").join(joined, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
