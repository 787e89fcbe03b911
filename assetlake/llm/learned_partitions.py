"""Approximate nearest neighbours by learned partitions.

The exact neighbour graph of a sample is cut into partitions of equal size with few edges between them. A small
network learns from it in which partitions a vector's neighbours lie. It puts every vector into its likeliest
partition, and sends a query to the likeliest ones, as many as held-out vectors of the sample need to find the
share RECALL of their neighbours. There, cosines are computed exactly, in double precision.

Partitions of vectors and the queries sent to them are cut into blocks; every two blocks of a partition meet in a
task of their own, so neither a crowded partition nor many queries meet in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import keep

#: Vectors in the sample, about; every vector is indexed, whatever the sample.
SAMPLE = 8192
#: Vectors in a partition of the whole table, about, and the most partitions that the sample can tell apart.
EACH, MOST = 2000, 64
NEIGHBOURS, HIDDEN, ROUNDS = 10, 128, 12
#: Share of their neighbours that held-out vectors of the sample must find; one in TESTED is held out.
RECALL, TESTED = 0.97, 8
#: Vectors and queries in a block.
BLOCK, QUERIES = 10_000, 5000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def neighbours(of: np.ndarray, among: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    """Places of the k unit vectors nearest to each; `own` are the places that don't count."""
    found = []
    for at in range(0, len(of), 1024):
        near = of[at : at + 1024] @ among.T
        if own is not None:
            near[np.arange(len(near)), own[at : at + 1024]] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_partition(graph: np.ndarray, parts: int, seed: int = 12) -> np.ndarray:
    """Number of the partition of each place of a neighbour graph, a power of two in all, sizes equal up to one.

    Each cut in two starts from a smooth function on the graph, split at its median. Then the places that gain
    most edges to their own side change sides in pairs, so that both keep their size.
    """
    side = np.zeros(len(graph), np.int64)
    draw = np.random.default_rng(seed)
    for _ in range(parts.bit_length() - 1):
        inside = side[graph] == side[:, None]
        start, end = np.nonzero(inside)
        end = graph[start, end]
        start, end = np.concatenate([start, end]), np.concatenate([end, start])
        degree = np.bincount(start, minlength=len(graph)) + 1e-9
        size = np.bincount(side)
        smooth = draw.normal(size=len(graph))
        for _ in range(40):
            smooth = smooth + np.bincount(start, smooth[end], len(graph)) / degree
            smooth -= (np.bincount(side, smooth) / size)[side]
            smooth /= np.sqrt(np.bincount(side, smooth**2) / size + 1e-30)[side]
        order = np.lexsort((smooth, side))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph)) - (np.cumsum(size) - size)[side[order]]
        half = (place >= size[side] // 2).astype(np.int64)
        for _ in range(10):
            across = np.bincount(start, half[start] != half[end], len(graph))
            gain = 2 * across - np.bincount(start, minlength=len(graph))
            queue = np.lexsort((-gain, half, side))
            rank = np.empty(len(graph), np.int64)
            sizes = np.bincount(2 * side + half, minlength=2 * len(size))
            rank[queue] = np.arange(len(graph)) - (np.cumsum(sizes) - sizes)[(2 * side + half)[queue]]
            wants = np.bincount(2 * side + half, gain > 0, 2 * len(size)).reshape(-1, 2).min(axis=1)
            moved = rank < (wants[side] + 1) // 2
            if not moved.any():
                break
            half = half ^ moved
        side = 2 * side + half
    return side


@dataclass
class Router:
    """A network with one hidden layer that tells in which partitions a unit vector's neighbours lie."""

    inner: np.ndarray
    outer: np.ndarray
    probes: int = 1

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(np.pad(vectors, ((0, 0), (0, 1)), constant_values=1) @ self.inner, 0)

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(self.hidden(vectors), ((0, 0), (0, 1)), constant_values=1) @ self.outer

    def likeliest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n likeliest partitions of each vector, likeliest first."""
        return np.argsort(-self.odds(vectors), axis=1, kind="stable")[:, :n]


def fit(vectors: np.ndarray, total: int, k: int, seed: int = 12) -> Router:
    """A router for `total` vectors, learned from the distinct unit `vectors` of a sample."""
    draw = np.random.default_rng(seed)
    parts = 1 << int(np.log2(max(1, min(MOST, total / EACH, len(vectors) / 50))))
    router = Router(draw.normal(size=(vectors.shape[1] + 1, HIDDEN)) * np.sqrt(2 / vectors.shape[1] ** 0.5), np.zeros((HIDDEN + 1, parts)))
    if parts == 1:
        return router
    tested = np.arange(len(vectors)) % TESTED == 0
    known, asked = vectors[~tested], vectors[tested]
    graph = neighbours(known, known, NEIGHBOURS, np.arange(len(known)))
    side = balanced_partition(graph, parts, seed)
    share = np.zeros((len(known), parts))
    np.add.at(share, (np.arange(len(known))[:, None], side[graph]), 0.5 / NEIGHBOURS)
    share[np.arange(len(known)), side] += 0.5
    weights = [router.inner, router.outer]
    mean, square, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(ROUNDS):
        for some in np.array_split(draw.permutation(len(known)), max(1, len(known) // 128)):
            hidden = router.hidden(known[some])
            odds = np.pad(hidden, ((0, 0), (0, 1)), constant_values=1) @ router.outer
            wrong = np.exp(odds - odds.max(axis=1, keepdims=True))
            wrong = (wrong / wrong.sum(axis=1, keepdims=True) - share[some]) / len(some)
            back = (wrong @ router.outer[:-1].T) * (hidden > 0)
            slopes = np.pad(known[some], ((0, 0), (0, 1)), constant_values=1).T @ back, np.pad(hidden, ((0, 0), (0, 1)), constant_values=1).T @ wrong
            steps += 1
            for weight, slope, m, s in zip(weights, slopes, mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                weight -= 0.003 * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.99**steps)) + 1e-8)
    near = neighbours(asked, known, min(k, len(known)))
    home = router.likeliest(known, 1)[:, 0]
    rank = np.argsort(router.likeliest(asked, parts), axis=1)
    needed = np.sort(rank[np.arange(len(asked))[:, None], home[near]].ravel())
    router.probes = int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) + 1
    return router


def _matrix(lists: pa.Array, length: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def _nearest(queries: pa.Table, vectors: pa.Table, length: int, k: int) -> pa.Table:
    """The k vectors of this block nearest to each query of this block, itself excluded; ties to smaller ids."""
    queries, vectors = queries.combine_chunks(), vectors.sort_by("vec_id").combine_chunks()
    found = []
    if len(queries) and len(vectors):
        asked, ids = queries.column("query_id").to_numpy(), vectors.column("vec_id").to_numpy()
        one, other = (_matrix(x.column("vector").chunk(0), length) for x in (queries, vectors))
        lengths = np.linalg.norm(one, axis=1), np.linalg.norm(other, axis=1)
        around = (other / lengths[1][:, None]).T
        for at in range(0, len(asked), 512):
            near = (one[at : at + 512] / lengths[0][at : at + 512, None]) @ around
            near[asked[at : at + 512, None] == ids] = -np.inf
            least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            # Rounding of the product must not part ties, so all that come near the k-th are computed one by one.
            a, b = np.nonzero((near >= least[:, None] - 1e-12) & (near > -np.inf))
            a += at
            score = np.einsum("ij,ij->i", one[a], other[b]) / (lengths[0][a] * lengths[1][b])
            order = np.lexsort((ids[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            first = np.arange(len(a)) - np.searchsorted(a, a) < k
            found.append((asked[a[first]], ids[b[first]], score[first]))
    columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
    return pa.table([pa.array(np.concatenate(list(x))) for x in columns], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score`, the cosine, of the k vectors found nearest to each query.

    Both tables have columns vec_id and embedding. A query finds no vector with its own vec_id, and fewer than k
    only if there are fewer. Ties go to the smaller vec_id. Vectors that are null, empty or zero or hold null or
    non-finite components take no part, nor do those without a vec_id or of another length than most. Repeated
    rows count each as a vector; of queries that share a vec_id, the one whose vector comes first is asked.
    """
    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where("vec_id is not null and vector is not null")
        finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    spark, vectors, queries = vectors.sparkSession, sound(vectors), sound(queries)
    sizes = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = sizes
    vectors, queries = (x.where(F.size("vector") == length) for x in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    drawn = F.xxhash64("vector")
    sample = vectors.where(F.pmod(drawn, F.lit(1 << 31)) <= min(1.0, SAMPLE / total) * (1 << 31)).select("vector", drawn.alias("drawn")).groupBy("drawn").agg(F.first("vector").alias("vector"))
    known = sample.toArrow().sort_by("drawn").combine_chunks().column("vector")
    router = fit(unit(_matrix(pa.concat_arrays(known.chunks), length)) if len(known) else np.zeros((0, length)), total, k)

    def routed(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = router.likeliest(unit(_matrix(batch.column("vector"), length)), n).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), parts.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "parts"])

    placed, asked = (
        keep(x.mapInArrow(lambda batches, n=n: routed(batches, n), f"vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}, parts array<int>"))
        for x, n in ((vectors, 1), (queries.select("vec_id", F.col("vector").cast(vectors.schema["vector"].dataType)), router.probes)))
    placed, asked = (x.withColumn("part", F.explode("parts")).drop("parts") for x in (placed, asked))
    blocks = [x.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name)) for x, most, name in ((placed, BLOCK, "i_of"), (asked, QUERIES, "j_of"))]
    blocks = F.broadcast(keep(blocks[0].join(blocks[1], "part")))  # a row for each partition
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    placed = placed.join(blocks, "part").select("part", own("i_of").alias("i"), every("j_of").alias("j"), "vec_id", "vector")
    asked = asked.join(blocks, "part").select("part", every("i_of").alias("i"), own("j_of").alias("j"), F.col("vec_id").alias("query_id"), "vector")
    met = asked.groupBy("part", "i", "j").cogroup(placed.groupBy("part", "i", "j"))
    found = met.applyInArrow(lambda one, other: _nearest(one, other, length, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
