"""The prefix trie of conversations: which openings they share, and what reusing those would save.

A node is a distinct sequence of first turns, from the root without any. Conversations are dealt out to shards of
bounded size. A shard has one bitset of its conversations for each turn at each place. A node's bitset is its
parent's, intersected with that of the turn that one of its conversations has next, so that each intersection
gives a child; popcounts are its members. Nodes of all shards meet under a hash of their turns.

Sums over subtrees use that a node belongs to the shard of its smallest member, which also has all nodes above
it: each shard sums up what belongs to it, and these sums add up over the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import keep
from .words import WORD

#: Conversations and turns in a shard, about. A conversation is never cut, only its turns' hashes are in memory.
CONVERSATIONS, TURNS = 2000, 50_000

#: A path's hash is a polynomial of its turns' hashes over this prime.
_PRIME, _BASE = 2**127 - 1, 0x5DEECE66D1CE4E5B9BF58476D1CE4E5B

NODES = "path binary, above binary, depth long, words long, n long, first long, at long, stop long, ends array<long>"


def turn_keys(conversations: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, the 128-bit hash `a`, `b` of role and text, and the `words` of the text; null counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"), words.alias("words"))


def _grown(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations, parents before children."""
    some = table.column("words").is_valid().to_numpy()
    conv, turn, a, b, words = (pc.fill_null(table.column(c), missing).to_numpy() for c, missing in (("conv_id", 0), ("turn", -(2**63)), ("a", 0), ("b", 0), ("words", 0)))
    order = np.lexsort((b, a, turn, conv))
    ids, own = np.unique(conv[order], return_inverse=True)
    own, a, b, words = own[some[order]], *(x[order][some[order]] for x in (a, b, words))
    begin = np.searchsorted(own, np.arange(len(ids) + 1))
    place = np.arange(len(own)) - begin[own]
    turns = np.stack([place, a, b], axis=1)
    distinct, first, code = np.unique(turns, axis=0, return_index=True, return_inverse=True)
    size, code, own = words[first].astype(int).tolist(), code.ravel().tolist(), own.tolist()
    hashed = [((x & 2**64 - 1) << 64 | y & 2**64 - 1) % _PRIME for x, y in distinct[:, 1:].tolist()]
    postings, ended = [0] * len(distinct), {}
    for i, turn_code in zip(own, code, strict=True):
        postings[turn_code] |= 1 << i
    for i, length in enumerate(np.diff(begin).tolist()):
        ended[length] = ended.get(length, 0) | 1 << i
    begin, ids = begin.tolist(), ids.tolist()

    rows, waiting = [], [((1 << len(ids)) - 1, 0, 1, None, 0)]
    while waiting:
        members, depth, path, above, last = waiting.pop()
        done = members & ended.get(depth, 0)
        left, ends = members ^ done, []
        while done:
            low = done & -done
            ends.append(ids[low.bit_length() - 1])
            done ^= low
        name = path.to_bytes(16, "big")
        rows.append((name, above, depth, last, members.bit_count(), ids[(members & -members).bit_length() - 1], ends))
        while left:
            following = code[begin[(left & -left).bit_length() - 1] + depth]
            child = members & postings[following]
            waiting.append((child, depth + 1, (path * _BASE + hashed[following] + 1) % _PRIME, name, size[following]))
            left ^= child
    path, above, depth, last, n, smallest, ends = zip(*rows, strict=True)
    stop, open_nodes = [len(rows)] * len(rows), []
    for at, level in enumerate(depth):
        while open_nodes and depth[open_nodes[-1]] >= level:
            stop[open_nodes.pop()] = at
        open_nodes.append(at)
    long = pa.int64()
    columns = [pa.repeat(key[0], len(rows)), pa.array(path, pa.binary()), pa.array(above, pa.binary()), *(pa.array(x, long) for x in (depth, last, n, smallest, range(len(rows)), stop)), pa.array(ends, pa.list_(long))]
    return pa.table(columns, ["shard", *(x.split()[0] for x in NODES.split(", "))])


def _summed(table: pa.Table) -> pa.Table:
    """For each node of a shard, what its subtree's nodes that belong to the shard save, and their leaves."""
    table = table.sort_by("at")
    stop = table.column("stop").to_numpy()
    upto = [np.concatenate([[0], np.cumsum(table.column(c).to_numpy())]) for c in ("saves", "leaf")]
    return pa.table([table.column("path"), *(pa.array(x[stop] - x[:-1]) for x in upto)], ["path", "saved", "leaves"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's comma-joined ids, which come sorted; a path's ids may fill any number of batches."""
    path, digest = None, hashlib.sha256()
    for batch in batches:
        found, ids = [], batch.column("id").to_pylist()
        names = batch.column("path").to_pylist()
        edges = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]] + [len(names)]
        for start, end in zip(edges, edges[1:], strict=False):
            text = ",".join(map(str, ids[start:end])).encode()
            if names[start] == path:
                digest.update(b"," + text)
            else:
                found += [(path, digest.hexdigest())] * (path is not None)
                path, digest = names[start], hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.string())], ["path", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie over `turns`, which has the columns of `turn_keys`.

    `conv_id` is the node's smallest member, which together with `depth` tells it apart, and `parent_conv_id` its
    parent's; `n_convs` are its members, `n_children` its children, `n_leaves` the childless nodes of its subtree,
    itself included. `saved_tokens` is what the subtree saves if each node's last turn is read once instead of
    once for each member, in words. `ends_sha256` is a digest of the ids of members that end here.

    Turns are ordered by `turn`, nulls first, and those that tie by their hash. A row whose `words` are null adds
    no turn, but makes its conversation a member of the root. Rows without a conv_id are left out. Without any
    conversation there is no node.
    """
    turns = keep(turns.where("conv_id is not null"))
    size = turns.agg(F.count("*").alias("rows"), F.approx_count_distinct("conv_id").alias("convs")).first()
    shards = max(1, size["rows"] // TURNS, size["convs"] // CONVERSATIONS)
    dealt = turns.withColumn("shard", F.pmod(F.xxhash64("conv_id", F.lit(11)), F.lit(shards)))
    nodes = keep(dealt.groupBy("shard").applyInArrow(_grown, f"shard long, {NODES}"))

    whole = keep(nodes.groupBy("path").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.sum("n").alias("n_convs"), F.min("first").alias("conv_id")))
    children = whole.where("above is not null").groupBy(F.col("above").alias("path")).agg(F.count("*").alias("n_children"))
    whole = keep(whole.join(children, "path", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    owned = whole.select("path", "conv_id", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    here = F.col("first") == F.col("conv_id")
    weighed = nodes.select("shard", "path", "first", "at", "stop").join(owned, "path")
    weighed = weighed.select("shard", "path", "at", "stop", *(F.when(here, F.col(c)).otherwise(0).alias(c) for c in ("saves", "leaf")))
    sums = weighed.groupBy("shard").applyInArrow(_summed, "path binary, saved long, leaves long")
    sums = sums.groupBy("path").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    ends = nodes.select("path", F.explode("ends").alias("id")).repartition("path").sortWithinPartitions("path", "id")
    digests = ends.mapInArrow(_digests, "path binary, ends_sha256 string")
    parents = whole.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    out = whole.join(sums, "path").join(digests, "path", "left").join(parents, "above", "left")
    ends_sha256 = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends_sha256)
