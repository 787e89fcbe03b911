"""Near-duplicate documents by min-max hashing of word shingles.

One hash function gives two signature values, the least and the greatest hash of a document's shingles.
Both agree between two documents with the probability of their Jaccard similarity, so half the
evaluations fill a signature, and as the two depend on each other negatively, the estimate varies less.

1. Documents with equal shingle sets are one class; only its smallest id goes on.
2. Bands of the signature bring classes together. Each class is first linked to the most similar first
   member of its bands, and those links alone join most of a large group of copies.
3. Where a band still holds several components, all members outside the main one are compared with the
   others. Bands are cut into blocks of bounded size for that, and every two blocks of a band meet in a task.

Every link is confirmed on the full shingle sets. At the similarity asked for, a pair meets in no band with
a probability of (1 - threshold ** ROWS) ** BANDS, under 3 in 100,000 for 0.85, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .stored import keep
from .words import LOWER, mix, pieces, split, windows, within

BANDS, ROWS = 28, 7
HASHES = BANDS * ROWS // 2
#: 64-bit words of the sketch, which has one bit for each signature value.
SKETCH = -(-BANDS * ROWS // 64)
#: Shingles in a block of a band's members, about.
BLOCK = 500_000

_DRAWN = np.random.default_rng(8)
_TIMES, _PLUS = (_DRAWN.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1) for _ in range(2))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' distinct shingles, and where each text's begin.

    A text of fewer words than `size` has one shingle, all its words; one without words has none.
    """
    words = split(texts, fold=LOWER)
    hashes, count = words.hashes(), words.count
    at = within(words, size)
    found, text = windows(hashes, size)[at], words.text[at]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.array([windows(hashes[words.first[i] : words.first[i + 1]], count[i])[0] for i in short], np.uint64)
        found, text = np.append(found, whole), np.append(text, short)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Least and greatest value of each hash function over each text's shingles; every text has some."""
    out = np.empty((len(at) - 1, 2 * HASHES), np.uint32)
    low = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    for i in range(HASHES):
        hashed = low * _TIMES[i] + _PLUS[i]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        out[:, 2 * i] = np.minimum.reduceat(hashed, at[:-1])
        out[:, 2 * i + 1] = np.maximum.reduceat(hashed, at[:-1])
    return out


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found, at = shingles(batch.column("text"), size)
        n, some = np.diff(at), np.flatnonzero(np.diff(at))
        content, bands, sketch = np.zeros((len(n), 2), np.int64), np.zeros((len(n), BANDS), np.int64), np.zeros((len(n), SKETCH), np.int64)
        if len(some):
            starts = at[some]
            content[some, 0] = np.add.reduceat(found, starts).view(np.int64)
            content[some, 1] = np.add.reduceat(mix(found), starts).view(np.int64)
            signature = signatures(found, np.append(starts, len(found)))
            banded = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))  # so that keys differ between bands
            for row in range(ROWS):
                banded = mix(banded * np.uint64(31) + signature[:, row * BANDS : (row + 1) * BANDS])
            bands[some] = banded.view(np.int64)
            bits = np.zeros((len(some), SKETCH * 64), np.uint8)
            bits[:, : signature.shape[1]] = (mix(signature.astype(np.uint64)) >> np.uint64(17)) & np.uint64(1)
            sketch[some] = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (content, bands, sketch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n.astype(np.int64)), *lists], ["doc_id", "n_shingles", "content", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found, at = shingles(batch.column("text"), size)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found.view(np.int64)))], ["id", "shingles"])


def _sets_of(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """`id` and its `shingles` of each document in `ids` (column id)."""
    found = docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return keep(found.mapInArrow(lambda x: _sets(x, size), "id long, shingles array<long>").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, size)
    one, other = (sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}")) for end in "ab")
    both = pairs.join(one, "a").join(other, "b")
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return both.where(100 * shared >= percent * (total - shared)).select("a", "b")


def _across(table: pa.Table, percent: int) -> pa.Table:
    """Links between the components of a band's members: for each member, one to each component that it reaches."""
    table = table.combine_chunks()
    ids, of, main = (table.column(c).to_numpy() for c in ("a", "of", "main"))
    lists = table.column("shingles").chunk(0)
    at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    _, number = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    n, here, a, b = np.diff(at), np.zeros(len(number) + 1, bool), [], []
    for x in np.flatnonzero(of != main):
        own = number[at[x] : at[x + 1]]
        here[own] = True
        shared = np.add.reduceat(here[number], at[:-1], dtype=np.int64)
        here[own] = False
        linked = np.flatnonzero((100 * shared >= percent * (n + n[x] - shared)) & (of != of[x]))
        linked = linked[np.unique(of[linked], return_index=True)[1]]
        a += [ids[x]] * len(linked)
        b += ids[linked].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _differing(one: str, other: str) -> Column:
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(1, SKETCH)), F.bit_count(F.col(one)[0].bitwiseXOR(F.col(other)[0])))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of each document.

    Documents are linked when their sets of `shingle` lower-cased words share `percent` percent of their
    union. component_id is the smallest doc_id reachable by links, and kept marks the document that has it.
    Texts without words, and null ones, link with nothing. Rows that share a doc_id are one document; if their
    texts differ, its links are checked on one of them. Rows without a doc_id come back unlinked: their
    component_id is null, and they are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = keep(docs.mapInArrow(lambda x: _signed(x, shingle), "doc_id long, n_shingles long, content array<long>, bands array<long>, sketch array<long>"))
    some = signed.where("n_shingles > 0 and doc_id is not null")
    first = some.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("a"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
    classes = keep(first.select("a", "n_shingles", "bands", "sketch"))

    # Most bands hold one class. So only numbers are shuffled until it is known which ones meet.
    bands = classes.select(F.explode("bands").alias("key"), "a")
    crowded = keep(bands.groupBy("key").agg(F.count("*").alias("n"), F.min("a").alias("first")).where("n > 1").select("key", "first"))
    met = keep(bands.join(crowded, "key"))
    bits = BANDS * ROWS
    agree = (1 + percent / 100) / 2
    #: Four standard deviations of the bits that differ at the similarity asked for.
    most = int(bits * (1 - agree) + 4 * (bits * agree * (1 - agree)) ** 0.5)
    alike = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)

    sketched = classes.select("a", "n_shingles", "sketch")
    near = met.where("a != first").select("a", F.col("first").alias("b")).distinct().join(sketched, "a").join(sketched.toDF("b", "m", "near"), "b")
    near = near.where(alike(F.col("n_shingles"), F.col("m"))).withColumn("differ", _differing("sketch", "near")).where(F.col("differ") <= most)
    pairs = keep(near.groupBy("a").agg(F.min_by("b", F.struct("differ", "b")).alias("b")))
    links = keep(_confirmed(pairs, docs, shingle, percent))
    joined = components(links)

    named = met.select("key", "a").join(joined.withColumnRenamed("id", "a"), "a", "left").withColumn("of", F.coalesce("component_id", "a"))
    named = keep(named.select("key", "a", "of").join(classes.select("a", "n_shingles"), "a"))
    mixed = named.groupBy("key").agg(F.min("of").alias("least"), F.max("of").alias("most"), F.mode("of", True).alias("main"), F.sum("n_shingles").alias("load"), *(F.bit_xor(F.xxhash64("a", F.lit(i))).alias(f"members{i}") for i in (1, 2)))
    # Bands with the same members, as copies have many, are compared once.
    mixed = mixed.where("least != most").dropDuplicates(["load", "members1", "members2"]).select("key", "main", F.ceil(F.col("load") / BLOCK).cast("int").alias("blocks"))
    member = named.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("a"), "blocks").cast("int"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = keep(member.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "a", "of", "main"))
    sets = _sets_of(member.select(F.col("a").alias("id")), docs, shingle).withColumnRenamed("id", "a")
    rest = member.join(sets, "a").groupBy("key", "i", "j").applyInArrow(lambda x: _across(x, percent), "a long, b long")
    links = links.union(keep(rest))

    copies = some.join(first.select("content", "n_shingles", F.col("a").alias("b")), ["content", "n_shingles"]).select(F.col("doc_id").alias("a"), "b")
    joined = components(links.union(copies))
    out = signed.select("doc_id", "n_shingles").join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
