"""Removal of passages that an earlier document has, found by seed and extend.

Seeds are winnowed anchors: of every `window` words in a row, the run of SEED words with the least hash. A
passage that two documents share thus has the same anchors in both. An anchor stands for the windows that
chose it, and these reach out from it both ways.

1. The whole reach of an anchor is hashed. Where an earlier document has the same reach, the repeat
   covers it, and only the first document with each reach goes on.
2. Where an anchor is left with different reaches, a repeat ends somewhere inside. The reaches are extended
   from the anchor window by window, and each window is held against the first document that has it.
3. The covered windows of a document join to maximal repeats, and their words go.

Both steps keep the least doc_id of equal hashes, aggregated before the shuffle. No two documents are paired,
so a passage may occur in any share of them. Equality is that of two 64-bit hashes, of the seed and of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import keep
from .words import Words, hash_ranges, mix, pieces, split, windows, within

#: Words in a seed; at most the window.
SEED = 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of `width` values from each place on; the first of equal ones."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        have += step
    return at


def _anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, seed hashes, the first word of each window, and the place of the anchor that it chose."""
    hashes = words.hashes()
    seed = min(SEED, window)
    seeds, starts = windows(hashes, seed), within(words, window)
    return hashes, seeds, starts, _least(seeds, window - seed + 1)[starts] if len(starts) else starts


def _reaches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = split(batch.column("text"))
        hashes, seeds, starts, anchor = _anchored(words, window)
        text = words.text[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        first, last, anchor, text = starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else at, anchor[at], text[at]
        reach = _hash_between(hashes, first, last + window, anchor - first)
        columns = [batch.column("doc_id").take(pa.array(text)), batch.column("content").take(pa.array(text)), *(pa.array(x.astype(np.int64)) for x in (first - words.first[text], last - words.first[text])), *(pa.array(x.view(np.int64)) for x in (seeds[anchor], reach))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "first", "last", "seed", "reach"])


def _hash_between(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hash of the words of each range and of the anchor's place in it."""
    return mix(hash_ranges(hashes, start, end) + place.astype(np.uint64))


def _extended(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the reaches that are listed in `open` by their first window."""
    for batch in pieces(batches):
        words = split(batch.column("text"))
        hashes, seeds, starts, anchor = _anchored(words, window)
        text = words.text[starts]
        lists = batch.column("open")
        wanted = np.zeros(len(hashes) + 1, np.int64)
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        begin = words.first[row] + lists.flatten().field("first").to_numpy()
        stop = words.first[row] + lists.flatten().field("last").to_numpy() + 1
        np.add.at(wanted, begin, 1)
        np.add.at(wanted, stop, -1)
        chosen = np.cumsum(wanted)[starts] > 0
        starts, anchor, text = starts[chosen], anchor[chosen], text[chosen]
        whole = _hash_between(hashes, starts, starts + window, anchor - starts)
        columns = [batch.column("doc_id").take(pa.array(text)), batch.column("content").take(pa.array(text)), pa.array(starts - words.first[text]), pa.array(seeds[anchor].view(np.int64)), pa.array(whole.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "first", "seed", "whole"])


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text's words that no listed range of windows covers, joined by one space."""
    for batch in pieces(batches):
        words = split(batch.column("text"))
        lists = batch.column("covered")
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        depth = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(depth, words.first[row] + lists.flatten().field("first").to_numpy(), 1)
        np.add.at(depth, words.first[row] + lists.flatten().field("last").to_numpy() + window, -1)
        stay = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
        text = words.text[stay]
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.start[stay]] += 1
        inside[words.end[stay]] -= 1
        stays = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
        data = words.data.copy()
        gaps = words.end[stay[:-1][text[1:] == text[:-1]]]  # a separator follows every word but a text's last
        stays[gaps], data[gaps] = True, 0x20
        sizes = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[words.text_at]
        kept = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[stays])).cast(pa.string())
        left = np.bincount(text, minlength=len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.count.astype(np.int64)), pa.array((words.count - left).astype(np.int64)), kept], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and the remaining `text`, words joined by one space, of each document.

    A word goes if it lies in `window` consecutive words that also stand in a document of smaller doc_id, as
    the texts are given. Shorter texts lose nothing; null texts count as empty and come back so. Documents
    without a doc_id lose nothing and take nothing from others, and rows with the same doc_id don't either.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    some = docs.where("doc_id is not null and text is not null")
    reaches = keep(some.mapInArrow(lambda x: _reaches(x, window), "doc_id long, content long, first long, last long, seed long, reach long"))

    earliest = keep(reaches.groupBy("seed", "reach").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last_doc")))
    several = earliest.groupBy("seed").agg(F.min("source").alias("least"), F.max("source").alias("most")).where("least != most").select("seed", F.lit(True).alias("several"))
    wanted = earliest.join(several, "seed", "left").where("several or source != last_doc")
    met = reaches.join(wanted, ["seed", "reach"]).where("doc_id > source or several and doc_id = source")
    met = keep(met.select("doc_id", "content", "first", "last", (F.col("doc_id") > F.col("source")).alias("repeat")))
    covered = met.where("repeat").drop("repeat")

    open_ = met.where("not repeat").groupBy("doc_id", "content").agg(F.collect_list(F.struct("first", "last")).alias("open"))
    ends = keep(some.join(open_, ["doc_id", "content"]).mapInArrow(lambda x: _extended(x, window), "doc_id long, content long, first long, seed long, whole long"))
    earliest = ends.groupBy("seed", "whole").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last_doc")).where("source != last_doc")
    more = ends.join(earliest, ["seed", "whole"]).where("doc_id > source").select("doc_id", "content", "first", F.col("first").alias("last"))

    covered = covered.union(more).distinct().groupBy("doc_id", "content").agg(F.collect_list(F.struct("first", "last")).alias("covered"))
    return docs.join(covered, ["doc_id", "content"], "left").mapInArrow(lambda x: _without(x, window), "doc_id long, n_words long, n_removed long, text string")
