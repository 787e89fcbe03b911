"""Language identification by prediction by partial matching over bytes.

Each language has the counts of what byte follows every context of up to ORDER bytes. A byte costs its share
in the longest context known, or an escape and its cost in the next shorter one, down to all 256 bytes alike;
the escape weighs as much as there are distinct followers. The language that codes a text shortest is its own.

The counts are frozen, so costs are worked out once for every context that any language knows, with shorter
contexts standing in for unknown ones. A text's code length is then a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, pieces, text_bytes

ORDER = 3
#: Contexts of full length that occur less often are left to shorter ones.
SELDOM = 4
#: Characters of a text that count as one in the sample.
LONGEST = 10_000


@dataclass
class Model:
    languages: list[str]
    byte: np.ndarray  # class of each byte; bytes that no sample has share class 0
    steps: list[np.ndarray]  # for each length, context x next earlier byte class -> longer context
    cost: np.ndarray  # context x byte class x language, in bits

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text under each language."""
        data, at = text_bytes(texts)
        coded = self.byte[LOWER[data]]
        context = np.zeros(len(coded), np.int32)
        position = np.arange(len(coded)) - np.repeat(at[:-1], np.diff(at))
        for back, step in enumerate(self.steps, 1):
            earlier = np.full(len(coded), self.byte[0x20], coded.dtype)  # a text begins as if after spaces
            earlier[back:] = np.where(position[back:] >= back, coded[:-back] if back < len(coded) else coded[:0], self.byte[0x20])
            context = step[context, earlier]
        bits = np.zeros((len(at), len(self.languages)))
        for i in range(len(self.languages)):
            costs = np.concatenate([[0.0], np.cumsum(self.cost[i][context, coded], dtype=np.float64)])
            bits[:-1, i] = np.diff(costs[at])
        return bits[:-1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of ORDER + 1 bytes occurs, by language; texts begin after spaces."""
    for batch in pieces(batches, limit=1 << 20):
        data, at = text_bytes(batch.column("text"))
        data = LOWER[data].astype(np.int64)
        position = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
        code = data.copy()
        for back in range(1, ORDER + 1):
            earlier = np.full(len(data), 0x20)
            earlier[back:] = np.where(position[back:] >= back, data[:-back] if back < len(data) else data[:0], 0x20)
            code |= earlier << 8 * back
        language = batch.column("lang").dictionary_encode()
        row = np.repeat(language.indices.to_numpy(), np.diff(at))
        keys, n = np.unique(row.astype(np.int64) << 40 | code, return_counts=True)
        yield pa.RecordBatch.from_arrays([language.dictionary.take(pa.array(keys >> 40)), pa.array(keys & (1 << 40) - 1), pa.array(n)], ["lang", "run", "n"])


def learned(docs: DataFrame, each: int = 400, seed: int = 10) -> Model | None:
    """A model of the languages in `lang`, from the text of about `each` documents of each; None without any.

    A seeded hash of the text draws them, and copies count once. A language with fewer has all of them. Longer
    texts count as several of LONGEST characters. Null texts and languages teach nothing.
    """
    part = lambda i: F.substring("text", i * LONGEST + 1, F.lit(LONGEST))
    parts = F.when(F.length("text") <= LONGEST, F.array("text")).otherwise(F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / LONGEST).cast("int")), part))
    known = docs.where("lang is not null and text != ''").select("lang", F.explode(parts).alias("text"))
    known = known.select("lang", "text", F.xxhash64("text", F.lit(seed)).alias("drawn"))
    texts = known.groupBy("lang").agg(F.approx_count_distinct("drawn").alias("n"))
    share = F.pmod("drawn", F.lit(1 << 31)) / (1 << 31)
    sample = known.join(F.broadcast(texts), "lang").where(share * F.col("n") <= each).dropDuplicates(["lang", "drawn"])
    # The sample is small, whatever the number of partitions, and counts of few parts are few.
    runs = sample.select("lang", "text").coalesce(4).mapInArrow(_counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    return _model(runs["lang"].to_numpy(), runs["run"].to_numpy(), runs["n"].to_numpy()) if len(runs) else None


def _model(lang: np.ndarray, run: np.ndarray, n: np.ndarray) -> Model:
    languages, of = np.unique(lang.astype(str), return_inverse=True)
    seen = np.unique(np.concatenate([run >> 8 * i & 255 for i in range(ORDER + 1)] + [[0x20]]))
    byte = np.zeros(256, np.int16)
    byte[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    classes = [byte[run >> 8 * i & 255].astype(np.int64) for i in range(ORDER + 1)]

    cost = np.full((len(languages), 1, width), 1 / 256)
    context, steps = np.zeros(len(run), np.int64), []
    cost = _shares(cost, context, classes[0], of, n)
    for length in range(1, ORDER + 1):
        key = context * width + classes[length]
        often = np.bincount(key, n, len(cost[0]) * width)
        known = np.flatnonzero(often >= (SELDOM if length == ORDER else 1))
        shorter = len(cost[0])  # unknown contexts keep the shorter one's number
        step = np.repeat(np.arange(shorter, dtype=np.int32)[:, None], width, axis=1)
        step.ravel()[known] = shorter + np.arange(len(known))
        steps.append(step)
        context = step.ravel()[key].astype(np.int64)
        longer = _shares(np.concatenate([cost, cost[:, known // width]], axis=1), context, classes[0], of, np.where(context >= shorter, n, 0))
        cost = longer
    return Model(languages.tolist(), byte, steps, -np.log2(cost).astype(np.float32))


def _shares(shorter: np.ndarray, context: np.ndarray, symbol: np.ndarray, of: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability of each byte in each context, from the counts there and the probabilities one byte shorter."""
    out = shorter.copy()
    for i in range(len(shorter)):
        own = of == i
        counts = np.bincount(context[own] * shorter.shape[2] + symbol[own], n[own], shorter[i].size).reshape(shorter[i].shape)
        total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        escaped = shorter[i] * distinct
        out[i] = np.where(total > 0, np.where(counts > 0, counts, escaped) / np.maximum(total + distinct, 1), shorter[i])
    return out


def identified(docs: DataFrame, model: Model | None, unknown: str = "und") -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of each document.

    The score is the language's share when each has the probability of its code. Texts that are null or have
    no letter, and all texts without a model, are `unknown` with score 0. Of equal languages the first wins.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            bits = model.lengths(batch.column("text"))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.languages).take(pa.array(best)), pa.array(score), batch.column("letters")], ["doc_id", "lang_pred", "score", "letters"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return docs.select("doc_id", F.lit(unknown).alias("lang_pred"), F.lit(0.0).alias("score"))
    out = docs.mapInArrow(identify, "doc_id long, lang_pred string, score double, letters boolean")
    return out.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(unknown).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
