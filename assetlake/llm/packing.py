"""Documents cut and packed into token sequences of one length by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest. All pieces are counted by length. The plan
measures a sequence in UNITS units; short pieces of equal length share their units in bundles, so that little is
lost to rounding. A pattern says how many pieces of each length share a sequence. The linear program that
needs the fewest sequences starts with patterns of one length each; a knapsack over the current prices finds
the pattern that improves it most, until none does. Patterns are used as often as the solution says, rounded
down, and the few pieces left are packed longest first. The plan holds lengths and counts only, so the driver's
part doesn't grow with the corpus. Pieces find their pattern by their rank among those of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranks import ranked
from .stored import keep
from .words import pieces, split

#: Parts of a sequence that patterns reckon in.
UNITS = 128
#: A bundle is at most this part of a sequence.
BUNDLED = 4
#: Distinct words whose tokens a Python worker keeps.
CACHED = 1_000_000
#: A solution is taken when it needs at most this share more than any could: by its volume, or by its prices.
ENOUGH = 5e-3


class WordTokens:
    """Token ids of texts, each distinct word encoded once: white space always parts tokens of this vocabulary."""

    #: Letters and then signs: each of the two runs is one unit of the vocabulary's model.
    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?*#$%&|\"()=-]*)")

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [x for x in range(256) if x not in plain]
        self.letters = {x: chr(x) for x in plain} | {x: chr(256 + i) for i, x in enumerate(rest)}
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def _unit(self, text: str) -> list[int]:
        mapped = text if text.isascii() else "".join(map(self.letters.__getitem__, text.encode()))
        return [x.id for x in self.tokenizer.model.tokenize(mapped)] if text else []

    def encode_word(self, word: str) -> list[int]:
        if plain := self.PLAIN.fullmatch(word):
            return self._unit(plain[1].lower()) + self._unit(plain[2])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and where each text's begin."""
        words = split(texts)
        code, distinct = pd.factorize(words.hashes())
        if len(self.known) > CACHED:
            self.clear()
        at = np.array([self.known.get(x, -1) for x in distinct.tolist()], np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            place = np.empty(len(distinct), np.int64)
            place[code[::-1]] = np.arange(len(code))[::-1]
            found = [self.encode_word(words.data[words.start[i] : words.end[i]].tobytes().decode()) for i in place[new]]
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(distinct[new].tolist(), at[new].tolist(), strict=True))
            self.ids = [np.concatenate([*self.ids, np.array([x for ids in found for x in ids], np.uint32)])]
            self.sizes = [np.concatenate([*self.sizes, np.array([len(ids) for ids in found], np.int64)])]
        begins = np.concatenate([[0], np.cumsum(self.sizes[0])])
        sizes, first = self.sizes[0][at][code], begins[at][code]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[0][np.repeat(first - upto[:-1], sizes) + np.arange(upto[-1])], upto[words.first]


_TOKENS: dict[int, WordTokens] = {}


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokens = _TOKENS.setdefault(zlib.crc32(vocabulary.encode()), None) or WordTokens(vocabulary)
    _TOKENS[zlib.crc32(vocabulary.encode())] = tokens
    for batch in pieces(batches):
        ids, at = tokens.encode(batch.column("text"))
        rows = []
        for row in range(len(batch)):
            own = np.append(ids[at[row] : at[row + 1]], np.uint32(end_id)).astype("<u4")
            for start in range(0, len(own), length):
                piece = own[start : start + length]
                rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(own), piece if with_ids else None))
        row, *columns, kept = zip(*rows, strict=True)
        columns = [batch.column("doc_id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in columns)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pieces, repeats allowed, that fit into `room`. Sizes ascend."""
    value, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    price = np.full(room + 1, -np.inf)  # from the greatest size to 1, as value runs from 0
    price[room - sizes] = prices
    for space in range(1, room + 1):
        worth = value[:space] + price[room - space : room]
        best = int(worth.argmax())
        value[space] = value[space - 1]
        if worth[best] > value[space] + 1e-12:
            value[space], choice[space] = worth[best], space - best
    number = np.searchsorted(sizes, choice)
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        pattern[number[space]] += choice[space] > 0
        space -= max(1, choice[space])
    return float(value[room]), pattern


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Patterns, as pieces of each size, and how often to use each; sizes ascend, and all demand is met."""
    n = len(sizes)
    patterns = np.diag(room // sizes)
    inverse = np.diag(1.0 / (room // sizes))
    used = inverse @ demand
    enough = (1 + ENOUGH) * (sizes @ demand) / room
    for _ in range(50 * n):
        if used.sum() <= enough:
            break
        value, new = _best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + ENOUGH:
            break
        enters = inverse @ new
        limits = np.where(enters > 1e-9, used / np.where(enters > 1e-9, enters, 1), np.inf)
        out = int(np.argmin(limits))
        patterns[:, out] = new
        pivot = inverse[out] / enters[out]
        inverse -= np.outer(enters, pivot)
        inverse[out] = pivot
        used = np.maximum(used - enters * limits[out], 0)
        used[out] = limits[out]
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, times in zip(patterns.T, used, strict=True):
        some = pattern > 0
        if times := min(int(times + 1e-6), int((left[some] // pattern[some]).min())):
            plan.append((times, pattern.copy()))
            left -= times * pattern
    while left.any():
        pattern, space = np.zeros(n, np.int64), room
        for i in range(n - 1, -1, -1):
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        some = pattern > 0
        times = int((left[some] // pattern[some]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


class Places:
    """The sequence of each piece, by its length and its rank among the pieces of that length.

    `counts` holds the number of pieces of each length from 0 to that of a sequence. Pieces of one length are
    bundled; as many as fit beside full bundles, and those left over, stand alone. Each bundle is one item of a
    size in units.
    """

    def __init__(self, counts: np.ndarray) -> None:
        length = len(counts) - 1
        unit, tokens = max(1, length // UNITS), np.maximum(np.arange(len(counts)), 1)
        room = length // unit
        self.each = 2 ** np.floor(np.log2(np.clip(length // BUNDLED // tokens, 1, unit))).astype(np.int64)
        fit = length // (self.each * tokens)
        alone = (length - fit * self.each * tokens) // (-(-tokens // unit) * unit)
        self.bundled = counts * fit // (fit * self.each + alone) * self.each
        self.sizes = [np.minimum(-(-tokens * n // unit), room) for n in (self.each, 1)]
        items = [self.bundled // self.each, counts - self.bundled]
        order = np.argsort(np.concatenate(self.sizes), kind="stable")
        size, number = np.concatenate(self.sizes)[order], np.concatenate(items)[order]
        before = np.cumsum(number) - number
        first = np.empty(len(order), np.int64)  # number of each kind's first item among all of its size
        first[order] = before - before[np.searchsorted(size, size)]
        self.first = np.split(first, 2)

        demand = np.bincount(size, number, room + 1).astype(np.int64)
        sizes = np.flatnonzero(demand)
        slots: list[tuple[int, int, int, int]] = []  # size, first item, first sequence, items of the size in a sequence
        placed, sequences = np.zeros(len(sizes), np.int64), 0
        for times, pattern in cutting_plan(sizes, demand[sizes], room) if len(sizes) else []:
            slots += [(int(sizes[i]), int(placed[i]), sequences, int(pattern[i])) for i in np.flatnonzero(pattern)]
            placed += times * pattern
            sequences += times
        self.slots, self.sequences = np.array(sorted(slots), np.int64).reshape(-1, 4), sequences

    def sequence(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        whole = rank < self.bundled[length]
        size = np.where(whole, self.sizes[0][length], self.sizes[1][length])
        item = np.where(whole, self.first[0][length] + rank // self.each[length], self.first[1][length] + rank - self.bundled[length])
        keys = self.slots[:, 0] * (1 << 44) + self.slots[:, 1]
        _, first, base, each = self.slots[np.searchsorted(keys, size * (1 << 44) + item, "right") - 1].T
        return base + (item - first) // each


def packed(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pieces of documents with their place: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset`.

    A document is the ids of its text and `end_id`; null and empty texts have that one id. `tokenizer` is the
    file of a vocabulary whose tokens never cross white space, by default word_bpe_49k.json in TOKENIZER_DIR.
    `with_ids` adds the pieces' `ids`. Repeated rows and null ids are packed like any other. An empty table
    gives an empty one.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _cut(x, vocabulary, length, end_id, with_ids), schema)
    cut = keep(cut)
    found = cut.groupBy("length").count().toPandas()
    places = Places(np.bincount(found["length"].to_numpy(np.int64), found["count"], length + 1).astype(np.int64))

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(places.sequence(size.to_numpy(), rank.to_numpy()))

    ranks = ranked(cut, ["length"], F.struct("doc_id", "start", "ids_crc32"))
    before = Window.partitionBy("sequence_id").orderBy("rank", "length").rowsBetween(Window.unboundedPreceding, -1)
    out = ranks.withColumn("sequence_id", sequence("length", "rank")).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return out.drop("rank")
