"""Words of a batch of texts, found and hashed with numpy over the UTF-8 bytes.

A word is a longest run of bytes that are no separators; by default those are the space and the
control characters from tab to carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: A random odd-looking value for each byte, so that sums over bytes spread over all 64 bits.
_BYTE = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... size-1 modulo 2 ** 64."""
    out = np.ones(size, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def _powers_for(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of each range of `values`, whatever its place: equal ranges get equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_for(base, len(values)), out=sums[1:])
    back = _powers_for(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts, one after the other
    text_at: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # where each word begins in data
    end: np.ndarray
    first: np.ndarray  # number of each text's first word, and the number of all words

    @property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def hashes(self, block: int = 1 << 20) -> np.ndarray:
        """Hash of each word, worked out for about `block` bytes at a time, as it takes many times their memory."""
        out, at = np.empty(len(self.start), np.uint64), 0
        while at < len(out):
            begin = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, begin + block, "right")))
            out[at:stop] = _ranges(_BYTE[self.data[begin : self.end[stop - 1]]], self.start[at:stop] - begin, self.end[at:stop] - begin, _BASE)
            at = stop
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each begins."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    at = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def split(texts: pa.Array, separators: np.ndarray = SPACE, fold: np.ndarray | None = None) -> Words:
    """Words of each text; `fold` maps each byte first, as LOWER does."""
    data, at = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)  # a word may not go on across the place
    edge[at] = True
    begins = inside & edge[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    start = np.flatnonzero(begins)
    return Words(data, at, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def hash_ranges(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from `start` up to `end`."""
    return _ranges(hashes, start, end, 0xD6E8FEB86659FD93)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` values from each place on; empty when there are fewer values."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return hash_ranges(hashes, start, start + size)


def within(words: Words, size: int) -> np.ndarray:
    """Number of each word from which `size` words of the same text follow, itself included."""
    start = np.arange(max(0, len(words.start) - size + 1))
    return start[words.text[start] == words.text[start + size - 1]]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows so that each holds about `limit` bytes of text: numpy needs a multiple of that."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        upto, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(upto):
            stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
