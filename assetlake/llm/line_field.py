"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are statistics of the line and of its two neighbours, and
the label of the line before. Forward-backward gives each line's probability of being good, and a document's
quality is their mean weighted by length. The lines of all documents of a batch are worked through side by
side, the first lines first, so a long document costs steps but no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tree_rules import LINE_END, SYMBOLS, _again, _sums
from .words import SPACE, pieces, split

STATISTICS = 9


@dataclass
class Lines:
    x: np.ndarray  # line x statistics of the line, of the one before and of the one after
    length: np.ndarray  # visible bytes
    first: np.ndarray  # number of each text's first line, and the number of all lines


def lines_of(texts: pa.Array) -> Lines:
    """The lines of each text that have a visible character."""
    lines, words = split(texts, LINE_END), split(texts)
    data, count = lines.data, len(lines.start)
    at = np.stack([lines.start, lines.end], axis=1)
    span = lambda flags: (c := np.concatenate([[0], np.cumsum(flags, dtype=np.int64)]))[at[:, 1]] - c[at[:, 0]]
    length = span(~SPACE[data])
    hashes = words.hashes()
    line = np.searchsorted(lines.start, words.start, "right") - 1
    n = np.bincount(line, minlength=count)
    repeated = np.bincount(line[_again(line, hashes)[0]], minlength=count)
    earlier = np.bincount(line[_again(words.text, hashes)[0]], minlength=count)
    share = lambda x, of: x / np.maximum(of, 1)
    upper, digit = (span((data >= ord(a)) & (data <= ord(b))) for a, b in ("AZ", "09"))
    x = np.stack([share(span(SYMBOLS[data]), length), share(span(data == ord("!")), length), share(upper, length), share(digit, length), share(repeated, n), share(earlier, n), np.minimum(share(length, n), 30) / 10, np.log1p(n) / 5, _again(lines.text, lines.hashes())[0]], axis=1)
    some = length > 0
    x, text = x[some], lines.text[some]
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = x[:-1][same], x[1:][same]
    return Lines(np.concatenate([x, before, after, np.ones((len(x), 1))], axis=1), length[some], np.searchsorted(text, np.arange(len(texts) + 1)))


@dataclass
class Field:
    weight: np.ndarray  # of each statistic, for a good line
    chain: np.ndarray  # label of a line x label of the next

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line's two labels, and the expected number of each transition."""
        odds = np.clip(lines.x @ self.weight, -30, 30)
        emitted = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=1)
        step, count = np.exp(self.chain), np.diff(lines.first)
        order = np.argsort(-count, kind="stable")
        begin, active = lines.first[:-1][order], np.searchsorted(-count[order], -np.arange(count.max(initial=0)), "left")
        forward, scale, backward = np.zeros_like(emitted), np.ones(len(odds)), np.ones_like(emitted)
        for t, n in enumerate(active):
            here = begin[:n] + t
            value = emitted[here] if t == 0 else (forward[here - 1] @ step) * emitted[here]
            scale[here] = value.sum(axis=1)
            forward[here] = value / scale[here, None]
        moves = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            here = begin[: active[t]] + t
            later = emitted[here] * backward[here] / scale[here, None]
            backward[here - 1] = later @ step.T
            moves += step * (forward[here - 1].T @ later)
        return forward * backward, moves


def fit(lines: Lines, good: np.ndarray, steps: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> Field:
    """A field that makes the label of each text's lines, all as `good` says of the text, most likely."""
    label = np.repeat(good, np.diff(lines.first))
    truth = np.zeros((2, 2))
    for value in (0, 1):
        truth[value, value] = np.maximum(np.diff(lines.first) - 1, 0)[good == value].sum()
    theta, mean, square = (np.zeros(lines.x.shape[1] + 4) for _ in range(3))
    for i in range(1, steps + 1 if len(label) else 1):
        field = Field(theta[:-4], theta[-4:].reshape(2, 2))
        likely, moves = field.marginals(lines)
        slope = np.append(lines.x.T @ (label - likely[:, 1]), (truth - moves).ravel()) / len(label) - ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Field(theta[:-4], theta[-4:].reshape(2, 2))


def learned(sample: DataFrame) -> Field:
    """A field fitted to the texts and labels of a bounded sample; a text's lines all get its label."""
    rows = sample.select("doc_id", "label", "text").toArrow().sort_by("doc_id").combine_chunks()
    texts = pa.concat_arrays(rows.column("text").chunks) if len(rows) else pa.array([], pa.string())
    return fit(lines_of(texts), rows.column("label").to_numpy())


def scored(docs: DataFrame, field: Field) -> DataFrame:
    """`doc_id`, `n_lines`, `n_good` (lines likelier good than bad) and `score` from 0 to 1 of each document.

    Null texts and texts without a visible character have no lines and score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = lines_of(batch.column("text"))
            good = field.marginals(lines)[0][:, 1]
            text = np.repeat(np.arange(len(batch)), np.diff(lines.first))
            total, n = (np.bincount(text, w, len(batch)) for w in (lines.length * good, lines.length))
            columns = [np.diff(lines.first), np.bincount(text[good >= 0.5], minlength=len(batch)), np.clip(total / np.maximum(n, 1), 0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_lines", "n_good", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_lines long, n_good long, score double")
