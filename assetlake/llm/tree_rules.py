"""Quality rules learned as gradient-boosted trees over document statistics.

Trees are complete, so a model is three arrays: the feature and threshold of every inner node and the value
of every leaf, and all documents of a batch go down a level at a time. Features with a direction in MONOTONE
can only raise or only lower a score: a split that breaks it is no candidate, and the values below a split
stay on their side of the middle of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACE, mix, pieces, split, windows, within

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LINE_END = np.zeros(256, bool)
LINE_END[0x0A] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share", "mark_share", "distinct_share"]
#: 1: more of it never lowers the score, -1: never raises it, 0: free.
MONOTONE = np.array([0, 0, -1, -1, -1, -1, 0, 0, 0])
#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 8


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])


def _again(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether an earlier one of its text equals it, and whether any other one does."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[order], other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, other


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and FEATURES of each text, a row each. Texts without words have all zero."""
    words, n = split(texts), len(texts)
    data, at, count = words.data, words.text_at, words.count
    visible = ~SPACE[data]
    chars = _sums(visible & ((data & 0xC0) != 0x80), at)
    symbols = _sums(SYMBOLS[data], at)

    lines = split(texts, LINE_END)
    filled = np.concatenate([[0], np.cumsum(visible, dtype=np.int64)])
    some = filled[lines.end] > filled[lines.start]
    text = lines.text[some]
    repeated = np.bincount(text[_again(text, lines.hashes()[some])[0]], minlength=n)

    hashes, starts = words.hashes(), within(words, WINDOW)
    twice = starts[_again(words.text[starts], windows(hashes, WINDOW)[starts])[1]]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + WINDOW, -1)
    within_repeats = _sums(np.cumsum(depth)[:-1] > 0, words.first)
    distinct = count - np.bincount(words.text[_again(words.text, hashes)[0]], minlength=n)

    upper, digit = (_sums((data >= ord(a)) & (data <= ord(b)), at) for a, b in ("AZ", "09"))
    marks = _sums(visible & (data < 0x30) | (data == ord("|")), at)
    share = lambda x, of: x / np.maximum(of, 1)
    counts = np.stack([count, chars, symbols, repeated, within_repeats], axis=1)
    features = np.stack([np.log1p(count), share(chars, count), share(symbols, chars), share(repeated, np.bincount(text, minlength=n)), share(within_repeats, count), share(upper, chars), share(digit, chars), share(marks, chars), share(distinct, count)], axis=1)
    return counts, features


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    above: np.ndarray  # trees x inner nodes: documents with more go right
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, row = np.zeros(len(x)), np.arange(len(x))
        for feature, above, value in zip(self.feature, self.above, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > above[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, weight: np.ndarray | None = None, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, ridge: float = 1.0) -> Trees:
    """Boosted trees for the logistic loss, on histograms of at most `bins` quantiles of each feature.

    Rows count by `weight`, in proportion to its mean.
    """
    weight = np.ones(len(y)) if weight is None or not len(y) else weight / weight.mean()
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.zeros(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = weight * (y - p), weight * p * (1 - p), np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            here = node == i
            low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = low[i], high[i]
            gain = 1e-9
            for f, e in enumerate(edges):
                g, h = (np.cumsum(np.bincount(binned[here, f], w[here], len(e) + 1)) for w in (slope, bend))
                left, right = (np.clip(a / (b + ridge), low[i], high[i]) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                worth = left * g[:-1] - left**2 * (h[:-1] + ridge) / 2 + right * (g[-1] - g[:-1]) - right**2 * (h[-1] - h[:-1] + ridge) / 2
                whole = np.clip(g[-1] / (h[-1] + ridge), low[i], high[i])
                worth = np.where(monotone[f] * (right - left) >= 0, worth - whole * g[-1] + whole**2 * (h[-1] + ridge) / 2, -np.inf)
                if len(worth) and worth.max() > gain:
                    best = int(worth.argmax())
                    gain, out.feature[t, i], out.above[t, i] = worth[best], f, e[best]
                    middle = (left[best] + right[best]) / 2
                    bounds = [low[i], high[i]] * 2 if not monotone[f] else [low[i], middle, middle, high[i]] if monotone[f] > 0 else [middle, high[i], low[i], middle]
                    (low[2 * i + 1], high[2 * i + 1]), (low[2 * i + 2], high[2 * i + 2]) = bounds[:2], bounds[2:]
            node[here] = 2 * i + 1 + (x[here, out.feature[t, i]] > out.above[t, i])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        out.value[t] = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        total += out.value[t][leaf]
    return out


def learned(sample: DataFrame) -> Trees:
    """Trees fitted to the texts and labels of a bounded sample; only their statistics reach the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = statistics(batch.column("text"))[1]
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), batch.column("weight"), rows], ["doc_id", "label", "weight", "x"])

    rows = sample.select("doc_id", "label", "weight", "text").mapInArrow(features, "doc_id long, label int, weight double, x array<double>").toPandas().sort_values("doc_id")
    x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["label"].to_numpy(float), MONOTONE, rows["weight"].to_numpy(float))


def judged(docs: DataFrame, trees: Trees, least_words: int = 20, most_repeated: int = 30, threshold: float = 0.5) -> DataFrame:
    """`doc_id`, COUNTS, `base_failed`, `score` and `kept` of each document.

    Documents of fewer than `least_words` words, or with more than `most_repeated` percent of them in repeated
    windows, fail the base rules whatever their score. Null texts count as empty. Without any labelled
    document every score is 0.5, which is kept.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts, features = statistics(batch.column("text"))
            columns = [batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(trees.score(features))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
