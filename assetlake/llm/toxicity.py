"""Toxicity of texts from a recurrent network over overlapping windows of words.

A word enters as its own vector, if the sample had it often enough, and as the mean vector of its three-byte
pieces. Gated recurrent units read a window in both directions, attention weighs the words, and a logistic
output rates it. A document is as toxic as its worst window. As only documents are labelled, training
alternates: the network picks each document's worst window, and learns from these and from random windows of
harmless documents.

Words repeat, so what the gates make of a word is worked out once for each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER, Words, pieces, split

#: Words in a window, and from one window's first word to the next one's: half a window is whole in one wherever it lies.
WINDOW, STRIDE = 32, 16
UNITS, VECTOR, TRIPLES = 8, 8, 4096
#: Documents of the sample that must have a word for it to get a vector of its own.
OFTEN = 10

#: Steps of training in a round; small samples are gone through several times.
LEAST_STEPS = 40

#: What parts words here: all ASCII but letters.
NO_LETTER = np.zeros(256, bool)
NO_LETTER[:128] = True
NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False

sigmoid = lambda x: 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Inputs:
    word: np.ndarray  # number of each distinct word's own vector; 0 if it has none
    triples: np.ndarray  # numbers of the three-byte pieces of all distinct words
    at: np.ndarray  # where each distinct word's begin
    windows: np.ndarray  # window x WINDOW: distinct word, or -1 past the end of a text
    text: np.ndarray  # of each window


def inputs(words: Words, vocabulary: np.ndarray) -> Inputs:
    code, distinct = pd.factorize(words.hashes())
    code = code.astype(np.int32)
    place = np.zeros(len(distinct), np.int64)
    place[code[::-1]] = np.arange(len(code))[::-1]
    found = np.minimum(np.searchsorted(vocabulary, distinct), max(0, len(vocabulary) - 1))
    word = np.where(vocabulary[found] == distinct, found + 1, 0) if len(vocabulary) else np.zeros(len(distinct), np.int64)

    start, size = words.start[place], words.end[place] - words.start[place]
    at = np.concatenate([[0], np.cumsum(size)])
    byte = np.repeat(start - at[:-1], size) + np.arange(at[-1])
    padded = np.concatenate([[0], words.data, [0]]).astype(np.uint32)
    edge = np.zeros(at[-1], bool)
    edge[at[:-1]] = True
    before = np.where(edge, 0, padded[byte])
    edge[:] = False
    edge[at[1:] - 1] = True
    after = np.where(edge, 0, padded[byte + 2])
    triples = ((before * 31 + padded[byte + 1]) * np.uint32(0x9E3779B1) + after * np.uint32(0x85EBCA6B)) >> np.uint32(20)

    n = np.where(words.count > 0, np.maximum(-(-(words.count - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    first = words.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    each = first.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    inside = each < words.first[text + 1][:, None]
    return Inputs(word, triples.astype(np.int64), at, np.where(inside, code[np.minimum(each, np.int32(max(0, len(code) - 1)))] if len(code) else np.int32(0), np.int32(-1)), text)


def _summed(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """The values added up by row."""
    each = values.shape[1]
    at = (row[:, None] * each + np.arange(each)).ravel()
    return np.bincount(at, values.ravel(), rows * each).reshape(rows, each).astype(np.float32)


class Network:
    """Weights by name. Gates are in the order reset, update, candidate; the last axis of 2 is the direction."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 4) -> None:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.weights = {
            "words": normal(len(vocabulary) + 1, VECTOR, scale=0.3), "triples": normal(TRIPLES, VECTOR, scale=0.3),
            "into": normal(2, 2 * VECTOR, 3 * UNITS, scale=0.3), "bias": np.zeros((2, 3 * UNITS), np.float32), "again": normal(2, UNITS, 3 * UNITS, scale=0.3),
            "attend": normal(2 * UNITS, scale=0.3), "out": normal(2 * UNITS, scale=0.3), "level": np.zeros(1, np.float32),
        }

    def vectors(self, x: Inputs) -> np.ndarray:
        """Vector of each distinct word."""
        w = self.weights
        pieces_ = np.add.reduceat(w["triples"][x.triples], x.at[:-1]) / np.diff(x.at)[:, None] if len(x.word) else np.zeros((0, VECTOR))
        return np.concatenate([w["words"][x.word], pieces_], axis=1).astype(np.float32)

    def logits(self, vectors: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        w, u = self.weights, UNITS
        steps = np.ascontiguousarray(windows.T)
        there = (steps >= 0).astype(np.float32)
        states = np.zeros((2, WINDOW, len(windows), u), np.float32)
        for d in (0, 1):
            given = vectors @ w["into"][d] + w["bias"][d]
            gates_of, new_of = np.ascontiguousarray(given[:, : 2 * u]), np.ascontiguousarray(given[:, 2 * u :])
            to_gates, to_new = np.ascontiguousarray(w["again"][d][:, : 2 * u]), np.ascontiguousarray(w["again"][d][:, 2 * u :])
            state = np.zeros((len(windows), u), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                gates, y = sigmoid(gates_of.take(steps[t], axis=0, mode="wrap") + state @ to_gates), state @ to_new
                new = np.tanh(new_of.take(steps[t], axis=0, mode="wrap") + gates[:, :u] * y)
                if trace is not None:
                    trace.append((d, t, state, gates, new, y))
                state = state + there[t][:, None] * (1 - gates[:, u:]) * (new - state)
                states[d, t] = state
        heed = np.exp(np.clip(states[0] @ w["attend"][:u] + states[1] @ w["attend"][u:], -30, 30)) * there
        heed /= heed.sum(axis=0)
        if trace is not None:
            trace += [np.concatenate([*states], axis=2).transpose(1, 0, 2), heed.T]
        value = states[0] @ w["out"][:u] + states[1] @ w["out"][u:]
        return (heed * value).sum(axis=0) + w["level"]

    def slopes(self, x: Inputs, windows: np.ndarray, label: np.ndarray, weight: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """Gradient of the mean weighted logistic loss by back-propagation through time."""
        w, u, trace = self.weights, UNITS, []
        vectors = self.vectors(x)
        error = (weight * (sigmoid(self.logits(vectors, windows, trace)) - label) / len(label)).astype(np.float32)
        heed, states, there = trace.pop(), trace.pop(), (windows >= 0).astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        pooled = np.einsum("bt,btk->bk", heed, states)
        out["out"], out["level"] = error @ pooled, error.sum(keepdims=True)
        value = states @ w["out"]
        weighed = error[:, None] * heed * (value - (heed * value).sum(axis=1, keepdims=True))
        out["attend"] = np.einsum("bt,btk->k", weighed, states)
        back = error[:, None, None] * heed[:, :, None] * w["out"] + weighed[:, :, None] * w["attend"]
        to_words = []
        carried = np.zeros((len(windows), u), np.float32)
        for i, (d, t, state, gates, new, y) in enumerate(reversed(trace)):
            if i == WINDOW:
                carried = np.zeros_like(carried)
            total = carried + back[:, t, d * u : (d + 1) * u]
            here = total * there[:, t, None]
            reset, update = gates[:, :u], gates[:, u:]
            to_new = here * (1 - update) * (1 - new**2)
            to_gates = np.concatenate([to_new * y, here * (state - new)], axis=1) * gates * (1 - gates)
            to_y = np.concatenate([to_gates, to_new * reset], axis=1)
            to_x = np.concatenate([to_gates, to_new], axis=1)
            carried = total - here + here * update + to_y @ w["again"][d].T
            out["again"][d] += state.T @ to_y
            out["bias"][d] += to_x.sum(axis=0)
            out["into"][d] += vectors[windows[:, t]].T @ to_x
            to_words.append(to_x @ w["into"][d].T)
        order = np.concatenate([windows[:, t] for _, t, *_ in reversed(trace)])
        inside = order >= 0
        to_vectors = _summed(order[inside], np.concatenate(to_words)[inside], len(vectors))
        out["words"] = _summed(x.word, to_vectors[:, :VECTOR], len(w["words"]))
        size = np.diff(x.at)
        out["triples"] = _summed(x.triples, np.repeat(to_vectors[:, VECTOR:] / size[:, None], size, axis=0), TRIPLES)
        return out

    def ratings(self, x: Inputs, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each text is toxic, 0 without words, and that each window is."""
        vectors, each = self.vectors(x), np.zeros(len(x.windows), np.float32)
        for at in range(0, len(each), 2048):
            each[at : at + 2048] = sigmoid(self.logits(vectors, x.windows[at : at + 2048]))
        worst = np.zeros(texts, np.float32)
        np.maximum.at(worst, x.text, each)
        return worst, each


def _some(x: Inputs, windows: np.ndarray) -> tuple[Inputs, np.ndarray]:
    """The inputs of only those words that the windows have."""
    used, number = np.unique(windows, return_inverse=True)
    gap = int(len(used) > 0 and used[0] < 0)
    used, size = used[gap:], np.diff(x.at)[used[gap:]]
    at = np.concatenate([[0], np.cumsum(size)])
    triples = x.triples[np.repeat(x.at[used] - at[:-1], size) + np.arange(at[-1])]
    return Inputs(x.word[used], triples, at, windows, x.text), number.reshape(windows.shape) - gap


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 5, batch: int = 64, rate: float = 0.02, share: float = 0.2, seed: int = 4) -> Network:
    """A network trained on texts and their labels, 0 or 1.

    Toxic texts weigh `share` of all, however many there are, so that a score means the same for every sample.
    """
    common = toxic.mean() if len(toxic) else 0
    weight = np.where(toxic == 1, share / common, (1 - share) / (1 - common)).astype(np.float32) if 0 < common < 1 else np.ones(len(toxic), np.float32)
    words = split(texts, NO_LETTER, LOWER)
    held, n = np.unique(pd.DataFrame({"word": words.hashes(), "text": words.text}).drop_duplicates()["word"], return_counts=True)
    network, draw = Network(held[n >= OFTEN], seed), np.random.default_rng(seed)
    x = inputs(words, network.vocabulary)
    mean, square = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    turn = 0
    for round_ in range(rounds if len(x.text) else 0):
        rating = network.ratings(x, len(texts))[1] if round_ else draw.random(len(x.text))
        order = np.lexsort((rating, x.text))
        worst = order[np.append(x.text[order][1:] != x.text[order][:-1], True)]
        calm = np.flatnonzero(toxic[x.text] == 0)
        chosen = np.concatenate([worst, draw.choice(calm, min(len(calm), len(worst) // 2), replace=False)])
        chosen = np.concatenate([draw.permutation(chosen) for _ in range(-(-LEAST_STEPS * batch // len(chosen)))])
        for at in range(0, len(chosen), batch):
            pace = rate * (1 - (round_ + at / len(chosen)) / rounds)
            some = chosen[at : at + batch]
            slopes = network.slopes(*_some(x, x.windows[some]), toxic[x.text[some]], weight[x.text[some]])
            turn += 1
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                network.weights[k] -= pace * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-7)
    return network


def learned(sample: DataFrame) -> Network:
    """A network trained on the texts and labels of a bounded sample."""
    rows = sample.select("doc_id", "label", "text").toArrow().sort_by("doc_id").combine_chunks()
    texts = pa.concat_arrays(rows.column("text").chunks) if len(rows) else pa.array([], pa.string())
    return fit(texts, rows.column("label").to_numpy())


def rated(docs: DataFrame, network: Network) -> DataFrame:
    """All columns of `docs` and `score`, from 0 to 1: how toxic the worst window of the text is.

    Null texts and texts without letters score 0. A column named score is replaced.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = inputs(split(batch.column("text"), NO_LETTER, LOWER), network.vocabulary)
            score = network.ratings(x, len(batch))[0].astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(rate, docs.withColumn("score", F.lit(0.0)).schema)
