"""Near copies, repeated passages and linked vectors against brute force."""

import random
import re

import numpy as np
import pytest

from assetlake.llm.components import components
from assetlake.llm.near_copies import near_copies
from assetlake.llm.repeats import without_repeats
from assetlake.llm.vector_links import places, vector_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, links):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7)]
    found = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({x for link in links for x in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_near_copies_match_brute_force(documents):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(500)}" for _ in range(150)] for _ in range(4)]
    texts = [" ".join(edited(rng, b, rng.randrange(7))) for b in base for _ in range(20)] + ["a b", "A b", "", None, " ".join(base[0])]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    name = smallest_reachable(range(len(sets)), links)
    found = near_copies(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(s), name[i], name[i] == i) for i, s in enumerate(sets)}


def test_near_copies_of_odd_rows(odd):
    found = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_copies(odd).collect())
    assert found == [(0, None, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True), (5, 5, True), (6, 5, False)]
    assert near_copies(odd.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(2)
    shared = [[f"s{k}_{rng.randrange(30)}" for _ in range(size)] for k, size in enumerate((11, 12, 13, 40))]
    texts = []
    for i in range(40):
        own = [f"o{rng.randrange(10**6)}" for _ in range(30)]
        own[10:10] = rng.choice(shared)
        own[25:25] = rng.choice(shared)[rng.randrange(3) :]
        texts.append("  ".join(own) + "\n")
    texts += ["x " * 60, "x " * 30, None, ""]
    words, size = [WORD.findall(t or "") for t in texts], 12
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    expected = {}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(k, k + size)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = without_repeats(documents([(i, t, None, None) for i, t in enumerate(texts)]), window=size)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == expected


def test_repeated_passages_of_odd_rows(odd):
    found = without_repeats(odd, window=3).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (5, 0), (6, 3)]
    assert without_repeats(odd.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 64))
    made = (base[np.repeat(np.arange(12), 12)] + rng.normal(size=(144, 64)) * rng.uniform(0.1, 0.35, (144, 1))).astype(np.float32)
    made[5] = made[4]
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    near[4, 5] = near[5, 4] = True
    np.fill_diagonal(near, False)
    name = smallest_reachable(range(144), [tuple(x) for x in np.argwhere(near).tolist()])
    odd = [(200, None), (201, [0.0] * 64), (202, [float("nan")] + [1.0] * 63), (203, [None] + [1.0] * 63), (204, []), (205, [float("inf")] * 64), (None, [1.0] * 64)]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + odd
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    expected = {i: (int(near[i].sum()), name[i], name[i] == i) for i in range(144)} | {i: (0, i, True) for i, _ in odd if i} | {None: (0, None, True)}
    # Each link is found with a probability above 99.9 %; the rotations are fixed, and here all are.
    assert found == expected


@pytest.mark.parametrize("width", [2, 16, 64, 768])
def test_pairs_at_the_limit_meet_whatever_their_width(width):
    rng = np.random.default_rng(width)
    a, b = rng.normal(size=(2, 4000, width))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    assert (places(a) == places(b)).any(axis=1).mean() >= 0.999


def test_doubles_are_not_compared_as_floats(spark):
    # The second vector's cosine with the first lies below 0.9 by less than a float can tell.
    x, y = 0.9 - 1e-10, np.sqrt(1 - (0.9 - 1e-10) ** 2)
    rows = [(1, [1.0, 0.0]), (2, [x, float(y)]), (3, [1.0, 1e-12])]
    found = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == [(1, 1), (0, 2), (1, 1)]
