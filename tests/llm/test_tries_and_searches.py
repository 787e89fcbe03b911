"""The conversation trie, the vector search and the filter audit against brute force."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from assetlake.llm import learned_partitions, turn_trie
from assetlake.llm.filter_audit import failure_counts, filter_audit
from assetlake.llm.learned_partitions import balanced_partition, nearest, neighbours, unit
from assetlake.llm.turn_trie import prefix_trie, turn_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, with all sums taken over each node's subtree."""
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [x for x in members if x[: len(path)] == path]
        children = [x for x in below if len(x) == len(path) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(WORD.findall(x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        above = members[path[:-1]][0] if path else None
        rows.add((convs[0], len(path), above, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [7, 2000])
def test_trie_matches_brute_force(spark, monkeypatch, shard):
    # All turns are made up for the test.
    monkeypatch.setattr(turn_trie, "CONVERSATIONS", shard)
    rng = random.Random(11)
    said = [("user", "hello there you"), ("user", "hi"), ("assistant", "hi"), ("user", "a  b\tc\n")]
    conversations = {c: [rng.choice(said) if depth else said[c % 3 // 2] for depth in range(rng.randrange(6))] for c in range(60)}
    conversations[77] = [(f"r{i}", f"w{i} x") for i in range(3000)]
    rows = [(c, i, *turn, "own") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = turn_keys(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string"))
    none = spark.createDataFrame([(c, None, None, None, None) for c in conversations], "conv_id long, turn long, a long, b long, words long")
    found = [tuple(r) for r in prefix_trie(turns.union(none)).collect()]
    long = [r for r in found if r[0] == 77 and r[1] > 0]
    assert len(long) == 3000 and {r[3:6] for r in long} == {(1, 1, 1), (1, 0, 1)}
    conversations[77] = conversations[77][:1]
    assert {r for r in found if r[0] != 77} == {r for r in brute_trie(conversations) if r[0] != 77}


def test_trie_of_odd_turns(spark):
    # All turns are made up for the test.
    rows = [(1, None, "user", None), (1, 0, None, "b c"), (2, 0, "user", ""), (None, 0, "user", "x"), (2, 1, "", "b c"), (2, 1, "", "b c"), (3, 5, "user", "z" * 100_000)]
    turns = turn_keys(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    odd = {1: [("user", ""), ("", "b c")], 2: [("user", ""), ("", "b c"), ("", "b c")], 3: [("user", "z" * 100_000)]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == brute_trie(odd)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_partitions_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(16, 8)) * 4
    vectors = unit(centres[np.arange(1600) % 16] + rng.normal(size=(1600, 8)))
    graph = neighbours(vectors, vectors, 10, np.arange(1600))
    side = balanced_partition(graph, 8)
    assert np.bincount(side).tolist() == [200] * 8
    assert (side[graph] == side[:, None]).mean() > 0.7


def test_search_finds_nine_of_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(learned_partitions, "EACH", 200)
    monkeypatch.setattr(learned_partitions, "SAMPLE", 1500)
    monkeypatch.setattr(learned_partitions, "BLOCK", 150)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, 24)) * 2
    made = (centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 24))).astype(np.float32)
    made[100:400] = made[100]  # a group of copies, whose ties go to the smallest ids
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    wide = made.astype(float)
    cosine = unit(wide) @ unit(wide).T
    np.fill_diagonal(cosine, -2)
    hits = 0
    for i in range(0, 4000, 20):
        best = np.lexsort((np.arange(4000), -np.round(cosine[i], 12)))[:5]
        own = [found[i][rank] for rank in range(1, 6)]
        assert all(score == pytest.approx(cosine[i, j], abs=1e-12) for j, score in own)
        assert [s for _, s in own] == sorted((s for _, s in own), reverse=True)
        hits += len({j for j, _ in own} & set(best.tolist()))
        if 100 <= i < 400:
            assert [j for j, _ in own] == best.tolist()
    assert hits >= 0.9 * 5 * 200


def test_search_among_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0]), (None, [1.0, 0.0]), (2, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in nearest(table, table, k=2).collect())
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (1, 1, 0, 1.0), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)]
    assert nearest(table.limit(0), table, k=2).count() == 0 and nearest(table, table.limit(0), k=2).count() == 0


def test_filter_audit_matches_brute_force(spark):
    rng = random.Random(13)
    texts = []
    for _ in range(150):
        words = [rng.choice("alpha beta gamma delta Eps #x".split()) + str(rng.randrange(rng.choice([5, 10**6]))) for _ in range(rng.choice([20, 250]))]
        texts.append(" ".join(w for w in words if w[0] != "#" or rng.random() < 0.005))
    texts += [None, "", texts[3], texts[3], texts[7], "É" * 30 + "A", "word " * 40_000]
    docs = [(i, t, rng.choice(["a", "b", None, ""]), "own", 7) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "own") for i in range(0, len(texts), 2)]
    first = {}
    for i, t, *_ in docs:
        first.setdefault(t or "", i)
    fails, marks = {}, {i: (q == 1, t == 1) for i, q, t, _ in labels}
    for i, t, *_ in docs:
        t = t or ""
        w = WORD.findall(t)
        fails[i] = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t), "D": bool(set(t) & set("#$%&*|")), "E": first[t] < i}
    expected = {}
    for part in {"a", "b", ""}:
        own, removals = [i for i, _, s, *_ in docs if (s or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, 1):
                failing = {i for i in own if fails[i][letter]}
                gone = left & failing
                left -= gone
                removals[letter] += len(gone)
                alone = sum(sum(fails[i].values()) == 1 for i in failing)
                lost = [sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), alone, *lost, letter)
        expected |= {k: (*v[:-1], removals[v[-1]]) for k, v in expected.items() if k[0] == part}
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, part string, failed int")
    counts = failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit(counts).collect()} == expected
    assert filter_audit(failure_counts(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))).count() == 0
