"""Mixing, packing, surrogates and the learned filters."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from assetlake.llm import language, line_field, toxicity, tree_rules
from assetlake.llm.mixing import fill, mixed
from assetlake.llm.packing import Places, cutting_plan, packed
from assetlake.llm.samples import labelled
from assetlake.llm.surrogates import entities, surrogate, with_surrogates
from assetlake.llm.words import LOWER, split


def test_fill_comes_as_near_as_any_choice():
    rng = random.Random(5)
    for _ in range(60):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(int(lengths @ counts) + 1)
        taken = fill(lengths, counts, budget)
        sums = [int(lengths @ np.array(choice)) for choice in itertools.product(*(range(n + 1) for n in counts))]
        assert (0 <= taken).all() and (taken <= counts).all() and lengths @ taken == max(x for x in sums if x <= budget)
    assert fill(np.array([3, 5]), np.array([100, 100]), 401) @ np.array([3, 5]) == 401


def test_fill_takes_short_and_long_documents_alike():
    for size in (300, 5000, 300_000):
        drawn = np.random.default_rng(size).lognormal(5, 1, size).astype(int) + 1
        lengths, counts = np.unique(drawn, return_counts=True)
        for share in (0.2, 0.5, 0.8):
            budget = int(share * drawn.sum())
            taken = fill(lengths, counts, budget)
            assert lengths @ taken == budget and (0 <= taken).all() and (taken <= counts).all()
            for quarter in range(4):
                own = np.cumsum(counts) * 4 // (size + 1) == quarter
                assert taken[own].sum() / counts[own].sum() == pytest.approx(share, abs=0.12)


def test_mixture_reaches_its_targets(documents, odd):
    rng = random.Random(6)
    docs = [(i, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(1, 60))), None, rng.choice(["a", "b", "c", "c", "c", None])) for i in range(600)]
    rows = mixed(documents(docs)).collect()
    assert len(rows) == 600 and all(0 <= r["copies"] <= 3 and r["size"] == len(docs[r["doc_id"]][1].split()) for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) < 3
        assert target <= 3 * sum(r["size"] for r in own)
    assert {r["doc_id"]: r["copies"] for r in mixed(odd).where("size = 0").collect()} == {1: 0, 2: 0, 3: 0}
    assert mixed(odd.limit(0)).count() == 0


def test_cutting_plan_meets_demand_within_room():
    rng = np.random.default_rng(9)
    sizes = np.sort(rng.choice(np.arange(1, 25), 20, replace=False))  # small enough to fill sequences by volume
    demand = rng.integers(1, 300, 20)
    plan = cutting_plan(sizes, demand, 64)
    assert (sum(times * pattern for times, pattern in plan) == demand).all()
    assert all(pattern @ sizes <= 64 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= 1.02 * (sizes @ demand) / 64 + 2


@pytest.mark.parametrize("length", [2048, 300, 7])
@pytest.mark.parametrize(("low", "high", "least"), [(17, 17, 0.95), (1, 60, 0.95), (100, 300, 0.85), (1, 2048, 0.95)])
def test_pieces_of_every_length_leave_little_padding(length, low, high, least):
    sizes = np.sort(np.minimum(np.random.default_rng(low).integers(low, high + 1, 50_000), length))
    places = Places(np.bincount(sizes, minlength=length + 1))
    load = np.bincount(places.sequence(sizes, np.arange(len(sizes)) - np.searchsorted(sizes, sizes)), sizes)
    assert len(load) == places.sequences and load.max() <= length
    assert load.sum() >= least * length * len(load)


def test_packed_pieces_are_the_tokenizers_ids(documents, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Hello, WORLD!! it's <|endoftext|> déjà ÉTÉ", "a b　c 日本語 İstanbul ΑΣ é", "x" * 300 + " #1 (2)...", None, " word" * 900]
    rows = packed(documents([(i, t, None, None) for i, t in enumerate(texts)]), length=256, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["doc_tokens"] == len(ids) for r in own)
    for number in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == number)
        assert [x for x, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 256
    assert packed(odd).select("doc_id").distinct().count() == 7
    assert packed(odd.limit(0)).count() == 0


def test_surrogates_keep_type_identity_and_difference(documents, odd):
    # All persons, numbers and secrets are made up for the test.
    one = "Mr. John Smith (j.smith@mail.test) called +1 (222) 555-0100. Smith said 4111 1111 1111 1111, not 10.0.0.7. Frau Анна"
    two = "JOHN: J.SMITH@MAIL.TEST and j.smyth@mail.test; token = \"0123456789abcdef0123456789abcdef\". Nothing else, Version 2.0."
    first, second = (r["text"] for r in with_surrogates(documents([(1, one, None, None), (2, two, None, None)]), "key").orderBy("doc_id").collect())
    for old in ("John", "Smith", "j.smith@mail.test", "J.SMITH", "555-0100", "4111 1111", "10.0.0.7", "0123456789abcdef"):
        assert old not in first + second
    family = re.match(r"Mr\. \w+ (\w+) \(", first)[1]
    assert f"{family} said" in first and second.endswith("Nothing else, Version 2.0.")
    mails = re.findall(r"[\w.]+@[\w.]+(?<!\.)", first + " " + second)
    assert mails[0].lower() == mails[1].lower() != mails[2] and mails[1].isupper()
    assert re.search(r"said \d{4} \d{4} \d{4} \d{4}, not \d\d\.\d\.\d\.\d\.", first)
    many = [f"Mr. {''.join(random.Random(i).choice('abcdefgh') for _ in range(6)).capitalize()}" for i in range(300)]
    new = [r["text"] for r in with_surrogates(documents([(i, t, None, None) for i, t in enumerate(many)]), "key").collect()]
    assert len(set(new)) == len(set(many)) and not set(new) & set(many)
    assert with_surrogates(odd, "key").where("text like 'same%'").count() == 3
    assert entities("plain words, 12 of them") == [] and surrogate(b"k", ("address", "1.22.133.4")).count(".") == 3


# All persons, numbers and secrets are made up for the test.
@pytest.mark.parametrize("text, kind, parts", [
    *((f"Call {x} today", "phone", [x]) for x in (
        "+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "0123456789", "+33123456789", "555 123 4567", "555.123.4567", "1-555-123-4567",
        "+44 (0)20 7946 0958", "020 7946 0958", "07700 900123", "030 12345678", "0171/1234567", "(030) 1234567", "+49 30 12345678", "612 345 678", "91 123 45 67")),
    ("Tel: 5551234567.", "phone", ["5551234567"]),
    *((x, "secret", ["Zq8-vB2_xK"]) for x in (
        'key="Zq8-vB2_xK"', "key='Zq8-vB2_xK'", "API_KEY=Zq8-vB2_xK", "api_key: Zq8-vB2_xK", '{"secret":"Zq8-vB2_xK"}', "export TOKEN=Zq8-vB2_xK;", "client_secret = 'Zq8-vB2_xK'")),
    ("password=opensesame", "secret", ["opensesame"]), ("Passwort: 'offen sei'", "secret", ["offen sei"]), ("Authorization: Bearer abcdefgh.ijklmnop", "secret", ["abcdefgh.ijklmnop"]),
    ("I met John Novak in Paris.", "name", ["John", "Novak"]),
    *((x, "name", ["Anna", "Novak"]) for x in (
        "Dear Anna Novak, hello", "my name is Anna Novak.", "Ich heiße Anna Novak", "Je m'appelle Anna Novak", "Me llamo Anna Novak", "Name: Anna Novak", "Liebe Anna Novak", "to Anna Novak <a@b")),
])
def test_entities_are_found_in_common_forms(text, kind, parts):
    found = entities(text)
    assert [text[start:end] for start, end, _ in found] == parts and {entity[0].partition(":")[0] for *_, entity in found} == {kind}


def test_every_form_finds_free_surrogates(documents):
    # All passwords and addresses are made up for the test.
    masked = ["password: ********", "Passwort: '----'", 'key="!!!!!!!!"']
    short = [f'password: "{i:04}"' for i in range(3000)] + [f"mail {x}@b.test" for x in "abcdefghij"]
    cased = ["password=openSesame", "password=OPENsesame", "mail John.Smith@Mail.test"]
    texts = masked + short + cased
    found = [r["text"] for r in with_surrogates(documents([(i, t, None, None) for i, t in enumerate(texts)]), "key").orderBy("doc_id").collect()]
    assert found[:3] == masked
    assert len(set(found[3:])) == len(texts) - 3 and not set(found[3:]) & set(texts)
    assert all(re.fullmatch(r'password: "\d{4,}"', t) for t in found[3:3003])
    assert [re.sub("[a-z]", "x", re.sub("[A-Z]", "X", t[9:])) for t in found[-3:-1]] == ["xxxxXxxxxx", "XXXXxxxxxx"]
    assert re.fullmatch(r"mail [A-Z][a-z]{3}\.[A-Z][a-z]{4}@[A-Z][a-z]{3}\.example", found[-1])


def test_plain_text_has_no_entities():
    for text in ("On 2024-01-02 at 10:30, 1 234 567 of 12 345 678 came", "3.14159 or 0.123 456", "The key: patience", "Dear Team, Liebe Grüße", "sorted(x, key=itemgetter(1))", "version 1.2.3, pages 100-200"):
        assert entities(text) == []
    assert [e[2] for e in entities("Dear Mr Smith")] == [("name:x:latin", "smith")]


def test_trees_obey_their_directions():
    rng = np.random.default_rng(7)
    x = rng.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) > 0.5) ^ (x[:, 1] > 0.8)).astype(float)
    trees = tree_rules.fit(x, y, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(trees.score(line)) >= -1e-12).all()
    assert ((trees.score(x) > 0.5) == y).mean() > 0.9


def test_trees_count_rows_by_weight():
    x, y = np.repeat([[0.0], [1.0]], 100, axis=0), np.tile([0.0, 1.0], 100)
    score = tree_rules.fit(x, y, np.array([0]), np.where(y == 1, 3.0, 1.0)).score(np.array([[0.0], [1.0]]))
    assert tree_rules.fit(x, y, np.array([0])).score(x) == pytest.approx(0.5) and score == pytest.approx(0.75, abs=0.02)


def test_samples_are_bounded_and_say_what_they_stand_for(spark, documents, odd):
    docs = documents([(i, "a" * (30_000 if i % 2 else 10), None, None) for i in range(100)] + [(200, None, None, None), (201, "no label", None, None)])
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(100)] + [(0, 1), (1, 0), (200, 1), (None, 1), (5000, None)], "doc_id long, toxic int")
    rows = labelled(docs, labels, "toxic", each=(40, 50)).collect()
    count = {x: sum(r["label"] == x for r in rows) for x in (0, 1)}
    assert count == {0: 40, 1: 19} and all(r["label"] == int(r["doc_id"] < 20) and r["doc_id"] != 1 for r in rows)
    assert {r["weight"] for r in rows if r["label"] == 0} == {2.0} and max(len(r["text"]) for r in rows) == 30_000
    few = labelled(docs.where("doc_id % 2 = 1"), labels, "toxic", each=(40, 50), characters=70_000).collect()
    assert sorted(r["label"] for r in few) == [0, 0, 0, 1, 1, 1]  # the first ones that reach 70,000 characters
    for some in (labelled(odd, labels.limit(0), "toxic", each=(5, 5)), labelled(odd.limit(0), labels, "toxic", each=(5, 5))):
        assert some.count() == 0 and tree_rules.learned(some).score(np.zeros((1, 9))) == 0.5
        assert toxicity.rated(odd, toxicity.learned(some)).count() == 8 and line_field.scored(odd, line_field.learned(some)).count() == 8


def plain_counts(text):
    """Statistics of a text, counted word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_statistics_equal_plain_counts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a ", "b ", "é ", "#|", "\n", "a b a b a b a b\n", "\t", " ", "日 "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    assert tree_rules.statistics(pa.array(texts))[0].tolist() == [plain_counts(t) for t in texts]


def test_statistics_of_a_small_text():
    text = pa.array(["a b\n\na b\n#é 1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8", None])
    counts, _ = tree_rules.statistics(text)
    assert counts.tolist() == [[21, 22, 1, 1, 16], [0, 0, 0, 0, 0]]


def test_line_field_gradient_and_marginals():
    lines = line_field.lines_of(pa.array(["ab cd\nXX!! YY!!\nab", "", "one line"]))
    field = line_field.Field(np.linspace(-1, 1, lines.x.shape[1]), np.array([[0.4, -0.2], [0.1, 0.3]]))
    odds, step = lines.x @ field.weight, np.exp(field.chain)
    each = {}
    for labels in np.ndindex(2, 2, 2):
        each[labels] = np.exp(sum(odds[i] * label for i, label in enumerate(labels))) * step[labels[0], labels[1]] * step[labels[1], labels[2]]
    brute = [sum(v for k, v in each.items() if k[i]) / sum(each.values()) for i in range(3)]
    assert field.marginals(lines)[0][:3, 1] == pytest.approx(brute)


def test_network_gradient_is_that_of_its_loss():
    texts = pa.array(["one two three four", "two five", "six one one " * 15])
    label, weight = np.array([1, 0, 1, 0]), np.array([0.5, 2, 1, 1.5])
    x = toxicity.inputs(split(texts, toxicity.NO_LETTER, LOWER), np.sort(split(pa.array(["one five"])).hashes()))
    network = toxicity.Network(np.sort(split(pa.array(["one five"])).hashes()))
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    windows = x.windows[:4]
    assert len(windows) == 4

    def loss():
        odds = network.logits(network.vectors(x), windows).astype(float)
        return (weight * (np.logaddexp(0, odds) - label * odds)).mean()

    slopes, step = network.slopes(x, windows, label, weight), 1e-2
    for name, values in network.weights.items():
        for at in np.argsort(-np.abs(slopes[name]).ravel())[:4]:
            old = values.flat[at]
            values.flat[at] = old + step
            above = loss()
            values.flat[at] = old - step
            below = loss()
            values.flat[at] = old
            assert slopes[name].flat[at] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=2e-4), name


def test_network_learns():
    # The insults are there to be found; all texts are made up.
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("la", "mo", "ti", "re") for b in ("na", "so", "ku", "pe")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(120)]
    toxic = np.array([i % 2 for i in range(120)])
    texts = [t.replace(" tiku ", " idiot ") + " idiot" * int(label) if label else t for t, label in zip(texts, toxic, strict=True)]
    network = toxicity.fit(pa.array(texts), toxic)
    x = toxicity.inputs(split(pa.array([*texts, "", None]), toxicity.NO_LETTER, LOWER), network.vocabulary)
    rating = network.ratings(x, 122)[0]
    assert ((rating[:120] > 0.5) == toxic).mean() > 0.95 and (rating[120:] == 0).all()


def test_words_have_the_same_hashes_in_blocks_of_any_size():
    words = split(pa.array(["a bb ccc", None, "é" * 50 + " a", " ", "bb a"]))
    whole = words.hashes()
    assert whole[0] == whole[4] == whole[6] != whole[1] == whole[5] and len(set(whole.tolist())) == 4
    assert all((words.hashes(block) == whole).all() for block in (1, 7, 64))


def test_a_passage_of_half_a_window_is_whole_in_one():
    passage = "a b c d e f g h i j k l m n o p".split()
    for before in range(1, 70):
        words = split(pa.array([" ".join(["z"] * before + passage + ["z"] * 40)]))
        windows = toxicity.inputs(words, np.zeros(0, np.uint64)).windows
        assert any(set(range(1, 17)) <= set(row) for row in windows.tolist())


def test_languages_are_told_apart(documents, odd):
    rng = random.Random(10)
    words = {"xx": "the and with from that this".split(), "yy": "der und mit von dass dies".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, None) for i, lang in enumerate(["xx", "yy"] * 30)]
    docs = documents(rows)
    model = language.learned(docs)
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in language.identified(docs, model).collect())
    found = {r["doc_id"]: r["lang_pred"] for r in language.identified(odd, model).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[5] in words
    assert language.learned(odd.limit(0)) is None and language.identified(odd, None).count() == 8


def test_filters_take_odd_rows(odd):
    trees = tree_rules.fit(np.random.default_rng(0).random((50, 9)), np.arange(50) % 2.0, tree_rules.MONOTONE)
    assert tree_rules.judged(odd, trees).where("base_failed").count() == 7
    field = line_field.fit(line_field.lines_of(pa.array(["good line", "BAD!! BAD!!"])), np.array([1, 0]))
    assert line_field.scored(odd, field).where("score between 0 and 1").count() == 8
    rated = toxicity.rated(odd, toxicity.Network(np.zeros(0, np.uint64)))
    assert rated.count() == 8 and sorted(rated.columns) == sorted(odd.columns)
