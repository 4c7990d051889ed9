"""Near copies and components against brute force over small rows built here."""

import random

import pytest

import rankwise.llm.near_copies as near_copies_module
from rankwise.llm.components import components
from rankwise.llm.near_copies import near_copies


def brute(rows, n, percent):
    sets = {}
    for i, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = low.encode().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    while True:
        new = {i: min([label[j] for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
                       and sets[j]] + [label[i]]) for i in sets}
        if new == label:
            return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
        label = new


@pytest.mark.parametrize("few, block", [(32, 512), (2, 9)])
def test_groups_match_brute_force(spark, monkeypatch, few, block):
    monkeypatch.setattr(near_copies_module, "FEW", few)
    monkeypatch.setattr(near_copies_module, "BLOCK", block)
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [None, "", " \t", "One", "one", "one two"]
    for _ in range(8):  # invented families of edited copies, many of them near the threshold
        base = [word() for _ in range(rng.randrange(60, 120))]
        for _ in range(30):
            text = list(base)
            for _ in range(rng.randrange(9)):
                text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text).title() if rng.random() < 0.2 else " ".join(text))
    texts += texts[20:30]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in near_copies(docs, shingle=2).collect()}
    want = brute(rows, 2, 80)
    assert got == want
    assert 20 < sum(not r[2] for r in want.values()) < 230


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (5, "a b c"), (6, None), (7, None)]
    got = near_copies(spark.createDataFrame(rows, schema)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, None, True), (2, 2, True), (2, 2, True), (5, 2, False), (6, 6, True), (7, 7, True)], key=str)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (300, 301)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == ({i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)} | {300: 300, 301: 300})
