"""Repeated words and bytes against brute force over small rows built here."""

import random
from collections import defaultdict

import pytest

from rankwise.llm import repeated_bytes, repeated_words


def small_corpus(seed):
    """Invented texts that share passages, copies and edits."""
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(["ab", "cd", "é", "x1", "q"]) + str(rng.randrange(30)) for _ in range(n))
    shared = [make(40) for _ in range(3)]
    texts = []
    for _ in range(40):
        text = " \n".join(rng.choice([make(rng.randrange(1, 30)), rng.choice(shared)]) for _ in range(rng.randrange(1, 5)))
        texts.append(text)
    texts += [texts[3], texts[3], texts[5].replace("ab", "zz", 1), None, "", "  ", "word", "a " * 60, "a " * 60]
    return [(i, t, "other") for i, t in enumerate(texts)]


def words_left(rows, window):
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    first = {}
    for i, w in sorted(words.items()):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < i:
                gone.update(range(s, s + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def bytes_left(rows, window):
    places = defaultdict(int)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for t in texts.values():
        for s in range(len(t) - window + 1):
            places[t[s : s + window]] += 1
    out = {}
    for i, t in texts.items():
        gone = set()
        for s in range(len(t) - window + 1):
            if places[t[s : s + window]] > 1:
                gone.update(range(s, s + window))
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(t), len(gone), runs, bytes(x for k, x in enumerate(t) if k not in gone))
    return out


@pytest.mark.parametrize("crowd", [1, 256])
def test_words_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_words.repeated_windows.__wrapped__, "__defaults__", (crowd,))
    rows = small_corpus(crowd)
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repeated_words.remove_repeated_words(docs, window=12).collect()}
    assert got == words_left(rows, 12)
    assert sum(r[1] for r in got.values()) > 100


@pytest.mark.parametrize("crowd", [1, 256])
def test_bytes_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes.repeated_windows.__wrapped__, "__defaults__", (crowd,))
    rows = small_corpus(crowd + 7)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeated_bytes.remove_repeated_bytes(docs, window=60).collect()}
    assert got == bytes_left(rows, 60)


def test_empty_tables_and_missing_ids(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert repeated_words.remove_repeated_words(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], schema)
    left = sorted((r.doc_id or 0, r.n_removed) for r in repeated_words.remove_repeated_words(rows).collect())
    assert left == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert {r.n_removed for r in repeated_bytes.remove_repeated_bytes(rows, window=100).collect()} == {len(text)}


def test_suffix_order_is_byte_order():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += [b"a" * 70 + bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(60)]
    order = repeated_bytes.deep_shallow_order(texts)
    assert [texts[i] for i in order] == sorted(texts)
