"""Token sequences: exact round trip, the permutation, resumed reads."""

import os

import numpy as np
import pytest

from rankwise.llm import sequences


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_places_are_a_permutation(count):
    places = sequences.permuted(np.arange(count), count, 5)
    assert sorted(places) == list(range(count))
    assert count < 10 or (places != sequences.permuted(np.arange(count), count, 6)).any()


def test_round_trip_and_resume(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], sequences.VOCABULARY)
    texts = {i: " ".join(f"wörd{i * k % 17}\n" for k in range(i * 7 % 90)) for i in range(60)} | {60: None, 61: "<|endoftext|>", 62: "x" * 5000}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "no id", 0), (5, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3)
    listing = sequences.write_sequences(docs, vocabulary, str(tmp_path / "out"), length=32, per_shard=10).collect()
    assert sorted(r.slot for r in listing) == list(range(len(listing)))
    stored = list(sequences.read_sequences(str(tmp_path / "out"), 0, 10**6, 32, 10))
    assert len(stored) == len(listing)
    resumed = list(sequences.read_sequences(str(tmp_path / "out"), 13, 9, 32, 10))
    assert all((a == b).all() for a, b in zip(resumed, stored[13:22])) and len(resumed) == 9
    ranks = sequences.read_ranks(vocabulary)
    words, end = {v: k for k, v in ranks.items()}, max(ranks.values()) + 1
    stream = [t for r in sorted(listing, key=lambda r: r.number) for t in stored[r.slot][: r.n_tokens].tolist()]
    found = b"".join(words.get(t, b"\0") for t in stream).decode().split("\0")[:-1]
    assert sorted(found) == sorted(t for _, t, _ in rows if t) and end in stream
    holders = {i for r in listing for i in r.docs}
    assert holders == {i for i, t, _ in rows if t}


def test_empty_table(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], sequences.VOCABULARY)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sequences.write_sequences(docs, vocabulary, str(tmp_path / "out")).count() == 0
