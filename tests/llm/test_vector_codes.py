"""Vector codes against a plain computation with lists of whole numbers."""

import hashlib
import math
import random

import pytest

from rankwise.llm import vector_codes

ODD = [None, [], [1.0] * 5, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7]


def plain(vectors, parts, entries, rounds, scale):
    """{id: (code, error)} and the codebooks of {id: vector}, one part of one vector at a time."""
    whole = {i: [math.floor(x * scale) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    books, codes = [], {i: [] for i in whole}
    errors = dict.fromkeys(whole, 0)
    for p in range(parts):
        part = {i: v[p * width:(p + 1) * width] for i, v in whole.items()}
        book = [part[i] for i in sorted(part)[:entries]]
        for last in [False] * rounds + [True]:
            best = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for i, v in part.items()}
            if not last:
                for k in range(len(book)):
                    near = [part[i] for i in part if best[i][1] == k]
                    book[k] = [sum(c) // len(near) for c in zip(*near)] if near else book[k]
        books.append(book)
        for i, (error, k) in best.items():
            codes[i].append(k)
            errors[i] += error
    return {i: (codes[i], errors[i]) for i in whole}, books


@pytest.mark.parametrize("entries", [5, 256])
def test_codes_match_a_plain_computation(spark, entries):
    rng = random.Random(entries)
    vectors = {3 * i: [rng.choice([-1, 1]) * round(rng.random(), 2) for _ in range(8)] for i in range(300)}
    vectors[9] = vectors[6]  # equal entries: the first one is used
    rows = [(i, v, "code") for i, v in vectors.items()] + [(1000 + i, v, "code") for i, v in enumerate(ODD)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(5)
    codes, books = vector_codes.compressed(table, keep=["code"], parts=4, entries=entries, rounds=4, scale=50)
    got = {r.row.vec_id: (list(r.code), r.error) for r in codes.collect()}
    want, want_books = plain(vectors, 4, entries, 4, 50)
    assert got == want and [b.tolist() for b in books] == want_books
    for r in vector_codes.restored(codes, books, scale=50).collect():
        steps = [math.floor(x * 50) - round(y * 50) for x, y in zip(vectors[r.row.vec_id], r.vector)]
        assert sum(d * d for d in steps) == want[r.row.vec_id][1]


def test_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 2.0]), (1, [0.0, 0.0]), (1, [0.0, 0.0]), (1, [5.0, 5.0]), (2, [1e30, -1e30])]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2)
    assert codes.count() == 5 and [len(b) for b in books] == [3, 3]
    empty, books = vector_codes.compressed(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.count() == 0 and all(len(b) == 0 for b in books)


def test_embeddings_report(spark, tmp_path):
    rng = random.Random(2)
    vectors = {i: [rng.random() for _ in range(8)] for i in range(40)}
    label = {i: rng.choice([None, 1, 2]) for i in vectors}
    rows = [(i, v, label[i]) for i, v in vectors.items()] + [(99, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect() if r.embedding}
    want, books = plain(stored, 4, 256, 4, 1024)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == 40
    for r in found:
        assert r.code == bytes(want[r.vec_id][0]).hex() and r.error == want[r.vec_id][1] and r.codebooks_sha256 == digest
        assert r.label_error == sum(want[i][1] for i in want if label[i] == label[r.vec_id])
