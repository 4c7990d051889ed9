"""Contamination against brute force over small rows built here."""

import random
import re

from rankwise.llm.contamination import contamination


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(docs, items, n):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, body in items:
            b = words(body)
            size = min(n, len(b))
            wanted = {tuple(b[i : i + size]) for i in range(len(b) - size + 1)} if b and item is not None else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        out.append((doc, len(w), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(["Ab", "cd", "É", "7"]) + str(rng.randrange(9)) for _ in range(n))
    items = [(i, make(rng.randrange(1, 25))) for i in range(25)] + [(30, ""), (31, None), (None, make(20)), (32, "--")]
    docs = [(None, make(9)), (None, make(9)), (0, None), (1, "")]
    for i in range(40):
        parts = [make(rng.randrange(40))]
        if rng.random() < 0.7:
            body = words(rng.choice(items)[1])
            cut = rng.randrange(len(body) + 1) // 3
            parts += ["  -- ".join(body[cut:]).upper().replace("É", "é"), make(rng.randrange(90))]
        docs.append((i + 2, ", ".join(parts)))
    docs.append(docs[-1])
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, length string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, items, 13)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    one = spark.createDataFrame([(1, "a b c")], docs)
    assert contamination(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b")], items)).count() == 0
    assert [tuple(r) for r in contamination(one, spark.createDataFrame([], items)).collect()] == [(1, 3, 0, 0, [], False)]
