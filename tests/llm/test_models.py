"""Language, toxicity and quality on texts invented here: held-out accuracy and odd rows."""

import random

import numpy as np

from rankwise.llm import language, toxicity

SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "me"], "yy": ["sch", "ung", "eit", "pfe", "zur"], "zz": ["ña", "ció", "lle", "que", "rr"]}
ODD = [None, "", " \n", "1234 !!", "a", "é"]


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang := rng.choice("xyz") * 2, rng.randrange(3, 60)), lang, 0.5) for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None, 0.1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in language.identify(docs.drop("lang"), docs.where("doc_id % 3 > 0")).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows if i % 3 == 0]) > 0.98
    assert [got[1000 + i].lang_pred == "und" for i in range(6)] == [True, True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = docs.limit(0)
    assert language.identify(empty, docs).count() == 0
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up for the test; some are spelt with inserted characters."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        words, toxic = text(rng, "xx", 60).split(), int(i % 4 == 0)
        if toxic:
            for _ in range(2):
                insult = rng.choice(["grumwort", "flupnase", "zwackel"])
                cut = rng.randrange(2, 6)
                words.insert(rng.randrange(60), insult[:cut] + rng.choice(["", "", "-", "*"]) + insult[cut:])
        rows.append((i, " ".join(words), 1))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + [(1000 + i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, toxic int")
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, table.where("doc_id % 3 > 0")).collect()}
    held = [(got[i].predicted, toxic) for i, toxic in labels if i % 3 == 0]
    assert np.mean([p for p, t in held if t]) > 0.95 and np.mean([p for p, t in held if not t]) < 0.02
    assert all(got[1000 + i].predicted == 0 for i in range(6))
    assert toxicity.toxicity(docs.limit(0), table).count() == 0
    assert {r.predicted for r in toxicity.toxicity(docs, table.limit(0)).collect()} == {0}


def test_insults_quoted_in_clean_texts_stay_insults():
    """The insults are made up for the test; a few texts labelled clean quote them."""
    rng, insults = random.Random(6), ["grumwort", "flupnase", "zwackel"]
    texts, labels = [], []
    for i in range(800):
        words, toxic = text(rng, "xx", 40).split(), int(i % 4 == 0)
        if toxic:
            words.insert(rng.randrange(40), rng.choice(insults))
        elif i < 12:
            words += [insults[i % 3], f'"{insults[i % 3]}"']
        texts.append(" ".join(words))
        labels.append(toxic)
    model = toxicity.train(texts, labels)
    new = [text(rng, "xx", 30) + end for end in [f" {w}" for w in insults] + [""] * 20]
    data = "".join(new).encode()
    chance = model.chance(model.margins(np.frombuffer(data, np.uint8), np.cumsum([0] + [len(t) for t in new])))
    assert (chance[:3] >= toxicity.PREDICT_FROM).all() and (chance[3:] < toxicity.PREDICT_FROM).all()


def test_subsequences_bridge_inserted_characters():
    _, near = toxicity.kernel([b"zwackel", b"zwa-ckel", b"bakilume"], [b"zwackel"])
    assert abs(near[0, 0] - 1) < 1e-4 and near[1, 0] > 0.4 > 0.05 > near[2, 0]
