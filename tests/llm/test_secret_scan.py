"""Secret scans on hand-worked texts. All credentials here are made up for the test."""

import hashlib
import random
from itertools import permutations, product

from rankwise.llm import guessing, secret_scan

HEX = "9f86d081884c7d659a2feaa0c55ad015"
KEY = "AKIA" + "Q7ZP" * 4
WORDS = {w: guessing.log2(i) for i, w in enumerate("the password secret dragon summer correct horse battery staple required".split(), 2)}
# text: spans of known form, as kind, matched text
KNOWN = {
    f'x token = "{HEX}" y': [("assign", f'token = "{HEX}'), ("hex", HEX)],
    "password: short": [],
    "Api_Key=abcdef, APIKEY':'abc/+=": [("assign", "Api_Key=abcdef"), ("assign", "APIKEY':'abc/+=")],
    "secret:token: abcdefgh": [],            # the value of the first match is too short, and it uses up the second name
    "toKen=abcdefgh paſſword=abcdefgh": [],  # letters that only Unicode folds to k and s
    f"é😀 {KEY} {KEY[:19]}": [("access", KEY)],
    HEX[:24] + "g" + HEX[:23]: [("hex", HEX[:24])],
    "token\n= abcdefgh": [],
}


def test_known_forms(spark):
    rows = [(i, text, "x") for i, text in enumerate(KNOWN)] + [(100, None, "x"), (101, "", "x"), (None, f"{KEY}", "x")]
    got = {r.doc_id: r.spans for r in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert len(got) == len(rows) and got[100] == got[101] == [] and len(got[None]) == 1
    for i, (text, want) in enumerate(KNOWN.items()):
        assert [(s.kind, text[s.start:s.end]) for s in got[i] if s.kind != "guess"] == want, text
    assert secret_scan.secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_values_that_are_hard_to_guess():
    found = lambda text: [text[a:b] for kind, a, b, _ in secret_scan.find_spans(text, lambda v: guessing.guess_bits(v, WORDS)) if kind == "guess"]
    assert found("Passwort: xK9#mQ2$vL!w.") == ["xK9#mQ2$vL!w"]
    assert found("see https://joe:pX7!kk29$Zq@host/ and pwd = Qm83&hT0^x") == ["pX7!kk29$Zq", "Qm83&hT0^x"]
    for text in ("password: required", "password: correct-horse", "pwd: qwertyuiop", "pwd: ********", "pwd: 2024-01-31", "xK9#mQ2$vL!w"):
        assert found(text) == [], text
    assert found(f"token = {HEX}") == []  # has a known form


def test_cheapest_cut_matches_all_cuts():
    """Against every way to cut short values, whose different letters leave no repeat or walk, into words and characters."""
    words = {"qmf": 2.0, "mfz": 0.0, "fzoq": 14.5, "oqm": 6.5, "zoqmf": 3.0}
    for value in map("".join, permutations("qmfzo")):
        costs = []
        for cuts in product([False, True], repeat=4):
            places = [0, *(i for i, cut in enumerate(cuts, 1) if cut), 5]
            pieces = [value[i:j] for i, j in zip(places, places[1:])]
            if all(len(p) == 1 or p in words for p in pieces):
                costs.append(sum(guessing.LETTER_BITS if len(p) == 1 else guessing.KIND_BITS + words[p] for p in pieces))
        assert abs(guessing.guess_bits(value, words) - min(costs)) < 1e-9


def test_patterns_are_cheap_and_random_values_are_not():
    bits = lambda value: guessing.guess_bits(value, WORDS)
    assert all(bits(v) < secret_scan.LEAST_BITS for v in ("P@ssw0rd", "qwertyuiop", "zaq12wsx", "a" * 5000, "abc123" * 50, "31-12-1999", "Summer2024!", "correcthorsebattery"))
    rng = random.Random(3)
    assert all(bits("".join(rng.choice("abcdefghijkmnpqrstuvwxyz23456789") for _ in range(16))) > 50 for _ in range(50))
    assert bits("") == 0 and bits("İstanbul") > 0


def test_documents_report(spark, tmp_path):
    text = f"secret = {HEX} and {KEY}"
    long = "word " * 300_000 + text
    spark.createDataFrame([(1, text), (2, None), (3, long)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    spans = lambda at: f"assign:{at}:{at + 41},hex:{at + 9}:{at + 41},access:{at + 46}:{at + 66}"
    for i, at in ((1, 0), (3, 1_500_000)):
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].spans) == (1, 1, 1, spans(at))
        assert got[i].base_sha256 == hashlib.sha256(spans(at).encode()).hexdigest()
    assert (got[2].n_assign, got[2].spans, got[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
