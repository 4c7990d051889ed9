"""Find secrets in texts: keys of known form, and values in the place of a password that are hard to guess.

Three plain patterns find assigned secrets, access keys and long hex strings. Other values that a text
presents as a password or key are judged by the guesses they take (see `guessing`): placeholders,
words and keyboard walks are cheap, real secrets are not. The known words are those common in the
running text of the documents themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.guessing import SHORTEST_WORD, guess_bits
from rankwise.llm.storage import settled, stored

#: (kind, pattern, the group whose length counts, its least length)
FORMS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
#: Values that a text presents as a password or key, in several languages, or as the password in an address.
CONTEXTS = (
    re.compile(r"""(?i:pass(?:word|wd|phrase|code|wort)|pwd|kennwort|mot de passe|contraseña|clave|secret|token|credentials?|(?:api|access|private)[_ -]?key)"""
               r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"'<>]{6,})"""),
    re.compile(r"""://[^\s/:@]+:([^\s/@]{6,})@"""),
)
#: How rare a known word may be, and the bits from which a value counts as a secret.
RARE, LEAST_BITS = 500_000, 40.0
#: Different words that a task counts before it passes them on; texts handled at once.
COUNTED, TEXTS = 500_000, 256
SPANS = "array<struct<kind string, start int, end int, bits double>>"


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            part = batch.slice(first, TEXTS)
            yield part, part.column("text").to_pylist()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that follow another word, which a secret after its name and a sign does not."""
    counts = Counter()
    out = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    for _, texts in texts_of(batches):
        for text in texts:
            words = (text or "").lower().split(" ")
            counts.update(word for before, word in zip(words, words[1:]) if word.isalpha() and before.isalpha())
        if len(counts) > COUNTED:
            yield out()
            counts.clear()
    yield out()


def common_words(docs: DataFrame, text_col: str) -> dict[str, float]:
    """Words that make up at least one in `RARE` of all running words, so no more than `RARE`, with the bits to guess them."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count_words, "word string, n long")
    sums = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = sums.agg(F.sum("n")).first()[0] or 0
    return {r.word: log2(total / r.n) for r in sums.where((F.length("word") >= SHORTEST_WORD) & (F.col("n") * RARE >= total)).collect()}


def find_spans(text: str, bits) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, bits) of all secrets of a text, by start, then kind in the order given here."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(FORMS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind, bits(m[2]) if kind == "assign" else None))
    known = sorted((start, end) for start, _, end, *_ in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    done = 0
    for m in sorted((m for pattern in CONTEXTS for m in pattern.finditer(text)), key=lambda m: m.start(1)):
        value, start = m[1].rstrip(".,;:!?)"), m.start(1)
        end, before = start + len(value), bisect_right(starts, start)
        if end > done and not (before and reach[before - 1] >= end) and (cost := bits(value)) >= LEAST_BITS:
            found.append((start, len(FORMS), end, "guess", cost))
            done = end
    return [(kind, start, end, cost) for start, _, end, kind, cost in sorted(found, key=lambda x: x[:3])]


def scan(words: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = lru_cache(10_000)(lambda value: guess_bits(value, words))
        fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())]))
        for batch, texts in texts_of(batches):
            spans = [[dict(zip(("kind", "start", "end", "bits"), s)) for s in find_spans(text or "", bits)] for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, fields)], ["id", "spans"])
    return run


@settled
def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Returns a row for each row of `docs`: the id column and spans, an array of kind, start, end (in
    code points, end exclusive) and bits, by start. Kinds: `assign` (a secret assigned to a name
    such as token), `access` (an access key id), `hex` (a long hex string), and `guess` (another value
    in the place of a password that takes 2**`LEAST_BITS` guesses or more). Bits are the guesses for
    the value, null for `access` and `hex`. Matches of one kind do not overlap. Words that are common
    in the texts count as known. Null and empty texts have no spans, ids may be null or
    repeated, other columns are left out, and an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    words = common_words(docs, text_col)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan(words), f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: how many of each known form, a digest of these, and all spans as text."""
    found = secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "guess")), 256).alias("base_sha256"), listed("spans").alias("spans"))
