"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its subwords, the short byte sequences inside and at
the edges of its words. Embeddings and softmax are trained together by stochastic gradient
descent on snippets of labelled texts. A temperature fitted on texts set aside makes the
score a probability, and texts whose score stays under `REJECT_BELOW` are marked as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.sampling import drawn

BUCKET_BITS, DIMENSIONS = 16, 16
SUBWORD_BYTES = (2, 3, 4)
#: Most labelled texts that one language gives to training, drawn by a hash of the id.
SAMPLE_PER_LANGUAGE = 1000
SNIPPET_BYTES = 240
#: Characters of a training text that leave the tasks; snippets are cut from these.
PART_LENGTH = 4 * SNIPPET_BYTES
REJECT_BELOW = 0.5
UNKNOWN = "und"

#: Lower-case letters and bytes beyond ASCII stay; all else is the edge of a word.
FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = FOLD[97:123]
FOLD[128:] = np.arange(128, 256)


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """For each subword length, the bucket of the subword that starts at each byte."""
    folded = FOLD[data].astype(np.uint64)
    found, code = [], folded
    for size in range(2, max(SUBWORD_BYTES) + 1):
        code = (code[:-1] << np.uint64(8)) | folded[size - 1 :]
        if size in SUBWORD_BYTES:
            found.append(((code * np.uint64(rolling.BASE)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return found


def totals(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean row of `table` over the subwords of each text of a piece."""
    rows, sums = len(bounds) - 1, np.zeros((len(bounds) - 1, table.shape[1]))
    count = np.zeros(rows)
    for size, buckets in zip(SUBWORD_BYTES, subwords(data)):
        ends = np.maximum(bounds[1:] - size + 1, bounds[:-1])
        some = np.flatnonzero(ends > bounds[:-1])
        if len(some):
            edges = np.ravel(np.column_stack([bounds[:-1][some], ends[some]]))
            values = np.vstack([table[buckets], np.zeros((1, table.shape[1]), table.dtype)])
            sums[some] += np.add.reduceat(values, edges, axis=0)[::2]
            count[some] += ends[some] - bounds[:-1][some]
    return sums / np.maximum(count, 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 1, epochs: int = 4) -> tuple[list[str], np.ndarray]:
    """(languages, table): the logits of a text are the mean of the table's rows of its subwords."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    number = {language: i for i, language in enumerate(languages)}
    held, snippets = [], []
    for i, (text, label) in enumerate(zip(texts, labels)):
        raw = text.encode()
        for _ in range(2 if i % 10 else 1):
            size = int(rng.integers(12, SNIPPET_BYTES))
            at = int(rng.integers(0, max(1, len(raw) - size)))
            (snippets if i % 10 else held).append((np.frombuffer(raw[at : at + size], np.uint8), number[label]))
    snippets, held = [s for s in snippets if len(s[0]) >= 4], [s for s in held if len(s[0]) >= 4]
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    steps, step = max(1, epochs * -(-len(snippets) // 32)), 0
    for _ in range(epochs):
        order = rng.permutation(len(snippets))
        for first in range(0, len(order), 32):
            batch = [snippets[i] for i in order[first : first + 32]]
            features = [np.concatenate(subwords(data)) for data, _ in batch]
            sizes = np.array([len(f) for f in features])
            buckets, row = np.concatenate(features), np.repeat(np.arange(len(batch)), sizes)
            hidden = np.add.reduceat(embedding[buckets], np.r_[0, np.cumsum(sizes)[:-1]], axis=0) / sizes[:, None]
            error = softmax(hidden @ weights)
            error[np.arange(len(batch)), [label for _, label in batch]] -= 1
            rate = 1 - step / steps
            back = (error @ weights.T) / sizes[:, None]
            weights -= 0.5 * rate * hidden.T @ error
            np.subtract.at(embedding, buckets, rate * back[row])
            step += 1
    table = embedding @ weights
    if held:
        data = np.concatenate([d for d, _ in held])
        logits = totals(table, data, np.r_[0, np.cumsum([len(d) for d, _ in held])])
        truth = np.array([label for _, label in held])
        loss = lambda scale: -np.log(softmax(scale * logits)[np.arange(len(truth)), truth] + 1e-12).mean()
        table = table * min(2.0 ** np.arange(-3, 5.5, 0.5), key=loss)
    return languages, table.astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict(languages: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                chances = softmax(totals(table, data, bounds))
                best, known = chances.argmax(axis=1), list(map(has_letter, batch.column("text").slice(first, after - first).to_pylist()))
                score = np.where(known, chances.max(axis=1), 0.0)
                names = [languages[i] if k else UNKNOWN for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array(names), pa.array(score), pa.array(score >= REJECT_BELOW)],
                    ["id", "lang_pred", "score", "sure"])
    return run


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             sample: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every whole text of `docs`, learning from `labelled`.

    Training uses at most `sample` texts of each language, drawn by a hash of the id, and of each at most
    `PART_LENGTH` characters; rows of
    `labelled` without text or language are left out. Returns a row for each row of `docs`: the
    id column, lang_pred, score (probability of lang_pred) and sure (the score is at least
    `REJECT_BELOW`). Null texts and texts without a letter are `und` with score 0. Other columns
    are left out, ids may be null or repeated, and an empty table gives an empty result. Without
    any labelled text there is nothing to predict, and every text is `und`.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw"))
    few = drawn(known.where("lang is not null and text is not null"), "lang", "draw", sample)
    # training reads snippets only: of a long text, one part from a place drawn by its hash
    place = F.pmod("draw", F.greatest(F.length("text") - PART_LENGTH, F.lit(0)) + 1) + 1
    few = few.select("lang", F.substring("text", place.cast("int"), F.lit(PART_LENGTH)).alias("text"), "draw").orderBy("lang", "draw").collect()
    few = [(r.lang, r.text) for r in few if has_letter(r.text)]
    languages, table = train([t for _, t in few], [lang for lang, _ in few]) if few else ([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict(languages, table), f"id {kind}, lang_pred string, score double, sure boolean")
            .withColumnRenamed("id", id_col))


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; one fold of five is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, docs.where(fold("doc_id", 5) != 0))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "sure")
