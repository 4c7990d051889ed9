"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of three letters; letters in between lower the
weight but do not stop the match, so spellings with gaps or inserted characters stay close to
the insult they hide. The kernel against a few landmark words (Nyström) gives each word a
short vector, and a linear support vector machine separates insults from other words.

A kernel against a landmark is a sum over subsequences, so the trained machine folds into one
weight for each subsequence, and scoring a text needs neither landmarks nor vectors.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import rolling
from rankwise.llm.language import fold
from rankwise.llm.sampling import drawn

#: Letters are 1-26, bytes beyond ASCII share 27-31, all else is 0.
SYMBOL = np.zeros(256, np.uint16)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = 27 + np.arange(128) % 5
#: Subsequences of three symbols span at most REACH bytes and lose DECAY for each.
DECAY, REACH = 0.7, 6
GAPS = [(a, b) for b in range(2, REACH) for a in range(1, b)]
LANDMARKS = 240
#: A telling word is at least so many times as frequent in toxic texts as in clean ones.
TELLING_RATE = 8
#: Most labelled texts of each class that training reads, drawn by a hash of the id.
SAMPLE_PER_CLASS = 2500
PREDICT_FROM = 0.3
#: Marks that may stand around a word.
MARKS = string.punctuation.encode()


def word_sums(table: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the rows of `table` over each word's weighted subsequences, scaled by its length."""
    symbols, n = SYMBOL[data], len(data)
    left = np.zeros(n, np.int64)  # bytes from here to the end of the word
    length = ends - starts
    inside = np.repeat(starts - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
    left[inside] = np.repeat(ends, length) - inside
    total = np.zeros((n, *table.shape[1:]), np.float32)
    for a, b in GAPS:
        if n > b:
            code = (symbols[: n - b] << 10) | (symbols[a : n - b + a] << 5) | symbols[b:]
            value = table[code] * np.float32(DECAY ** (b + 1))
            value[left[: n - b] <= b] = 0
            total[: n - b] += value
    norm = np.zeros(REACH + 1)
    norm[3:] = np.cumsum([sum(DECAY ** (2 * b + 2) for a, b in GAPS if b == k) for k in range(2, REACH)])
    # squared length of a word's vector if no subsequence occurs twice: one term for each start
    square = np.cumsum(norm)[np.minimum(length, REACH)] + np.maximum(length - REACH, 0) * norm[-1]
    sums = np.add.reduceat(total, starts, axis=0) if len(starts) else total[:0]
    scale = 1 / np.sqrt(np.maximum(square, 1e-9))
    return sums * (scale if table.ndim == 1 else scale[:, None]).astype(np.float32)


def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return np.frombuffer(b" ".join(words) + b" ", np.uint8), np.r_[0, ends[:-1] + 1], ends


def kernel(words: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence weights of each landmark in `others`, and its kernel with each word."""
    table = np.zeros((1 << 15, len(others)), np.float32)
    for k, word in enumerate(others):
        symbols, square = SYMBOL[np.frombuffer(word, np.uint8)].astype(np.int64), 0.0
        for a, b in GAPS:
            for i in range(len(symbols) - b):
                table[(symbols[i] << 10) | (symbols[i + a] << 5) | symbols[i + b], k] += DECAY ** (b + 1)
                square += DECAY ** (2 * b + 2)
        table[:, k] /= max(square, 1e-9) ** 0.5
    return table, np.vstack([word_sums(table, *joined(words[i : i + 2000])) for i in range(0, len(words), 2000)])


def telling_words(toxic: list[set[bytes]], clean: Counter, n_clean: int, times: int = 3) -> list[bytes]:
    """Words far more frequent in toxic texts that together cover each of them up to `times` times.

    `clean` counts the `n_clean` clean texts that hold a word. A few of them may quote an insult or
    have a wrong label. Half a text is added to a word that clean texts hold, so that chance tells less.
    """
    seen = Counter(w for words in toxic for w in words if len(w) > 3)
    most = {w: TELLING_RATE * (n + 0.5) * len(toxic) / n_clean for w, n in clean.items()}
    telling = Counter({w: n for w, n in seen.items() if n > 2 and n >= most.get(w, 0)})
    held = {w: [i for i, words in enumerate(toxic) if w in words] for w, _ in telling.most_common(2000)}
    need, chosen = np.full(len(toxic), times), []
    while held:
        gain = {w: int((need[docs] > 0).sum()) for w, docs in held.items()}
        best = max(gain, key=lambda w: (gain[w], w))
        if gain[best] < 3:
            break
        need[held.pop(best)] -= 1
        chosen.append(best)
    return chosen


def fit_machine(vectors: np.ndarray, truth: np.ndarray, weight: np.ndarray, steps: int = 400) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by accelerated descent."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    weight = weight / weight.sum()
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + 1e-4)
    now = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - truth * (x @ ahead))
        new = ahead - rate * (1e-4 * ahead - 2 * x.T @ (weight * truth * slack))
        ahead, now = new + step / (step + 3) * (new - now), new
    return now


class Model:
    """Weight of each subsequence, the bias, and slope and offset of the probability."""

    def __init__(self, table: np.ndarray, bias: float, slope: float = 1.0, offset: float = 0.0):
        self.table, self.bias, self.slope, self.offset = table, bias, slope, offset

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Margin of the most toxic word of each text; -2 at least, also without words."""
        starts, ends, words = rolling.word_spans(data, bounds)
        scores = np.maximum(word_sums(self.table, data, starts, ends) + self.bias, -2)
        found = np.full(len(bounds) - 1, -2.0)
        some = np.flatnonzero(np.diff(words))
        if len(some):
            found[some] = np.maximum.reduceat(scores, words[some])
        return found

    def chance(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def train(texts: list[str], toxic: list[int], seed: int = 1) -> Model:
    """Learn from labelled texts. Their most telling words stand for the toxic sentences, and
    clean words that the machine takes for insults are added to training twice."""
    rng = np.random.default_rng(seed)
    words = [{w for w in t.lower().encode().split() if len(w) <= 40} for t in texts]
    clean = Counter(w for found, label in zip(words, toxic) if not label for w in found)
    insults = telling_words([found for found, label in zip(words, toxic) if label], clean, max(1, len(toxic) - sum(toxic)))
    # an insult that a clean text quotes, perhaps with marks around it, is no example of a harmless word
    known = {w.strip(MARKS) for w in insults}
    others = sorted(w for w in clean if w.strip(MARKS) not in known)
    if not insults or not others:
        return Model(np.zeros(1 << 15, np.float32), -1.0, 1.0, -2.0)
    draw = lambda n: [others[i] for i in rng.choice(len(others), min(n, len(others)), replace=False)]
    negatives = draw(6000)
    landmarks = insults[: LANDMARKS // 2] + draw(LANDMARKS // 2)
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    pieces = [(np.concatenate(raw[i : i + 50]), np.r_[0, np.cumsum([len(r) for r in raw[i : i + 50]])]) for i in range(0, len(raw), 50)]
    for _ in range(3):
        table, against = kernel(insults + negatives, landmarks)
        _, among = kernel(landmarks, landmarks)
        values, axes = np.linalg.eigh((among + among.T) / 2)
        project = axes / np.sqrt(np.maximum(values, 1e-3))
        truth = np.r_[np.ones(len(insults)), -np.ones(len(negatives))]
        weight = np.r_[np.full(len(insults), 1 / len(insults)), np.full(len(negatives), 3 / len(negatives))]
        machine = fit_machine(against @ project, truth, weight)
        model = Model((table @ (project @ machine[:-1])).astype(np.float32), float(machine[-1]))
        scores = np.concatenate([word_sums(model.table, *joined(others[i : i + 20000])) for i in range(0, len(others), 20000)])
        hard = np.argsort(-scores)[:1500]
        negatives = list(dict.fromkeys(negatives + [others[i] for i in hard]))
    margins = np.concatenate([model.margins(*piece) for piece in pieces])
    x, y = np.column_stack([margins, np.ones(len(margins))]), np.array(toxic, float)
    curve = np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a logistic curve over the margins
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        curve -= np.linalg.solve(bend, x.T @ (p - y) + 1e-2 * curve)
    return Model(model.table, model.bias, *curve)


def score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, bounds in rolling.text_pieces(batch.column("text")):
                chance = model.chance(model.margins(data, bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, after - first), pa.array(chance.astype(np.float64)),
                     pa.array((chance >= PREDICT_FROM).astype(np.int32))], ["id", "score", "predicted"])
    return run


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
             sample: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text of `docs`, learning from `labels` (the id column and 0 or 1).

    Training uses at most `sample` labelled texts of each class, drawn by a hash of the id.
    Returns a row for each row of `docs`: the id column, score (0 to 1) and predicted (1 from
    `PREDICT_FROM` on). Null and empty texts get the lowest score. Other columns are left out,
    ids may be null or repeated, and an empty table gives an empty result. Without toxic
    examples every text scores low.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.xxhash64(F.col(id_col)).alias("draw"))
    few = drawn(given.where("label in (0, 1)"), "label", "draw", sample)
    # at most 2 * sample ids
    known = (rows.join(F.broadcast(few.select("id", "label")), "id").where("text is not null")
             .select("label", "text", F.xxhash64("id", "text").alias("draw"))
             .orderBy("draw").limit(2 * sample).collect())
    model = train([r.text for r in known], [r.label for r in known])
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score(model), f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one fold of four is held out from training."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
