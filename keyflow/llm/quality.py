"""Quality filtering: fixed rules, then a calibrated n-gram classifier.

The rules count words, symbols, repeated lines and repeated five-word windows
of a whole text.  The classifier is a logistic regression on hashed word and
byte n-grams, learned from labelled documents; its score is turned into a
probability on labelled documents that it did not learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import HASHES, WordHashes, balanced_sample, fresh, mix, small_batches, window_hashes
from keyflow.llm.features import gram_slots

SYMBOLS = "#*$%&|<>"
BITS = 16
#: Labelled documents of each quality that a model is fitted on.
TEXTS_PER_LABEL = 1500
#: Lowest probability of good quality that is kept.
LEAST_PROBABILITY = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ",base_failed:boolean,probability:double,kept:boolean>"


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """Words inside a window of ``size`` words that the text holds twice or more."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    inside = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    return int((np.cumsum(inside)[:-1] > 0).sum())


def measure(text: str, data: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, ...]:
    """The text's MEASURES.  Words are separated by ASCII white space."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - sum(map(len, words))),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
    )


def slots(data: bytes, hashes: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of words and word pairs, and of 3- and 4-byte grams."""
    pairs = window_hashes(hashes, 2)
    words = (mix(np.concatenate([hashes, pairs])) >> np.uint64(64 - bits)).astype(np.int64)
    grams = np.concatenate([gram_slots(data, 3, bits), gram_slots(data, 4, bits)])
    return words, grams.astype(np.int64)


@dataclass
class QualityModel:
    words: np.ndarray  # weight of each slot
    grams: np.ndarray
    bias: float
    slope: float = 1.0  # probability = 1 / (1 + exp(-(slope * score + shift)))
    shift: float = 0.0

    def score(self, data: bytes, hashes: np.ndarray) -> float:
        w, g = slots(data, hashes)
        return self.bias + (float(self.words[w].mean()) if len(w) else 0.0) + (float(self.grams[g].mean()) if len(g) else 0.0)

    def probability(self, data: bytes, hashes: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.score(data, hashes) + self.shift, -40, 40))))


def calibrate(scores: np.ndarray, good: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the scores (Newton's method)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    # Soft targets keep the curve finite where the classes do not overlap.
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
    return float(w[0]), float(w[1])


def fit(texts: list[str], good: np.ndarray, steps: int = 150, rate: float = 2.0) -> QualityModel:
    """Learn from four fifths of the texts of each kind and calibrate on the rest, or
    on all texts where the rest has one kind only.

    Without texts of both kinds there is nothing to tell apart: the model then
    gives every text the probability of the kind it saw, or 1 when it saw none."""
    if len(set(good.tolist())) < 2:
        empty = np.zeros(1 << BITS, np.float32)
        return QualityModel(empty, empty, 0.0, 0.0, 40.0 if good.all() else -40.0)
    known, rows = WordHashes(), []
    for text in texts:
        data = text.encode()
        rows.append(slots(data, known.of(data.split())))
    size = 1 << BITS
    row, column, value = [], [], []
    for i, parts in enumerate(rows):
        for part, offset in zip(parts, (0, size)):
            found, n = np.unique(part, return_counts=True)
            row.append(np.full(len(found), i))
            column.append(found + offset)
            value.append(n / max(len(part), 1))
    row, column, value = np.concatenate(row), np.concatenate(column), np.concatenate(value)
    place = np.where(good == 1, np.cumsum(good), np.cumsum(1 - good))
    learn = place % 5 != 0
    held = ~learn if len(set(good[~learn].tolist())) == 2 else np.ones(len(texts), bool)
    balance = np.where(good == 1, 0.5 / good[learn].sum(), 0.5 / (1 - good)[learn].sum()) * learn
    weights, bias, seen, seen_bias = np.zeros(2 * size), 0.0, np.full(2 * size, 1e-12), 1e-12
    for _ in range(steps):
        score = bias + np.bincount(row, value * weights[column], len(texts))
        error = (good - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) * balance
        step = np.bincount(column, value * error[row], 2 * size) - 1e-7 * weights
        seen += step * step
        seen_bias += error.sum() ** 2
        weights += rate * step / np.sqrt(seen)
        bias += 0.1 * error.sum() / np.sqrt(seen_bias)
    score = bias + np.bincount(row, value * weights[column], len(texts))
    slope, shift = calibrate(score[held], good[held])
    return QualityModel(weights[:size].astype(np.float32), weights[size:].astype(np.float32), bias, slope, shift)


def fit_from(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Fit on at most about ``per_label`` labelled documents of each quality.

    A document labelled more than once counts as good if any label says so."""
    one = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    chosen = balanced_sample(one, "_good", "doc_id", per_label)
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    got = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(got["text"].to_pylist(), got["_good"].to_numpy().astype(np.int64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return HASHES.of(words)


def judge(model, least_probability: float, fewest_words: int, most_repeated: int) -> Column:
    """Arrow function of a text column: its measures, rule and classifier verdicts."""

    @F.arrow_udf(VERDICT)
    def quality(texts: pa.Array) -> pa.Array:
        m: QualityModel = model.value
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            data = text.encode()
            words = data.split()
            hashes = word_hashes(words)
            found = measure(text, data, words, hashes)
            failed = found[0] < fewest_words or 100 * found[4] > most_repeated * found[0]
            p = m.probability(data, hashes)
            rows.append((*found, failed, p, not failed and p >= least_probability))
        columns = list(zip(*rows)) or [()] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], [*MEASURES, "base_failed", "probability", "kept"]
        )

    return quality.asNondeterministic()




def assess(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    out: str = "quality",
    least_probability: float = LEAST_PROBABILITY,
    fewest_words: int = 10,
    most_repeated: int = 20,
) -> DataFrame:
    """``docs`` with a struct ``out`` of measures and verdicts.

    A text fails the rules with fewer than ``fewest_words`` words, or when over
    ``most_repeated`` percent of its words lie in repeated windows.  A null text
    has no words.  A column named ``out`` is replaced."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, judge(shared, least_probability, fewest_words, most_repeated)(F.col(text)))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its measures and whether it is kept."""
    out = fresh("quality")
    judged = assess(docs.select("doc_id", "text"), fit_from(docs, labels), out=out)
    return judged.select("doc_id", f"{out}.*")
