"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams.  Every
language has a few centroids, found by spherical k-means on its labelled
texts, so a language written in different ways is not averaged into one point.
A text takes the language of the centroid with the highest cosine, and is
rejected where even that centroid is farther than a fixed distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import balanced_sample, fresh, remainder_of_id, small_batches
from keyflow.llm.features import gram_slots

UNKNOWN = "und"
PREDICTION = "struct<lang:string,score:double,rejected:boolean>"
#: Labelled texts per language that a model is fitted on.
TEXTS_PER_LANGUAGE = 600


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray  # one row for each centroid, length 1
    owner: np.ndarray  # index into languages of each centroid
    idf: np.ndarray
    bits: int
    farthest: float

    def vector(self, text: str) -> np.ndarray:
        return weigh(counts(text, self.bits), self.idf)


def counts(text: str, bits: int) -> np.ndarray:
    """How often each slot of the lower-cased text's 2-, 3- and 4-byte grams occurs."""
    data = b" " + text.lower().encode() + b" "
    total = np.zeros(1 << bits, np.float32)
    for size in (2, 3, 4):
        total += np.bincount(gram_slots(data, size, bits), minlength=1 << bits)
    return total


def weigh(count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(count) * idf
    return vector / max(float(np.sqrt(vector @ vector)), 1e-9)


def cluster(vectors: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Centroids of at most ``k`` clusters by cosine; starts from spread-out rows."""
    picked = [0]
    nearest = vectors @ vectors[0]
    while len(picked) < min(k, len(vectors)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[picked[-1]])
    centers = vectors[picked]
    for _ in range(steps):
        own = (vectors @ centers.T).argmax(1)
        sums = np.stack([vectors[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centers)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def fit(texts: list[str], languages: list[str], per_language: int = 4, bits: int = 12, farthest: float = 0.95) -> LanguageModel:
    """A model from labelled texts; ``farthest`` is the largest accepted cosine distance."""
    names = sorted(set(languages))
    count = np.stack([counts(t, bits) for t in texts]) if texts else np.zeros((0, 1 << bits), np.float32)
    idf = np.log((1 + len(texts)) / (1 + (count > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    vectors = np.stack([weigh(c, idf) for c in count]) if texts else count
    label = np.array([names.index(x) for x in languages], np.int64)
    centers = [cluster(vectors[label == i], per_language) for i in range(len(names))]
    owner = np.repeat(np.arange(len(names)), [len(c) for c in centers])
    return LanguageModel(names, np.concatenate([*centers, np.zeros((0, 1 << bits), np.float32)]), owner, idf, bits, farthest)


def fit_from(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``per_language`` labelled texts of each language."""
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang")
    got = balanced_sample(rows, "lang", "doc_id", per_language).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    return fit(got["text"].to_pylist(), got["lang"].to_pylist())


def predict(model) -> Column:
    """Arrow function of a text column; ``model`` is a broadcast LanguageModel."""

    @F.arrow_udf(PREDICTION)
    def language(texts: pa.Array) -> pa.Array:
        m: LanguageModel = model.value
        lang, score, rejected = [], [], []
        for text in texts.to_pylist():
            if not text or not m.languages or not any(map(str.isalpha, text)):
                lang.append(UNKNOWN)
                score.append(0.0)
                rejected.append(True)
                continue
            cosines = m.centroids @ m.vector(text)
            best = int(cosines.argmax())
            lang.append(m.languages[m.owner[best]])
            score.append(min(max(float(cosines[best]), 0.0), 1.0))
            rejected.append(1 - score[-1] > m.farthest)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    return language.asNondeterministic()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct ``out``: lang, score (cosine, 0 to 1) and rejected.

    Texts that are null or have no letter are ``und`` and rejected; so is every
    text when the model knows no language.  Rejected texts with letters still
    name the nearest language.  A column named ``out`` is replaced."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, predict(shared)(F.col(text)))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document, learning only from three quarters of them by id."""
    fold = remainder_of_id("doc_id", 4) == 2
    model = fit_from(docs.where(~fold))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        F.coalesce(fold, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that no known language is near."""
    out = fresh("language")
    return identify(docs, fit_from(docs), out=out).where(~F.col(f"{out}.rejected")).drop(out)
