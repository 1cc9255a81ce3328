"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them;
each counts once per text. Training keeps a learning rate for every
coordinate, and the L1 term leaves most weights at exactly zero, so the
model is a short list of (feature, weight) that is broadcast to score all
texts where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.samples import labelled_sample
from cohortkit.llm.words import NOT_ALPHANUMERIC, hash_words, mix, slices


@dataclass(frozen=True)
class Ftrl:
    """Settings of features and training; the model is trained on at most 2 x ``rows`` texts."""

    rows: int = 8_000
    bits: int = 22
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    passes: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def text_features(texts: list[bytes | None], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct features of each text, end to end, and where each text's begin."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    h, text = words.hashes, words.text_of_word().astype(np.uint64)
    found = [(text << np.uint64(bits)) | (h >> np.uint64(64 - bits))]
    for gap in (1, 2):
        if len(h) > gap:
            pair = mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])
            joined = (text[:-gap] << np.uint64(bits)) | (pair >> np.uint64(64 - bits))
            found.append(joined[text[:-gap] == text[gap:]])
    found = np.sort(np.concatenate(found))
    # Not np.unique: it puts integers in a hash table first, which takes many times longer.
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    found = found[new]
    first = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(bits))
    return (found & np.uint64((1 << bits) - 1)).astype(np.int32), first


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, ftrl: Ftrl) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias, from one sequence of sparse binary rows."""
    z, n = np.zeros(1 << ftrl.bits), np.zeros(1 << ftrl.bits)
    z0 = n0 = bias = 0.0

    def weights(z, n):
        return -(z - np.sign(z) * ftrl.l1) * (np.abs(z) > ftrl.l1) / (
            (ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2)

    order = np.random.default_rng(1)
    for _ in range(ftrl.passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w, seen = weights(z[at], n[at]), n[at]
            bias = -z0 / ((ftrl.beta + np.sqrt(n0)) / ftrl.alpha)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / ftrl.alpha * w
            n[at] += g * g
            z0 += g - (np.sqrt(n0 + g * g) - np.sqrt(n0)) / ftrl.alpha * bias
            n0 += g * g
    return weights(z, n), float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, ftrl: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    Without labelled rows the model knows nothing and gives every text 0.5.
    """
    sample, shares = labelled_sample(docs, labels, ftrl.rows)
    if not shares:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, ftrl.bits)

    def featurise(batches):
        for part, texts in slices(batches):
            found, first = text_features(texts, ftrl.bits)
            yield pa.RecordBatch.from_arrays(
                [part.column("place"), part.column("label").cast(pa.int32()),
                 pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)],
                          pa.binary())], ["place", "label", "features"])

    def fit(batches):
        held = [(place, label, np.frombuffer(packed, np.int32)) for batch in batches
                for place, label, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        held.sort(key=lambda row: row[:2])  # arrival order differs between runs
        w, bias = fit_ftrl([r[2] for r in held], np.array([r[1] for r in held]), ftrl)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(w[used], bias))],
            ["feature", "weight"])

    learned = (sample.select(F.xxhash64("doc_id").alias("place"), "label", "text")
               .mapInArrow(featurise, "place long, label int, features binary").repartition(1)
               .mapInArrow(fit, "feature long, weight double")).toPandas().sort_values("feature")
    # Undo the shift in the odds that comes from sampling one label more thinly.
    bias = learned.weight.iloc[0] + np.log(shares.get(0, 1.0) / shares.get(1, 1.0))
    return ToxicityModel(learned.feature.to_numpy()[1:], learned.weight.to_numpy()[1:],
                         float(bias), ftrl.bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the whole text is toxic.

    A null or empty text gets the score of a text without any known feature.
    Columns other than text pass through; one named score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        weights = np.zeros(1 << m.bits)
        weights[m.features] = m.weights
        for part, texts in slices(batches):
            found, first = text_features(texts, m.bits)
            sums = np.concatenate([[0.0], np.cumsum(weights[found])])
            total = np.clip(sums[first[1:]] - sums[first[:-1]] + m.bias, -35, 35)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-total)))],
                                             [*part.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{kinds}, score double")
