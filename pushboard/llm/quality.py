"""A text quality classifier learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: few documents are known to be good and the rest
are a mixture of good and bad. With the share of good documents (the class
prior) the risk of a classifier follows from these two samples alone; the part
that stands for bad documents is kept from falling below zero, where it would
only fit noise. The classifier sees the style of a text, never its metadata.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushboard.llm.arrow_text import by_slices, text_bytes
from pushboard.session import ship_package

#: Signs with a class of their own; other bytes are lower case, upper case, digit, space, further signs or non-ASCII.
OWN_SIGNS = "\n.,!?|#$%&*-_\"':/@"
#: Documents to learn from, of each of the two samples.
SAMPLE_ROWS = 6000


def _classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for byte in range(256):
        sign = chr(byte)
        if sign in OWN_SIGNS:
            classes[byte] = 6 + OWN_SIGNS.index(sign)
        elif byte >= 128:
            classes[byte] = 5
        else:
            classes[byte] = 0 if sign.islower() else 1 if sign.isupper() else 2 if sign.isdigit() else 3 if sign.isspace() else 4
    return classes


CLASSES = _classes()
N = int(CLASSES.max()) + 1
FEATURES = N * N + 4


def style(texts: pa.Array) -> np.ndarray:
    """One row per text: root shares of neighbouring sign classes, length, and how much of it repeats."""
    raw, bounds = text_bytes(texts)
    n = np.diff(bounds)
    classes = CLASSES[raw]
    owner = np.repeat(np.arange(len(n)), n)
    pairs = (owner[:-1] * N + classes[:-1]) * N + classes[1:]
    within = owner[:-1] == owner[1:]
    counts = np.bincount(pairs[within], minlength=len(n) * N * N).reshape(len(n), N * N)
    shares = np.sqrt(counts / np.maximum(n - 1, 1)[:, None])
    rest = np.zeros((len(n), 4))
    rest[:, 0] = np.log1p(n) / 10
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").split()
        if words:
            lines = [line for line in text.split("\n") if line]
            pairs_of_words = set(zip(words, words[1:]))
            rest[i, 1:] = 1 - len(set(lines)) / max(len(lines), 1), 1 - len(pairs_of_words) / max(len(words) - 1, 1), len(text) / len(words) / 20
    return np.hstack([shares, rest]).astype(np.float32)


class QualityModel:
    """A logistic model over standardised style features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, bias: float):
        self.mean, self.scale, self.weights, self.bias = mean, scale, weights, bias

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative positive-unlabelled logistic risk by gradient descent.

    ``prior`` is the share of good documents among the unlabelled.
    """
    every = np.vstack([positive, unlabelled])
    mean, scale = every.mean(0), every.std(0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    weights, bias = np.zeros(p.shape[1]), 0.0
    first, second = np.zeros(p.shape[1] + 1), np.zeros(p.shape[1] + 1)
    for step in range(1, steps + 1):
        at_p, at_u = p @ weights + bias, u @ weights + bias
        of_p, of_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        good = prior * (of_p - 1) / len(p)
        bad_u, bad_p = of_u / len(u), prior * of_p / len(p)
        if bad_risk >= 0:
            slope_p, slope_u = good - bad_p, bad_u
        else:  # step back until the bad documents' risk is possible again
            slope_p, slope_u = bad_p, -bad_u
        gradient = np.append(slope_p @ p + slope_u @ u + decay * weights, slope_p.sum() + slope_u.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(mean, scale, weights, float(bias))


def _style_column(text: Column | str) -> Column:
    @F.arrow_udf("array<float>")
    def styled(texts: pa.Array) -> pa.Array:
        def rows(part: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * FEATURES), pa.array(style(part).ravel()))

        return by_slices(rows, texts, pa.list_(pa.float32()), 1 << 20)

    return styled(text)


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from ``documents`` (doc_id, text) and the trusted ``labels`` (doc_id, quality 0 or 1).

    Trusted positives are the documents labelled 1; the unlabelled sample comes
    from all documents without a label here. Of each, up to ``rows`` documents
    are taken, in the order of a hash of doc_id; only their features reach the
    driver. The class prior is the share of 1 among the labels. Without any
    positive or unlabelled document there is nothing to learn: None.
    """
    ship_package(documents.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    by_hash = F.xxhash64("doc_id")
    good = documents.join(known.where("quality = 1"), "doc_id", "left_semi").select("doc_id", F.lit(True).alias("good")).orderBy(by_hash).limit(rows)
    rest = documents.join(known, "doc_id", "left_anti").select("doc_id", F.lit(False).alias("good")).orderBy(by_hash).limit(rows)
    chosen = F.broadcast(good.unionByName(rest))  # at most 2 * rows ids
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("good", _style_column("text").alias("style")).toArrow()
    is_good = np.array(sample["good"].to_pylist(), bool)
    if not is_good.any() or is_good.all():
        return None
    features = sample["style"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)
    return learn(features[is_good], features[~is_good], min(max(prior, 0.01), 0.99))


def score(text: Column | str, model: QualityModel | None) -> Column:
    """The chance, 0 to 1, that a text is good. Whole texts are read; null counts as empty. Without a model: 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(model.score(style(part))), texts, pa.float64(), 1 << 20)

    return scores.asNondeterministic()(text)
