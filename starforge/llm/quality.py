"""Text quality by positive-unlabelled learning on features of style."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare
from starforge.operators.stage import materialize

RIDGE = 1e-3
ROUNDS = 12
FEATURES = "array<float>"
MARKS = b"!?|%#$*&<>{}=_/:;-\"'@"


def text_features(text: str | None) -> np.ndarray:
    """Numbers about the style of a whole text; none depends on its language's words."""
    data = (text or "").encode()
    n = len(data) or 1
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts[97:123].sum() + counts[128:].sum()
    upper, digits, spaces = counts[65:91].sum(), counts[48:58].sum(), counts[32]
    words = data.split()
    m = len(words) or 1
    lines = [s for s in data.split(b"\n") if s]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shares = [upper / n, digits / n, spaces / n, letters / n, *(counts[list(MARKS)] / n),
              (counts[44] + counts[46]) / n, repeats / m, 1 - len(set(lines)) / (len(lines) or 1),
              sum(w.isupper() for w in words) / m]
    return np.array([1.0, np.log1p(len(data)), np.log1p(len(words)),
                     np.log1p(len(set(words))) / np.log1p(m), sizes.mean(), sizes.std(),
                     np.log1p(m / (len(lines) or 1)), *np.sqrt(shares), *shares])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(t.as_py()).astype("f4") for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float32()))],
                                         names=["doc_id", "features"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)


def _total(rows: DataFrame, compute) -> np.ndarray:
    """The sum over all rows of the vector that ``compute`` makes of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(b) for b in batches if len(b))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "x": total})
    sums = map_batches(rows, run, "i long, x double").groupBy("i").agg(F.sum("x")).collect()
    return np.array([x for _, x in sorted(map(tuple, sums))])


class QualityModel:
    """A logistic model of ``text_features``: the chance that a text is good."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, weights: np.ndarray):
        self.mean, self.deviation, self.weights = mean, deviation, weights

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.deviation, -6, 6)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(features) @ self.weights))


def fit(rows: DataFrame, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk over ``rows`` (features, trusted).

    With losses a for calling a text good and b for calling it bad, and the
    share ``prior`` of good texts, the risk is ``prior * E[a | trusted] +
    max(0, E[b] - prior * E[b | trusted])``: rows that aren't trusted stand for
    the whole corpus, and the second part, the risk on bad texts, can't fall
    below nothing. Newton steps are halved until the risk falls. Each step is
    one Spark job over all rows; only sums reach the driver.
    """
    def moments(b):
        x = _matrix(b)[~b["trusted"].to_numpy(zero_copy_only=False)]
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
    n, *sums = _total(rows, moments)
    mean, square = np.split(np.array(sums) / n, 2)
    deviation = np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-6
    mean[0], deviation[0] = 0, 1  # the constant
    size = len(mean)

    def parts(weights: np.ndarray) -> tuple:
        model = QualityModel(mean, deviation, weights)

        def sums(b):
            trusted = b["trusted"].to_numpy(zero_copy_only=False)
            x = model.inputs(_matrix(b))
            z, found = x @ weights, []
            good = 1 / (1 + np.exp(-z))
            for own in (~trusted, trusted):
                found += [[own.sum(), np.logaddexp(0, z[own]).sum()], x[own].sum(0), good[own] @ x[own]]
            curve = (x[~trusted] * (good * (1 - good))[~trusted, None]).T @ x[~trusted]
            return np.concatenate([*found, [np.logaddexp(0, -z[trusted]).sum()], curve.ravel()])
        total = _total(rows, sums)
        (n, bad), _, pull = np.split(total[:2 + 2 * size], [2, 2 + size])
        (m, bad_trusted), all_trusted, pull_trusted = np.split(
            total[2 + 2 * size:4 + 4 * size], [2, 2 + size])
        miss, curve = total[4 + 4 * size], total[5 + 4 * size:].reshape(size, size) / n
        on_bad = bad / n - prior * bad_trusted / m
        slope = prior * (pull_trusted - all_trusted) / m + RIDGE * weights
        if on_bad >= 0:
            slope = slope + pull / n - prior * pull_trusted / m
        risk = prior * miss / m + max(0.0, on_bad) + RIDGE / 2 * weights @ weights
        return risk, slope, curve + RIDGE * np.eye(size)

    weights = np.zeros(size)
    risk, slope, curve = parts(weights)
    for _ in range(ROUNDS):
        step, tried = np.linalg.solve(curve, slope), None
        for _ in range(5):
            tried = parts(weights - step)
            if tried[0] < risk:
                break
            step = step / 2
        if tried[0] >= risk:
            break
        weights, done = weights - step, risk - tried[0] < 1e-3 * risk
        risk, slope, curve = tried
        if done:
            break
    return QualityModel(mean, deviation, weights)


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)],
                                             names=["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) name trusted good texts with 1; their share
    among all labels estimates the class prior, and texts labelled 0 serve for
    nothing else. Only the text is scored. Null labels are left out; a document
    with several labels is trusted if one is 1. Without any trusted text every
    score is 0.5. Features are computed once and stored; all documents take part.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = materialize(map_batches(
        docs.select("doc_id", "text"), _features, f"doc_id {kind}, features {FEATURES}"), "features")
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    trusted = materialize(features.join(known.where("quality = 1"), "doc_id", "left_semi")
                          .select("features", F.lit(True).alias("trusted")), "trusted")
    if not prior or not trusted.head(1):
        return features.select("doc_id", F.lit(0.5).alias("score"))
    model = fit(features.select("features", F.lit(False).alias("trusted")).unionByName(trusted),
                min(prior, 0.99))
    return map_batches(features, _score(model), f"doc_id {kind}, score double")
