"""Score toxicity with a classifier learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: the risk on unlabelled texts, less the share that the toxic ones among
them would cause, stands in for the risk on clean texts.  Both risks are weighted by the class prior, and the
stand-in is kept from falling below zero, which stops the model from fitting the unlabelled toxic texts.

Features are the words of a text and their five-character beginnings.  The model is fitted in numpy on a bounded
sample, and applied to every text in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import split_part, table

TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12000
FEATURES = 1000
LEAST_ERRORS = 4.0  # standard errors by which a feature's shares must differ
STEM = 5
WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([sorted(features(t.as_py())) for t in rows.column(1)], pa.list_(pa.string()))], ["toxic", "features"])


def _risk_gradient(x: np.ndarray, weights: np.ndarray, target: float) -> tuple[float, np.ndarray]:
    """Mean logistic loss of the rows of ``x`` against one class (1 or -1), and its gradient."""
    margin = target * (x @ weights)
    return float(np.logaddexp(0, -margin).mean()), -(target / (1 + np.exp(np.clip(margin, -50, 50)))) @ x / len(x)


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic classifier by the non-negative risk estimator; the last column of the data is constant."""
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        _, up = _risk_gradient(toxic, weights, 1)
        false_clean, down = _risk_gradient(toxic, weights, -1)
        clean, rest = _risk_gradient(unlabelled, weights, -1)
        if clean - prior * false_clean >= 0:
            gradient = prior * up + rest - prior * down
        else:
            gradient = prior * down - rest  # climb out of the overfitted part
        gradient = gradient + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


class Model:
    """A weight for each feature, and the intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights[f] for f in features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to documents (doc_id, text) and labels (doc_id, toxic).

    Toxic texts are a sample of at most ``TOXIC_SAMPLE`` documents labelled 1; unlabelled ones are at most
    ``UNLABELLED_SAMPLE`` of all documents.  The class prior is the share of 1 among all labels.  Without toxic
    examples every text scores the prior, 0 without labels.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, share = labels.agg(F.count("*"), F.avg(F.col("toxic").cast("double"))).first()
    prior = min(max(share or 0.0, 1e-6), 0.5)
    shuffled = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").select("doc_id").orderBy(shuffled).limit(TOXIC_SAMPLE).withColumn("toxic", F.lit(1))
    rest = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(shuffled).limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(0))
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.union(rest)), "doc_id").select("toxic", "text")
    # Documents of the sample with their distinct features; a repeated doc_id may add a few.
    sample = chosen.mapInArrow(_features_of, "toxic int, features array<string>").persist()
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n or not size.get(1) or not size.get(0):
        sample.unpersist()
        return Model({}, float(np.log(prior / (1 - prior))))
    # The features whose share among toxic texts differs most from that among all, in standard errors.
    shares = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        (F.sum("toxic") / size[1]).alias("p"), (F.sum(1 - F.col("toxic")) / size[0]).alias("q"), F.count("*").alias("n"))
    spread = F.sqrt((F.col("p") + 1 / size[1]) / size[1] + (F.col("q") + 1 / size[0]) / size[0])
    errors = F.abs(F.col("p") - F.col("q")) / spread
    chosen = [r["feature"] for r in shares.where((F.col("n") >= 3) & (errors >= LEAST_ERRORS)).orderBy(F.desc(errors), "feature").limit(FEATURES).collect()]
    place = {f: i for i, f in enumerate(chosen)}
    kept = sample.select("toxic", F.array_intersect("features", F.array(*map(F.lit, chosen)).cast("array<string>")).alias("features")).collect()
    sample.unpersist()
    data = np.zeros((len(kept), len(chosen) + 1), np.float32)
    data[:, -1] = 1
    for row, r in enumerate(kept):
        data[row, [place[f] for f in r["features"]]] = 1
    is_toxic = np.array([r["toxic"] == 1 for r in kept], bool)
    weights = fit(data[is_toxic], data[~is_toxic], prior)
    return Model({f: float(w) for f, w in zip(chosen, weights)}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``limit`` on).  Null and empty texts get the intercept's score.

    Columns with these names are replaced; all others and all rows are kept.
    """
    @F.udf("double", useArrow=True)
    def score(body: str | None) -> float:
        return model.score(body)

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= limit).cast("int"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(split_part(F.col("doc_id"), 3) == 1, F.lit(True)).alias("held_out"))
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(split_part(F.col("doc_id"), 3) != 1)
    model = learn_toxicity(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
