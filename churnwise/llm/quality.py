"""Text quality scores from a support vector machine on naive Bayes features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.language import held_out
from churnwise.llm.samples import labelled_sample

_TOKENS = re.compile(r"\w+|[^\w\s]+")


def _features(text: str | None) -> set:
    """Which words, marks and pairs of neighbours a text has; how often doesn't count."""
    tokens = _TOKENS.findall((text or "").lower())
    found = set(tokens)
    found.update(map(" ".join, zip(tokens, tokens[1:])))
    return found


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    weights: np.ndarray  # log-count ratio times the fitted weight
    ratios: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def rows(self, text: str | None) -> np.ndarray:
        return np.array([self.vocabulary[g] for g in _features(text) & self.vocabulary.keys()], "i8")

    def margin(self, rows: np.ndarray) -> float:
        norm = np.sqrt((self.ratios[rows] ** 2).sum())
        return float(self.weights[rows].sum() / norm + self.bias) if norm else self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(self.rows(text)) + self.offset, -30, 30))))


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear support vector machine by dual coordinate descent over unit-length rows. Returns weights and bias.

    Each row has the values ``ratios`` at its places. The dual variable of one row at a time is
    set to its optimum between 0 and ``cost``; rows of the rarer class weigh more, so both
    classes have the same total cost.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    costs = cost * np.where(signs > 0, 0.5 / max((signs > 0).mean(), 1e-9), 0.5 / max((signs < 0).mean(), 1e-9))
    values = [ratios[r] / max(np.sqrt((ratios[r] ** 2).sum()), 1e-12) for r in rows]
    squares = np.array([v @ v for v in values]) + 1  # and a constant feature for the bias
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    shuffle = np.random.default_rng(seed)
    for _ in range(passes):
        for i in shuffle.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, by Newton's method with a weak prior."""
    x = np.column_stack([margins, np.ones_like(margins)])
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (labels - p) - 0.01 * (beta - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        beta = beta + np.clip(step, -5, 5)
    return max(float(beta[0]), 0.0), float(beta[1])


def train_quality_model(labelled: DataFrame, documents_per_class: int = 4_000, min_documents: int = 4) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, quality 0 or 1) what good texts look like.

    Fitted on a sample of about ``documents_per_class`` whole texts of each class, chosen by a
    hash of doc_id, so the model's size does not grow with the table. A fifth of the sample
    only calibrates the scores. Null labels teach nothing. If a class is missing, every score is
    the share of good texts, or one half without labels.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("quality").cast("int")).where(
        "quality IN (0, 1)")
    sizes = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        known = sum(sizes.values())
        rate = (sizes.get(1, 0) + 0.5) / (known + 1)
        return QualityModel({}, np.zeros(0), np.zeros(0), offset=float(np.log(rate / (1 - rate))))
    place = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("quality") == 1, min(1.0, documents_per_class / sizes[1])).otherwise(
        min(1.0, documents_per_class / sizes[0]))
    sample = labelled.withColumn("place", place / share).where("place < 1").select("text", "quality", "place")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column("text"), batch.column("quality").to_pylist()):
                found = pa.array(list(_features(text.as_py())), pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array([quality] * len(found), pa.int32())], ["gram", "good"])

    grams = sample.where("place < 0.8").mapInArrow(present, "gram string, good int").groupBy("gram").agg(
        F.sum("good").alias("good"), F.count("*").alias("documents")).where(F.col("documents") >= min_documents).toPandas()
    good, bad = grams["good"].to_numpy("f8") + 1, (grams["documents"] - grams["good"]).to_numpy("f8") + 1
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    model = QualityModel({g: i for i, g in enumerate(grams["gram"])}, ratios, ratios)
    shared = spark.sparkContext.broadcast(model)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"rows": [shared.value.rows(t) for t in f["text"]], "quality": f["quality"], "place": f["place"]})

    encoded = sample.mapInPandas(encode, "rows array<long>, quality int, place double").toPandas().sort_values(
        "place", kind="stable")
    rows, labels = [np.asarray(r, "i8") for r in encoded["rows"]], encoded["quality"].to_numpy("f8")
    fit = (encoded["place"] < 0.8).to_numpy()
    weights, model.bias = fit_hinge([r for r, own in zip(rows, fit) if own], ratios, labels[fit])
    model.weights = ratios * weights
    rest = fit if fit.all() else ~fit
    margins = np.array([model.margin(r) for r, own in zip(rows, rest) if own])
    model.slope, model.offset = calibrate(margins, labels[rest])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs`` (doc_id, text), from its whole text.

    A null text is scored like an empty one, by the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": [shared.value.score(t) for t in f["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str, documents_per_class: int = 4_000) -> DataFrame:
    """Quality of the whole ``documents`` table; a third of the ids is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(3, 1))
    model = train_quality_model(labelled_sample(docs, labels, "quality", documents_per_class), documents_per_class)
    return score_quality(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
