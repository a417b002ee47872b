"""Toxic passages: stretches of text whose words are far more common in toxic documents.

Each word has a log-odds score, and every word costs a little. The passages of a text are its
maximal-scoring segments; how surprising the best ones are follows from the extreme-value
distribution of such segments in harmless texts of the same length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.language import held_out
from churnwise.llm.quality import calibrate
from churnwise.llm.samples import labelled_sample

_WORDS = re.compile(r"\w+")


def maximal_segments(places: Sequence[int], scores: Sequence[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence in linear time: start, end (exclusive) and score.

    The sequence has ``scores`` at the ascending ``places`` and -``cost`` everywhere else. No segment
    can be made longer or shorter for a higher score, and they don't overlap.
    """
    # Each entry: start, end, sum before it, sum with it, nearest earlier entry with a smaller sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= cost * (place - last - 1)
        last = place
        total += score
        if score <= 0:
            continue
        start, before = place, total - score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append((start, place + 1, before, total, k))
                break
            start, _, before, _, _ = found[k]
            del found[k:]
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    scores: dict[str, float]
    cost: float
    decay: float = 1.0  # the chance of a segment falls with exp(-decay * score)
    rate: float = 1.0  # chance segments per word
    slope: float = 0.0
    offset: float = 0.0

    def segments(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments by word places, and the number of words."""
        words = _WORDS.findall(text or "")
        known = [(i, self.scores[w]) for i, w in enumerate(map(str.lower, words)) if w in self.scores]
        return (maximal_segments(*zip(*known), self.cost) if known else []), len(words)

    def surprise(self, score: float, words: int) -> float:
        """Minus the log of how many segments with such a score a harmless text of that length has by chance."""
        return self.decay * score - float(np.log(self.rate * max(words, 1)))

    def evidence(self, found: list[tuple[int, int, float]], words: int) -> float:
        """Surprise of all segments that are rarer than one in a text, added up, on a log scale."""
        return float(np.log1p(sum(max(0.0, self.surprise(s, words)) for *_, s in found)))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30))))

    def judge(self, text: str | None, chance: float) -> tuple[float, list[dict]]:
        """The score of a text, and its segments that chance explains less than ``chance`` times."""
        found, words = self.segments(text)
        toxic = [x for x in found if self.surprise(x[2], words) > -np.log(chance)]
        spans = [m.span() for m in _WORDS.finditer(text)] if toxic else []
        return self.score(self.evidence(found, words)), [
            {"start": spans[a][0], "end": spans[b - 1][1], "score": s} for a, b, s in toxic]


def train_toxicity_model(labelled: DataFrame, prior: float = 10.0, least_deviation: float = 3.0, cost: float = 0.1) -> ToxicityModel:
    """Learn from a bounded, stored sample ``labelled`` (doc_id, text, toxic 0 or 1) which words are toxic.

    A word counts once per document. Its score is the difference of its log-odds in toxic and other ones
    under a Dirichlet prior, which gives each word ``prior`` documents shared by class size. Words whose score is less
    than ``least_deviation`` standard errors from zero don't count. A fifth of the documents only sets
    the extreme-value distribution and the scores' scale. Null labels teach nothing. If a class is
    missing, every score is the share of toxic documents, or one half without labels.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel({}, cost, offset=float(np.log(share / (1 - share))))
    fitted = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) > 0

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for toxic, texts in f.groupby("toxic")["text"]:
                words = Counter(w for t in texts if t for w in set(map(str.lower, _WORDS.findall(t))))
                if words:
                    yield pd.DataFrame({"word": list(words), "toxic": toxic, "n": list(words.values())})

    counts = labelled.where(fitted).select("text", "toxic").mapInPandas(count, "word string, toxic int, n long").groupBy(
        "word").agg(F.sum(F.col("toxic") * F.col("n")).alias("toxic"), F.sum((1 - F.col("toxic")) * F.col("n")).alias("other"))
    total = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    n = [max(total[0] or 0, 1), max(total[1] or 0, 1)]
    alpha = [prior * x / sum(n) for x in n]
    sides = []
    for c, a, size in zip(("toxic", "other"), alpha, n):
        y = F.col(c) + a
        sides.append((y, F.log(y / (size + a * total[2] - y))))
    odds, deviation = sides[0][1] - sides[1][1], F.sqrt(1 / sides[0][0] + 1 / sides[1][0])
    words = counts.withColumn("odds", odds).where(F.abs("odds") > least_deviation * deviation).select(
        "word", "odds", (sides[1][0] / (n[1] + alpha[1] * total[2])).alias("share")).toPandas()
    model = ToxicityModel(dict(zip(words["word"], words["odds"] - cost)), cost)
    model.decay = _decay(words["odds"].to_numpy("f8") - cost, words["share"].to_numpy("f8"), cost)

    rest = labelled.where(~fitted)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [shared.value.segments(t) for t in f["text"]]
            yield pd.DataFrame({"best": [max((s for *_, s in x), default=0.0) for x, _ in found], "words": [m for _, m in found]})

    harmless = rest.where("toxic = 0").select("text").mapInPandas(best, "best double, words long").toPandas()
    # The best score of a text with m words is at most x with chance exp(-rate * m * exp(-decay * x)).
    waits = (harmless["words"] * np.exp(-model.decay * harmless["best"])).sum()
    model.rate = float(((harmless["best"] > 0).sum() + 0.5) / (waits + 1))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"evidence": [shared.value.evidence(*shared.value.segments(t)) for t in f["text"]], "toxic": f["toxic"]})

    evidence = rest.select("text", "toxic").mapInPandas(measure, "evidence double, toxic int").toPandas()
    model.slope, model.offset = calibrate(evidence["evidence"].to_numpy("f8"), evidence["toxic"].to_numpy("f8"))
    return model


def _decay(scores: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive solution x of: the mean of exp(x * score) over the words of harmless texts is 1.

    ``shares`` is how much of these texts each word with a score makes up; all others cost ``cost``.
    """
    if not (scores > 0).any() or (shares * scores).sum() - cost * (1 - shares.sum()) >= 0:
        return 1.0
    low, high = 0.0, 1.0
    mean = lambda x: shares @ np.exp(x * scores) + (1 - shares.sum()) * np.exp(-x * cost)
    while mean(high) < 1:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def score_toxicity(docs: DataFrame, model: ToxicityModel, chance: float = 0.01) -> DataFrame:
    """doc_id, score (0 to 1) and toxic ``passages`` of every row of ``docs`` (doc_id, text), from its whole text.

    A passage has its first character's place, the one after its last, and its score. It is listed if
    a harmless text of that length has less than ``chance`` such passages. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [shared.value.judge(t, chance) for t in f["text"]]
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": [s for s, _ in found], "passages": [p for _, p in found]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, score double, passages array<struct<start: int, end: int, score: double>>")


def document_toxicity(spark: SparkSession, sf_dir: str, documents_per_class: int = 4_000) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a fifth of the ids is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(5, 0))
    model = train_toxicity_model(labelled_sample(docs, labels, "toxic", documents_per_class))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
