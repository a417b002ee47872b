"""Language identification by known words first, and by character n-grams for words never seen."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORDS = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word, with marks where it begins and ends."""
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequency per language of each word and n-gram, less the mean over languages."""

    languages: list[str]
    rows: dict[str, int]  # of words as they are, of n-grams after a space
    weights: np.ndarray
    _unseen: dict[str, tuple[list[int], float]] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_unseen": {}}

    def _back_off(self, word: str) -> tuple[list[int], float]:
        """Rows of the longest n-grams of ``word`` that the model knows, and the weight of each."""
        found = self._unseen.get(word)
        if found is None:
            for n in range(LONGEST_GRAM, 0, -1):
                rows = [r for g in _grams(word, n) if (r := self.rows.get(" " + g)) is not None]
                if rows:
                    break
            found = (rows, 1 / len(rows)) if rows else ([], 0.0)
            if len(self._unseen) < _CACHED_WORDS:
                self._unseen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; ``und`` and 0 without letters."""
        words = _words(text or "")
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        rows: list[int] = []
        shares: list[float] = []
        for word, count in Counter(words).items():
            row = self.rows.get(word)
            if row is not None:
                rows.append(row)
                shares.append(count)
            else:
                grams, share = self._back_off(word)
                rows += grams
                shares += [share * count] * len(grams)
        total = np.array(shares) @ self.weights[rows] if rows else np.zeros(len(self.languages))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train_language_model(labelled: DataFrame, documents_per_language: int = 1_000, min_count: int = 3) -> LanguageModel:
    """Learn word and n-gram frequencies from ``labelled`` (doc_id, text, lang).

    The model is fitted on a sample of about ``documents_per_language`` whole texts of each
    language, chosen by a hash of doc_id, so its size does not grow with the table. Words and
    n-grams seen fewer than ``min_count`` times are left to the back-off. Rows with a null text
    or lang teach nothing; without any others the model answers ``und``.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), documents_per_language / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for lang, texts in f.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in _words(t))
                grams: Counter[str] = Counter()
                for w, c in words.items():
                    for n in range(1, LONGEST_GRAM + 1):
                        for g in _grams(w, n):
                            grams[" " + g] += c
                both = words | grams
                if both:
                    yield pd.DataFrame({"lang": lang, "part": list(both), "n": list(both.values())})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, part string, n long")
    totals = counts.groupBy("lang", "part").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).toPandas()
    languages = sorted(totals["lang"].unique())
    parts = sorted(totals["part"].unique())
    rows = {p: i for i, p in enumerate(parts)}
    table = np.zeros((len(parts), len(languages)))
    table[totals["part"].map(rows), totals["lang"].map({x: i for i, x in enumerate(languages)})] = totals["n"]
    weights = np.zeros_like(table)
    size = np.array([0 if p[0] != " " else len(p) - 1 for p in parts])
    for n in range(LONGEST_GRAM + 1):  # words and each length of n-gram are distributions of their own
        own = size == n
        if own.any():
            smooth = table[own] + 0.5
            weights[own] = np.log(smooth / smooth.sum(0))
    return LanguageModel(languages, rows, weights - weights.mean(1, keepdims=True) if languages else weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text), from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [shared.value.predict(t) for t in f["text"]]
            yield pd.DataFrame({"doc_id": f["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def has_letters(text: str = "text") -> Column:
    """Whether a text has any letters to tell a language by; false for null."""
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


def predicted_language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """The language of each row's own text, whether or not its id is filled and unique."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(t)[0] for t in texts], dtype=object)

    return F.pandas_udf(predict, "string")(F.col(text).cast("string"))


def held_out(of: int, remainder: int):
    """Whether a document is kept from training: a fixed share of ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table; a quarter of the ids is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(4, 2)))
    return identify_language(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
