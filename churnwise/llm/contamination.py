"""Benchmark items inside training texts, also where they were paraphrased or edited.

Places in training texts that share enough word pairs with a test item are found first. A local
alignment of the item's words with the words there then tells a copy from a chance hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lower score can't be told from chance, however short the item is.
LEAST_SCORE = 3
# Words of a text that are searched at once.
PART_WORDS = 100_000
# Items sent to all tasks at once. A larger benchmark is compared block by block.
BLOCK_ITEMS = 5_000
_WORDS = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def alignment_score(item: np.ndarray, text: np.ndarray) -> int:
    """Best Smith-Waterman score of two word sequences: +1 for an equal word, -1 for another, a missing or an added one."""
    place = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, "i8"), 0
    for word in item.tolist():
        step = np.maximum(row - 1, 0)
        np.maximum(step[1:], row[:-1] + np.where(text == word, 1, -1), out=step[1:])
        row = np.maximum.accumulate(step + place) - place  # words added in the text cost 1 each
        best = max(best, int(row.max()))
    return best


class Items:
    """A block of test items with their words as numbers, and an index from word pairs to items.

    With m equal words and e errors an alignment scores m - e. Each error parts at most one of the m - 1
    pairs of neighbours, so a score of s leaves at least s - 1 word pairs that item and text share.
    They lie within 2 * len(item) - s words of the text, as more errors would cost too much.
    """

    def __init__(self, rows: list[tuple[int, str | None]], least: float):
        words = [_words(text) for _, text in rows]
        self.ids = [i for i, _ in rows]
        self.vocabulary = {w: k + 1 for k, w in enumerate(sorted({w for x in words for w in x}))}
        self.words = [np.array([self.vocabulary[w] for w in x], "i8") for x in words]
        size = np.array([len(x) for x in words], "i8")
        self.needed = np.maximum(LEAST_SCORE, np.ceil(least * size - 1e-9).astype("i8"))
        self.reach = np.maximum(0, 2 * size - self.needed)
        pairs = [np.unique(self.pairs(x)) for x in self.words]
        owners = np.repeat(np.arange(len(pairs)), np.array([len(x) for x in pairs], "i8"))
        codes = np.concatenate([np.zeros(0, "i8"), *pairs])
        order = np.argsort(codes, kind="stable")
        self.owners = owners[order]
        self.known, starts = np.unique(codes[order], return_index=True)
        self.starts = np.append(starts, len(order))

    def encode(self, text: str | None) -> np.ndarray:
        """A text's words as numbers, 0 for those that no item has."""
        words = _words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), "i8", len(words))

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """One number for each word and the next, 0 for those with a word that no item has."""
        first, second = words[:-1], words[1:]
        return np.where((first > 0) & (second > 0), first * (len(self.vocabulary) + 1) + second, 0)

    def places(self, words: np.ndarray) -> dict[int, list[int]]:
        """For each item that ``words`` may hold, ascending positions; each copy has one at its first shared pair."""
        found: dict[int, list[int]] = {}
        pairs = self.pairs(words)
        at = np.flatnonzero(pairs)
        if not len(self.known) or not len(at):
            return found
        pair = np.minimum(np.searchsorted(self.known, pairs[at]), len(self.known) - 1)
        hit = self.known[pair] == pairs[at]
        at, pair = at[hit], pair[hit]
        longest = int(self.reach.max())
        for start in range(0, len(words), PART_WORDS):  # bounds the memory for very long texts
            low, high = np.searchsorted(at, (start, start + PART_WORDS + longest))
            first, count = self.starts[pair[low:high]], np.diff(self.starts)[pair[low:high]]
            item = self.owners[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
            order = np.argsort(item, kind="stable")
            item, place = item[order], np.repeat(at[low:high], count)[order]
            # The last of the pairs that a copy must share, if this is its first.
            last = np.arange(len(item)) + self.needed[item] - 2
            begins = np.flatnonzero((last < len(item)) & (place < start + PART_WORDS))
            last = last[begins]
            near = (item[last] == item[begins]) & (place[last] - place[begins] <= self.reach[item[begins]] - 2)
            for k, p in zip(item[begins[near]].tolist(), place[begins[near]].tolist()):
                found.setdefault(k, []).append(p)
        return found

    def matches(self, text: str | None) -> list[tuple[int, float]]:
        """Items that ``text`` holds, with their score as a share of the item's length."""
        words = self.encode(text)
        found = []
        for item, places in self.places(words).items():
            own, reach, needed = self.words[item], int(self.reach[item]), int(self.needed[item])
            best = 0
            regions: list[list[int]] = []
            for at in places:  # what is near enough to one copy is aligned together
                start, end = max(0, at - reach), at + reach
                if regions and start <= regions[-1][1]:
                    regions[-1][1] = end
                else:
                    regions.append([start, end])
            for start, end in regions:
                part = words[start:end]
                if np.isin(own, part).sum() >= needed:  # the score can't be higher than this
                    best = max(best, alignment_score(own, part))
            if best >= needed:
                found.append((self.ids[item], best / len(own)))
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item that it holds: doc_id, item_id and score.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. The score is the best local
    alignment of the item with the text, from ``least`` to 1 for a copy with all words equal. Every pair
    that scores so much is found, wherever its edits are. Words are compared without case and punctuation.
    Scores below three words can't be told from chance, so items shorter than that never match, like
    null or empty texts. Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = spark.createDataFrame([], "doc_id long, item_id long, score double")
    for k in range(blocks):
        items = Items([(r[0], r[1]) for r in benchmark.where(block == k).select(
            F.col("item_id").cast("long"), F.col("text").cast("string")).collect()], least)
        ready = spark.sparkContext.broadcast(items)

        def match(frames: Iterator[pd.DataFrame], items=ready) -> Iterator[pd.DataFrame]:
            for f in frames:
                rows = [(d, i, s) for d, t in zip(f["doc_id"], f["text"]) for i, s in items.value.matches(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score"])

        found = found.union(texts.mapInPandas(match, found.schema))
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every test item found in the whole ``documents`` table."""
    return benchmark_matches(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
