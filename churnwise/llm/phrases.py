"""Phrases whose words stand together more often than chance, from exact counts over the whole corpus.

Texts become arrays of word ids, one per shard. Phrases grow by a word at a time: two frequent phrases
that overlap in all but one word make a pair of ids, and each shard counts its pairs in quotient
filters. Filters of the same block are merged, which gives the frequent phrases of the next length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.count_filter import join_key, merge_counts, pack_counts, permute, split_key, unpack_counts, unpermute
from churnwise.llm.storage import stored

# Pieces end at these marks; words are what blanks separate.
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
# Words that a task encodes before it writes a shard, and word places counted by one merging task.
SHARD_WORDS = 1_500_000
BLOCK_WORDS = 1_000_000
_CHUNK = 1 << 20
_WORD_BUCKETS = 4096

_SHARD = "shard long, lang string, tokens binary, words array<binary>, counts array<long>"


def _word_ids(text: bytes, ids: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Ids of a text's words and marks, a chunk at a time so that a very long text needs little memory."""
    text = text.lower().translate(_MARKS)  # of bytes, so only A-Z change
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _CHUNK)
        end = len(text) if end < 0 else end
        words = text[at:end].replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(ids.__getitem__, words), "i4", len(words))
        yield found[found != 1]
        at = end


def encode_shards(docs: DataFrame) -> DataFrame:
    """Word ids of ``docs`` (lang, text): one row per shard and language, with the shard's own vocabulary.

    Id 0 stands for a mark, id 1 for nothing. ``counts`` says how often each of ``words`` occurs.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)

        def shards() -> Iterator[pa.RecordBatch]:
            for lang, ids in vocabularies.items():
                tokens = np.concatenate(texts[lang])
                yield pa.RecordBatch.from_arrays([
                    pa.array([next(numbers)], pa.int64()), pa.array([lang], pa.string()),
                    pa.array([tokens.tobytes()], pa.binary()), pa.array([list(ids)], pa.list_(pa.binary())),
                    pa.array([np.bincount(tokens, minlength=len(ids))], pa.list_(pa.int64())),
                ], ["shard", "lang", "tokens", "words", "counts"])

        held, vocabularies, texts = 0, {}, defaultdict(list)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in vocabularies:
                    vocabularies[lang] = defaultdict(count(2).__next__, {b"\n": 0, b"": 1})
                for part in _word_ids(text.as_py(), vocabularies[lang]):
                    texts[lang].append(part)
                    held += len(part)
                texts[lang].append(np.zeros(1, "i4"))
                if held >= SHARD_WORDS:
                    yield from shards()
                    held, vocabularies, texts = 0, {}, defaultdict(list)
        yield from shards()

    return docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(encode, _SHARD)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _without_gaps(ids: np.ndarray) -> np.ndarray:
    """``ids`` with every run of zeros cut to one zero."""
    return ids[(ids > 0) | np.append(True, ids[:-1] > 0)] if len(ids) else ids


def _keep_frequent_words(shard: pa.Table, frequent: pa.Table) -> pa.Table:
    tokens = np.frombuffer(shard.column("tokens")[0].as_py(), "i4")
    ids = np.zeros(int(tokens.max(initial=0)) + 1, "i8")
    ids[frequent.column("place").to_numpy()] = frequent.column("id").to_numpy()
    return pa.Table.from_arrays([shard.column("shard"), _binary(_without_gaps(ids[tokens]))], ["shard", "grams"])


class _Pairs:
    """Pairs of neighbours in an array of phrase ids: which ones there are, how many, and where."""

    def __init__(self, grams: np.ndarray, bits: int, block_bits: int):
        self.at = np.flatnonzero((grams[:-1] > 0) & (grams[1:] > 0))
        first, second = grams[self.at].astype("u8"), grams[self.at + 1].astype("u8")
        block, key = split_key(*permute(first, second, bits), bits, block_bits)
        order = np.lexsort((key, block))
        block, key = block[order], key[order]
        new = np.append(True, (block[1:] != block[:-1]) | (key[1:] != key[:-1]))[:len(order)]
        starts = np.flatnonzero(new)
        self.entry = np.empty(len(order), "i8")  # of each place, its pair's number
        self.entry[order] = np.cumsum(new) - 1
        self.keys, self.counts = key[starts], np.diff(starts, append=len(order))
        self.block_starts = np.searchsorted(block[starts], np.arange((1 << block_bits) + 1, dtype="u8"))


def _count_pairs(shards: DataFrame, bits: int, block_bits: int) -> DataFrame:
    """The quotient filters of every shard, one per block that has any of its pairs."""

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, grams in zip(batch.column(0).to_pylist(), batch.column(1)):
                pairs = _Pairs(np.frombuffer(grams.as_py(), "i8"), bits, block_bits)
                blocks = np.flatnonzero(np.diff(pairs.block_starts))
                found = [
                    pack_counts(pairs.keys[a:b], pairs.counts[a:b], 2 * bits - block_bits)
                    for a, b in zip(pairs.block_starts[blocks], pairs.block_starts[blocks + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), pa.array([shard] * len(blocks), pa.int64()), pa.array(found, pa.binary())],
                    ["block", "shard", "filter"])

    return shards.select("shard", "grams").mapInArrow(filters, "block long, shard long, filter binary")


def _merge_filters(filters: DataFrame, bits: int, block_bits: int, least: int) -> DataFrame:
    """Pairs that occur ``least`` times in all shards together.

    One row per block and shard with such pairs: their ``places`` in the shard's filter of that block, and a
    new number for each in ``ids``. A row without a shard lists the block's ``pairs`` themselves.
    """
    pair = pa.struct([(c, pa.int64()) for c in ("id", "first", "second", "n")])

    def merge(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        parts = [unpack_counts(x.as_py()) for x in table.column("filter")]
        keys, totals, entry = merge_counts(
            np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        often = np.flatnonzero(totals >= least)
        ids = np.zeros(len(keys), "i8")
        ids[often] = np.arange(len(often)) * (1 << block_bits) + block + 1
        rows = []
        for shard, own in zip(table.column("shard").to_pylist(), np.split(ids[entry], np.cumsum([len(k) for k, _ in parts[:-1]]))):
            places = np.flatnonzero(own)
            if len(places):
                rows.append((shard, block, places.astype("i4").tobytes(), own[places].tobytes(), None))
        first, second = unpermute(*join_key(block, keys[often], bits, block_bits), bits)
        own = zip(ids[often].tolist(), first.tolist(), second.tolist(), totals[often].tolist())
        rows.append((None, block, None, None, [dict(zip(("id", "first", "second", "n"), x)) for x in own]))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pair)]
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["shard", "block", "places", "ids", "pairs"])

    return filters.groupBy("block").applyInArrow(
        merge, "shard long, block long, places binary, ids binary, "
               "pairs array<struct<id: long, first: long, second: long, n: long>>")


def _keep_frequent_pairs(bits: int, block_bits: int):
    def keep(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        grams = np.frombuffer(shard.column("grams")[0].as_py(), "i8")
        pairs = _Pairs(grams, bits, block_bits)
        ids = np.zeros(len(pairs.keys), "i8")
        for block, places, own in zip(*[frequent.column(c).to_pylist() for c in ("block", "places", "ids")]):
            ids[pairs.block_starts[block] + np.frombuffer(places, "i4")] = np.frombuffer(own, "i8")
        longer = np.zeros(len(grams), "i8")
        longer[pairs.at] = ids[pairs.entry]
        return pa.Table.from_arrays([shard.column("shard"), _binary(_without_gaps(longer))], ["shard", "grams"])

    return keep


def _apply(shards: DataFrame, frequent: DataFrame, keep) -> DataFrame:
    frequent = frequent.withColumnRenamed("shard", "owner")  # both sides come from the same table
    found = shards.groupBy("shard").cogroup(frequent.groupBy("owner")).applyInArrow(keep, "shard long, grams binary")
    return stored(found, "phrase-shards")


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, list[DataFrame]]:
    """Exact counts of all phrases of up to ``longest`` words that occur at least ``least`` times in their language.

    Returns the number of words per language (lang, n), and one table per phrase length from 1 on: id,
    lang, words, n, and the counts of all its beginnings and all its ends by length
    (``beginnings``, ``ends``). From two words on, ``first`` and ``second`` are the ids of the phrase
    without its last and without its first word.

    Pairs are counted in blocks of the key space that hold about the same number of pairs each, so the
    largest task doesn't grow with the corpus. A phrase in every text is one entry per shard.
    """
    shards = stored(encode_shards(docs), "word-shards")
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).where(
        "place > 1").select("shard", "lang", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("n"))
    totals = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    sizes = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("bucket").orderBy("lang", "word")
    frequent = stored(
        totals.where(F.col("n") >= least).withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(_WORD_BUCKETS)))
        .select("lang", "word", "n", (F.row_number().over(order) * _WORD_BUCKETS + F.col("bucket")).alias("id")),
        "frequent-words")
    one = F.array("n")
    levels = [frequent.select(
        "id", "lang", F.array(F.col("word").cast("string")).alias("words"), "n", one.alias("beginnings"), one.alias("ends"))]
    total = sizes.agg(F.sum("n")).first()[0] or 0
    block_bits = (total // BLOCK_WORDS).bit_length()
    # Each shard gets the new ids of all its words, 0 for rare ones, so these rows grow with the corpus and no faster.
    ids = words.join(frequent.drop("n"), ["lang", "word"], "left").select("shard", "place", F.coalesce("id", F.lit(0)).alias("id"))
    grams = _apply(shards.select("shard", "tokens"), ids, _keep_frequent_words)
    for length in range(2, longest + 1):
        bits = max((levels[-1].agg(F.max("id")).first()[0] or 1).bit_length(), block_bits, 1)
        found = stored(_merge_filters(_count_pairs(grams, bits, block_bits), bits, block_bits, least), "frequent-pairs")
        shorter = levels[-1]
        begin = shorter.select(F.col("id").alias("first"), "lang", F.col("words").alias("start"), "beginnings")
        end = shorter.select(F.col("id").alias("second"), F.element_at("words", -1).alias("last"), "ends")
        levels.append(stored(found.select(F.inline("pairs")).join(begin, "first").join(end, "second").select(
            "id", "lang", F.concat("start", F.array("last")).alias("words"), "n", F.concat("beginnings", one).alias("beginnings"),
            F.concat("ends", one).alias("ends"), "first", "second"), "phrases"))
        if length < longest:
            grams = _apply(grams, found.where("shard IS NOT NULL").drop("pairs"), _keep_frequent_pairs(bits, block_bits))
    return sizes, levels


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorb_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    ``docs`` has lang and text; a null lang is ``und``, a null text is empty, other columns are ignored. A
    phrase of ``a`` occurrences is cut in two parts with ``l`` and ``r`` occurrences; its score is
    1000 * a * n / (l * r), rounded down, at the cut where that is lowest. A phrase is left out if a longer
    one around it has ``absorb_percent`` of its occurrences. Ties go by ``a``, then by the phrase's bytes.
    An empty table gives no rows.
    """
    sizes, levels = count_phrases(docs, least, longest)
    kept = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        found = phrases.select("id", "lang", "words", F.col("n").alias("a"), "beginnings", "ends")
        if longer is not None:
            around = longer.select(F.explode(F.array("first", "second")).alias("id"), "n").groupBy("id").agg(
                F.max("n").alias("around"))
            found = found.join(around, "id", "left").where(
                f"around IS NULL OR CAST(around AS DECIMAL(20, 0)) * 100 < {absorb_percent} * CAST(a AS DECIMAL(20, 0))").drop("around")
        kept.append(found)
    phrases = kept[0]
    for more in kept[1:]:
        phrases = phrases.union(more)
    # Products of three counts pass 64 bits.
    scored = phrases.join(sizes, "lang").withColumn("cut", F.expr("""
        array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
            'score', (CAST(a AS DECIMAL(17, 0)) * 1000 * CAST(n AS DECIMAL(15, 0)))
                div (CAST(beginnings[k - 1] AS DECIMAL(18, 0)) * CAST(ends[size(words) - k - 1] AS DECIMAL(18, 0))),
            'k', k, 'l', beginnings[k - 1], 'r', ends[size(words) - k - 1])))"""))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score",
    ).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
