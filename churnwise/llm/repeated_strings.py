"""Removal of every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus is out of reach, and not needed. Each window of
``length`` bytes picks one anchor in its first part by the bytes alone, so equal windows
pick the same one, and they share the core that follows it. Only suffixes at anchors whose
core is repeated are sorted; what they share to both sides of the core tells how far the
repeated strings reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.llm.suffix_order import common_prefix, sort_suffixes
from churnwise.session import materialize

GRAM = 16  # bytes that decide about an anchor
SEGMENT = 1 << 20  # bytes looked at together
# Contexts of one core that a task sorts. Cores with more are compared window by window in Spark.
MOST_SORTED = 20_000


def anchors(data: bytes, length: int, reach: int) -> np.ndarray:
    """Anchors of ``data``: for each window of ``length`` bytes, where the least 16-gram of its first ``reach`` starts."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.zeros(0, "i8")
    padded = np.frombuffer(data + bytes(24), "u1")
    words = np.empty(len(data) + 8, "u8")
    for o in range(8):
        part = padded[o:o + (len(padded) - o) // 8 * 8].view("<u8")
        words[o::8] = part[: len(words[o::8])]
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    count = windows + reach - 1
    value = np.full(-(-count // reach) * reach, np.iinfo("u8").max)
    # The position in the low half makes the first of equal 16-grams the least.
    value[:count] = (mixed[:count] & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype="u8")
    blocks = value.reshape(-1, reach)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:windows], onward[reach - 1:reach - 1 + windows])
    return np.unique((least & np.uint64(0xFFFFFFFF)).astype("i8"))


def _context(text: bytes, at: int, length: int, reach: int) -> tuple[int, int, int]:
    """Where the surroundings of an anchor begin, where its core ends, and where the surroundings end."""
    return max(0, at - reach + 1), at + length - reach + 1, min(len(text), at + length)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id and text as bytes; ``copy`` tells rows with equal or null ids apart by their text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), text.alias("text"))


def _all_anchors(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Every anchor: doc_id, copy, at, core and context (hashes of its core and of all its surroundings)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for doc_id, copy, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                found = [anchors(text[s:s + SEGMENT + length - 1], length, reach) + s for s in range(0, len(text), SEGMENT)]
                places = np.unique(np.concatenate(found)) if found else np.zeros(0, "i8")
                if not len(places):
                    continue
                cores, contexts = [], []
                for at in places.tolist():
                    start, core, end = _context(text, at, length, reach)
                    cores.append(_signed(digest(text[at:core])))
                    contexts.append(_signed(digest(text[start:end], at - start)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id] * len(places), pa.int64()), "copy": pa.array([copy] * len(places), pa.int64()),
                    "at": pa.array(places, pa.int64()), "core": pa.array(cores, pa.int64()),
                    "context": pa.array(contexts, pa.int64())})

    return texts.mapInArrow(find, "doc_id long, copy long, at long, core long, context long")


def reaches(before: list[bytes], after: list[bytes], need: int) -> list[tuple[int, int]]:
    """How far each context's repeated strings reach to both sides of the core that all share; (-1, -1) if none does.

    ``before`` are the bytes ahead of the core, backwards, ``after`` those behind it. Two contexts
    hold the same long string if what they share on both sides adds up to ``need``. Contexts that
    share at least so much ahead stand together in the order of ``before``; the best partner among them
    is a neighbour in the order of ``after``.
    """
    if len(before) == 2:
        left, right = common_prefix(*before), common_prefix(*after)
        return [(left, right) if left + right >= need else (-1, -1)] * 2
    order, shared = sort_suffixes(before)
    by_after, tails = sort_suffixes(after)
    place = np.empty(len(after), "i8")
    place[by_after] = np.arange(len(after))
    order, shared, tails = np.array(order), np.array(shared), np.array(tails)
    left, right = np.full(len(before), -1), np.full(len(before), -1)
    for level in np.unique(np.append(shared[1:], 0)):
        groups = np.cumsum(np.append(True, shared[1:] < level))
        ranked = np.lexsort((place[order], groups))
        members, group = order[ranked], groups[ranked]
        common = _range_minimum(tails, place[members[:-1]] + 1, place[members[1:]])
        common[group[1:] != group[:-1]] = -1
        best = np.maximum(np.append(-1, common), np.append(common, -1))
        fits = (best >= 0) & (best + level >= need)
        left[members[fits]] = level
        right[members[fits]] = np.maximum(right[members[fits]], best[fits])
    return list(zip(left.tolist(), right.tolist()))


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of ``values`` from each ``low`` to ``high``, both included; anything where low > high."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    out = np.zeros(len(low), "i8")
    size = np.maximum(high - low + 1, 1)
    depth = np.frexp(size)[1] - 1
    for d in np.unique(depth):
        own = depth == d
        out[own] = np.minimum(table[d][np.minimum(low[own], len(table[d]) - 1)],
                              table[d][np.clip(high[own] - 2 ** int(d) + 1, 0, len(table[d]) - 1)])
    return out


def _sorted_reaches(contexts: DataFrame, need: int) -> DataFrame:
    """core, context, left and right of contexts (core, context, before, after), sorted core by core."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for f in frames:
            f = f if held is None else pd.concat([held, f])
            last = f["core"] == f["core"].iloc[-1] if len(f) else None
            if last is None:
                continue
            held = f[last]  # its other contexts may follow in the next batch
            yield _of_cores(f[~last], need)
        if held is not None:
            yield _of_cores(held, need)

    return contexts.repartition("core").sortWithinPartitions("core").select(
        "core", "context", "before", "after").mapInPandas(search, "core long, context long, left int, right int")


def _of_cores(f: pd.DataFrame, need: int) -> pd.DataFrame:
    before, after = f["before"].tolist(), f["after"].tolist()
    ends = [0, *(np.flatnonzero(np.diff(f["core"].to_numpy())) + 1).tolist(), len(f)]
    found = [x for s, e in zip(ends, ends[1:]) if e > s for x in (
        reaches(before[s:e], after[s:e], need) if e - s > 1 else [(-1, -1)])]
    return pd.DataFrame({"core": f["core"], "context": f["context"], "left": [x for x, _ in found], "right": [x for _, x in found]})


def _counted_reaches(contexts: DataFrame, need: int) -> DataFrame:
    """The same for cores with very many contexts: each window is hashed and counted, so no task holds a core."""
    ahead = F.expr(f"explode(sequence(greatest(0, {need} - length(after)), least({need}, length(before))))")
    windows = contexts.where(F.length("before") + F.length("after") >= need).select("*", ahead.alias("ahead")).select(
        "core", "context", "ahead",
        F.expr(f"xxhash64(substring(before, 1, ahead), substring(after, 1, {need} - ahead))").alias("window"))
    shared = windows.groupBy("core", "ahead", "window").count().where("count > 1").drop("count")
    return windows.join(shared, ["core", "ahead", "window"]).groupBy("core", "context").agg(
        F.max("ahead").cast("int").alias("left"), (need - F.min("ahead")).cast("int").alias("right"))


def repeated_spans(docs: DataFrame, length: int = 400, most_sorted: int = MOST_SORTED) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere in ``docs`` (doc_id, text).

    Returns doc_id, copy and spans (start and end of byte ranges that such strings cover; they may
    overlap). Only documents with some are returned. Cores with more than ``most_sorted`` different
    contexts are compared by counting, the others by sorting; both find the same.
    """
    reach = 3 * length // 4
    need = reach - 1
    texts = _texts(docs)
    found = stored(_all_anchors(texts, length, reach), "anchors")
    contexts = materialize(found.groupBy("core", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "copy", "at")).alias("example")))
    cores = materialize(contexts.groupBy("core").agg(F.count("*").alias("contexts")).where("contexts > 1"))
    compared = contexts.join(cores, "core").groupBy("example.doc_id", "example.copy").agg(
        F.collect_list(F.struct("core", "context", "contexts", F.col("example.at").alias("at"))).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                text, rows = text.as_py(), []
                for w in wanted.as_py():
                    start, core, end = _context(text, w["at"], length, reach)
                    rows.append(w | {"before": text[start:w["at"]][::-1], "after": text[core:end]})
                yield pa.RecordBatch.from_pylist(rows).select(["core", "context", "contexts", "before", "after"])

    same_row = texts["doc_id"].eqNullSafe(compared["doc_id"]) & texts["copy"].eqNullSafe(compared["copy"])
    pieces = stored(texts.join(compared, same_row).select("text", "wanted").mapInArrow(
        cut, "core long, context long, contexts long, before binary, after binary"), "contexts")
    few = F.col("contexts") <= most_sorted
    partial = _sorted_reaches(pieces.where(few), need).where("left >= 0").union(_counted_reaches(pieces.where(~few), need))
    # A context that occurs twice is repeated as a whole.
    whole = contexts.where("n > 1").select("core", "context", F.lit(need).alias("left"), F.lit(need).alias("right"))
    # Stored, so that Spark can split the join's partition where one context holds many of the anchors.
    covered = materialize(whole.union(partial).groupBy("core", "context").agg(
        F.max("left").alias("left"), F.max("right").alias("right")))
    core = length - reach + 1
    return found.join(covered, ["core", "context"]).groupBy("doc_id", "copy").agg(F.collect_list(F.struct(
        F.greatest(F.lit(0), F.col("at") - F.col("left")).alias("start"),
        (F.col("at") + core + F.col("right")).alias("end"))).alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = 400, most_sorted: int = MOST_SORTED) -> DataFrame:
    """``docs`` (doc_id, text) without any byte that a repeated string of ``length`` bytes covers.

    All copies go, also the first, and also those that overlap within one document. Matches never cross
    documents. Returns doc_id, n_bytes, kept (the remaining bytes, which may cut a character) and spans
    (start and end of each maximal removed run). A null text counts as empty. Repeated rows are
    copies of each other. Columns other than these two are ignored.
    """
    texts, spans = _texts(docs), repeated_spans(docs, length, most_sorted)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, merged = text.as_py(), []
                for s in sorted((s["start"], min(s["end"], len(text))) for s in found.as_py() or []):
                    if merged and s[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s[1])
                    else:
                        merged.append([*s])
                ends = [0, *(x for span in merged for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((doc_id, len(text), kept, [{"start": a, "end": b} for a, b in merged]))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n_bytes", "kept", "spans"])

    same_row = texts["doc_id"].eqNullSafe(spans["doc_id"]) & texts["copy"].eqNullSafe(spans["copy"])
    return texts.join(spans, same_row, "left").select(texts["doc_id"], "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")


def document_remains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text in the whole ``documents`` table without repeated strings of 400 bytes."""
    kept = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        # A removed string can begin or end within a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
