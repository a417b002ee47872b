"""Best-fit packing of documents into training sequences, improved by exchanges between sequences with room."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.llm.tokens import broadcast_tokenizer, encoder, tokenizer_file

# Pieces packed together by one task. More of them fill no better and only make the task larger.
BLOCK_PIECES = 50_000
# The search stops after so many bins in a row that could not be emptied.
GIVE_UP_AFTER = 20


def _best_fit(sizes: list[int], capacity: int) -> tuple[list[list[int]], list[int]]:
    """Longest first, each into the bin with the least room that takes it. Returns the bins and their room."""
    bins: list[list[int]] = []
    room: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set where some bin has r left, so the best fit is the lowest set bit from ``size`` on
    for size in sorted(sizes, reverse=True):
        fits = rooms >> size << size
        if fits:
            r = (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                rooms ^= 1 << r
        else:
            b, r = len(bins), capacity
            bins.append([])
            room.append(capacity)
        bins[b].append(size)
        room[b] = r - size
        if room[b]:
            by_room[room[b]].append(b)
            rooms |= 1 << room[b]
    return bins, room


def _given_up(items: list[int], room: int, size: int) -> list[int] | None:
    """The least that a bin must hand over to take ``size``: nothing, one smaller item, or two. None: it can't gain."""
    if room >= size:
        return []
    need = size - room
    choices = [[x] for x in items if need <= x < size]
    choices += [[x, y] for i, x in enumerate(items) for y in items[i + 1:] if need <= x + y < size]
    return min(choices, key=sum, default=None)


def _empty(donor: int, bins: list[list[int]], room: list[int], partners: list[int]) -> bool:
    """Move or exchange the donor's items into fuller bins for as long as one of them gains."""
    moved = True
    while moved and bins[donor]:
        moved = False
        for size in sorted(bins[donor], reverse=True):
            for b in partners:
                if b == donor or not 0 < room[b] <= room[donor]:
                    continue
                # Few items can be handed over two at a time: a bin of many tiny ones has room for one-for-one.
                given = _given_up(bins[b][-30:], room[b], size)
                if given is not None:
                    for x in given:
                        bins[b].remove(x)
                    bins[donor].remove(size)
                    bins[b].append(size)
                    bins[donor] += given
                    gain = size - sum(given)
                    room[b], room[donor] = room[b] - gain, room[donor] + gain
                    moved = True
                    break
            if moved:
                break
    return not bins[donor]


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of at most ``capacity`` that hold all ``sizes``, as few as local search finds.

    Best fit gives the start. Then, from the emptiest bin on, items move to fuller bins or are
    exchanged for one or two smaller items there. Each step makes the fuller bin fuller, so the
    sum of squared fills grows, the search ends, and the emptiest bins run dry.
    """
    bins, room = _best_fit(sizes, capacity)
    surplus = len(bins) + sum(sizes) // -capacity
    partners = sorted((b for b in range(len(bins)) if room[b]), key=room.__getitem__, reverse=True)
    failed = 0
    for donor in list(partners):
        if surplus <= 0 or failed >= GIVE_UP_AFTER:
            break
        if _empty(donor, bins, room, partners):
            surplus, failed = surplus - 1, 0
        else:
            failed += 1
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, length: int = 2048,
                    with_ids: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id`` and cut those longer than ``length``.

    One row per piece: doc_id, piece (from 0), start (ids of its document before it), length and
    ids_crc32 (over little-endian unsigned 32-bit ids); with ``with_ids`` also those bytes. A null
    text gives one piece with only the end id. Rows with a null or repeated doc_id are documents too.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer or tokenizer_file("word_bpe_49k.json"))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), *([("ids", pa.binary())] if with_ids else [])])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_json.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, fields)


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``: which sequence holds each one, and where, without gaps.

    ``pieces`` must be a stored table with a column ``length`` of 1 to ``length``. Rows are dealt out
    at random into blocks of a fixed size, each packed by one task, so every block sees the same mix
    of lengths and the cost grows with the number of pieces.
    """
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = pd.concat([f for f in frames if len(f)] or [pd.DataFrame()])
        if block.empty:
            return
        waiting: dict[int, list[int]] = defaultdict(list)
        for row, size in enumerate(block["length"].tolist()):
            waiting[size].append(row)
        sequence, offset = np.zeros(len(block), "i8"), np.zeros(len(block), "i8")
        first = TaskContext.get().partitionId() << 32
        for k, sizes in enumerate(pack_sizes(block["length"].tolist(), length)):
            at = 0
            for size in sizes:
                row = waiting[size].pop()
                sequence[row], offset[row] = first + k, at
                at += size
        yield block.assign(sequence_id=sequence, offset=offset)

    schema = pieces.schema.simpleString()[len("struct<"):-1]
    return pieces.repartition(blocks, F.xxhash64("doc_id", "piece")).mapInPandas(
        pack, f"{schema},sequence_id:bigint,offset:bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048) -> DataFrame:
    """Encode, cut and pack ``docs`` (doc_id, text): one row per piece with its sequence and place.

    See ``document_pieces`` and ``pack_pieces`` for the columns. An empty table gives no rows.
    """
    return pack_pieces(stored(document_pieces(docs, tokenizer, length=length), "document-pieces"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with ``ids``: sequence_id, n_tokens, input_ids, doc_ids."""
    rows = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"),
    )

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["input_ids"] = [np.frombuffer(x, "<u4").astype("i4") for x in f["input_ids"]]
            yield f

    return rows.select(
        "sequence_id", "n_tokens",
        F.expr("aggregate(parts.ids, X'', (a, x) -> concat(a, x))").alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    ).mapInPandas(decode, "sequence_id long, n_tokens long, input_ids array<int>, doc_ids array<long>")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into as few 2,048-token sequences as the search finds."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
