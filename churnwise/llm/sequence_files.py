"""Token ids as Arrow files of equal-length sequences, with zero-copy random access.

Each file is an uncompressed Arrow IPC file. Its record batches hold fixed-size
lists, so sequence ``i`` is a plain slice of one memory-mapped buffer.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.llm.tokens import broadcast_tokenizer, encoder, tokenizer_file
from churnwise.session import new_output_dir

BATCH_SEQUENCES = 64


def _file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("input_ids", pa.list_(id_type, length)),
        ("attention_mask", pa.list_(pa.bool_(), length)),
        # The documents in this sequence, in order: how many of its ids each has, and whether it ends here.
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int32())),
        ("doc_ends", pa.list_(pa.bool_())),
    ])


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


class _SequenceWriter:
    """Cuts a stream of documents into sequences of ``length`` ids and writes them batch by batch."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self._schema = _file_schema(length, pa.from_numpy_dtype(dtype))
        self._out = pa.ipc.new_file(sink, self._schema)
        self._length, self._dtype = length, dtype
        self._parts: list[np.ndarray] = []
        self._docs: list[tuple[int | None, int]] = []
        self._held = 0
        self.tokens = self.documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.tokens += len(ids)
        self.documents += 1
        self._parts.append(ids)
        self._docs.append((doc_id, len(ids)))
        self._held += len(ids)
        if self._held >= BATCH_SEQUENCES * self._length:
            self._flush(self._held // self._length)

    def _flush(self, sequences: int) -> None:
        size = sequences * self._length
        ids = np.concatenate(self._parts) if self._parts else np.zeros(0, self._dtype)
        used = min(size, len(ids))
        values = np.zeros(size, self._dtype)
        values[:used] = ids[:used]
        owners, lengths, ends = ([[] for _ in range(sequences)] for _ in range(3))
        at, rest = 0, []
        for doc_id, n in self._docs:
            while n and at < used:
                here = min(n, self._length - at % self._length)
                row, at, n = at // self._length, at + here, n - here
                owners[row].append(doc_id)
                lengths[row].append(here)
                ends[row].append(n == 0)
            if n:
                rest.append((doc_id, n))
        mask = pa.array(np.arange(size) < used)
        self._out.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            pa.array(owners, pa.list_(pa.int64())),
            pa.array(lengths, pa.list_(pa.int32())),
            pa.array(ends, pa.list_(pa.bool_())),
        ], schema=self._schema))
        self._parts, self._docs, self._held = [ids[used:]], rest, len(ids) - used

    def close(self) -> None:
        if self._held:
            self._flush(-(-self._held // self._length))
        self._out.close()


def write_sequences(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                    length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into Arrow files under ``path``, in ascending doc_id order.

    Every document is followed by ``end_id``; a null text has only that id. The last
    sequence of a file is filled up with ids whose mask is false. Rows with equal doc_id
    are kept as documents of their own, in any order; null ids come first. Other columns
    are ignored. Returns the manifest: one row per file with ``file``, ``first_doc``,
    ``n_documents``, ``n_tokens`` and ``start`` (tokens in all files before it). An empty
    table gives an empty manifest. A file that is not in the manifest is left over from a
    task that was repeated and does not count.
    """
    spark = docs.sparkSession
    tokenizer_json = broadcast_tokenizer(spark, tokenizer or tokenizer_file("byte_bpe_50k.json"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_json.value)
        dtype = np.dtype("<u2" if tokens.vocabulary <= 1 << 16 else "<u4")
        writer = sink = first = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store, folder = _filesystem(path)
                    store.create_dir(folder, recursive=True)
                    name, first = f"sequences-{uuid.uuid4().hex}.arrow", doc_id
                    sink = store.open_output_stream(f"{folder}/{name}")
                    writer = _SequenceWriter(sink, length, dtype)
                ids = np.frombuffer(tokens.encode(text.as_py()), "<u4").astype(dtype)
                writer.add(doc_id, np.append(ids, dtype.type(end_id)))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "file": [f"{path}/{name}"], "first_doc": pa.array([first], pa.int64()),
                "n_documents": [writer.documents], "n_tokens": [writer.tokens],
            })

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = stored(
        ordered.mapInArrow(write, "file string, first_doc long, n_documents long, n_tokens long"), "sequence-files"
    )
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class SequenceFile:
    """Random access to one file: ``f[i]`` gives views of the ids and the mask of sequence ``i``.

    Local files are memory-mapped and their ids are never copied. The mask is stored as
    bits, so it is unpacked on access.
    """

    def __init__(self, path: str):
        store, name = _filesystem(path)
        if store.type_name == "local":
            self._source = pa.memory_map(name)
        else:
            self._source = store.open_input_file(name)
        self._reader = pa.ipc.open_file(self._source)
        self._starts: list[int] | None = None

    def batches(self) -> Iterator[pa.RecordBatch]:
        for i in range(self._reader.num_record_batches):
            yield self._reader.get_batch(i)

    def _locate(self, index: int) -> tuple[pa.RecordBatch, int]:
        if self._starts is None:
            self._starts = np.cumsum([0, *(b.num_rows for b in self.batches())]).tolist()
        if not 0 <= index < self._starts[-1]:
            raise IndexError(index)
        k = int(np.searchsorted(self._starts, index, side="right")) - 1
        return self._reader.get_batch(k), index - self._starts[k]

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        batch, row = self._locate(index)
        ids, mask = batch.column("input_ids"), batch.column("attention_mask")
        n = ids.type.list_size
        return (
            ids.values.slice((ids.offset + row) * n, n).to_numpy(zero_copy_only=True),
            mask.values.slice((mask.offset + row) * n, n).to_numpy(zero_copy_only=False),
        )


def read_documents(manifest: DataFrame) -> DataFrame:
    """One row per document in the files of ``manifest``: its place, length and checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id,
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for row in files.to_pylist():
                yield from _documents_of(row["file"], row["start"])

    # The list of files is small, so without a number all of them would be read by one task.
    spread = manifest.select("file", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents_of(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """Documents of one file, a record batch at a time. A document can run over several sequences."""
    rows: list[tuple[int | None, int, int, int]] = []
    doc_id, n, crc, left = None, 0, 0, 0
    for batch in SequenceFile(path).batches():
        ids = batch.column("input_ids").flatten().to_numpy(zero_copy_only=True).astype("<u4")
        length = batch.column("input_ids").type.list_size
        for row, (owners, sizes, ends) in enumerate(zip(
            batch.column("doc_ids").to_pylist(), batch.column("doc_lengths").to_pylist(),
            batch.column("doc_ends").to_pylist(),
        )):
            at = row * length
            for owner, size, end in zip(owners, sizes, ends):
                crc = zlib.crc32(ids[at:at + size].data, crc)
                n, at = n + size, at + size
                if end:
                    rows.append((owner, start, n, crc))
                    start, n, crc = start + n, 0, 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])
            rows = []


def document_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as sequence files and check every document by reading them back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_sequences(docs, new_output_dir(spark, "token-sequences")))
