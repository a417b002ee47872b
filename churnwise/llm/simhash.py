"""SimHash near-duplicate detection with covering locality-sensitive hashing.

Random bit samples can miss a close pair. The masks used here can't: for any few
differing bits, at least one mask leaves them all out, so the two fingerprints
agree under it and meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.llm.components import connected_components
from churnwise.llm.storage import stored
from churnwise.session import materialize

BITS = 64
SEED = 42


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks of 64 bits, such that for any ``radius`` bits some mask has none of them.

    Bit i gets a non-zero vector of radius+1 bits. The mask of a vector v holds the bits whose
    vector has an odd inner product with v. For ``radius`` vectors there is always a v that is
    orthogonal to them all, because they can't span the whole space.
    """
    size = 1 << (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are what stands between ASCII white space, with A-Z in lower case. A bit is set if it is
    set in over half of the shingles' hashes, repeats included. Fewer words than ``shingle``
    count as one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle, len(words))
    starts = [0, *(ends[: len(words) - k] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[k - 1:].tolist())], ">u8")
    counts = np.zeros(BITS, "i8")
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory for the bits of very long texts
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, fingerprint (long) and the columns ``keep`` of every row of ``docs`` (doc_id, text). A null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64()), *batch.columns[2:]], ["doc_id", "fingerprint", *keep])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"), *keep)
    schema = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType()), *rows.schema.fields[2:]])
    return rows.mapInArrow(compute, schema)


def fingerprint_links(nodes: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, fingerprint; each fingerprint once) within ``radius`` 1 or 2.

    The covering masks find the fingerprints that share a bucket with another one. Those then
    offer themselves under every value one bit away, on bits that their shared masks leave out.
    Two fingerprints meet under a common value exactly if they differ in at most two bits, and at
    most 65 can meet under one value. So a bucket with any number of near copies costs a fixed
    number of rows for each member, not one for each pair.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[
        F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bucket"),
                 F.lit(_signed(~m & (1 << BITS) - 1)).alias("left_out"))
        for k, m in enumerate(masks)]))
    entries = nodes.select("node", "fingerprint", tables.alias("t")).select("node", "fingerprint", "t.*")
    # Stored, so that Spark can split the join's partition where one bucket holds many near copies.
    shared = materialize(entries.groupBy("table", "bucket").count().where("count > 1").drop("count"))
    close = entries.join(shared, ["table", "bucket"]).groupBy("node", "fingerprint").agg(
        F.bit_or("left_out").alias("left_out"))
    if radius == 1:  # a pair differs in one bit, so one of the two offers itself under the other's own value
        flip = "x -> (fingerprint & shiftleft(1L, x)) <> 0 AND (left_out & shiftleft(1L, x)) <> 0"
    else:
        flip = "x -> (left_out & shiftleft(1L, x)) <> 0"
    values = F.expr(f"explode(array_append(transform(filter(sequence(0, {BITS - 1}), {flip}), "
                    "x -> fingerprint ^ shiftleft(1L, x)), fingerprint))")
    meetings = close.select("node", "fingerprint", values.alias("value")).groupBy("value").agg(
        F.collect_list("node").alias("nodes"),
        F.max(F.when(F.col("fingerprint") == F.col("value"), F.col("node"))).alias("owner")).where("size(nodes) > 1")
    # Two that both changed a bit to meet are two bits apart.
    centre = F.col("owner") if radius == 1 else F.array_min("nodes")
    return meetings.select(centre.alias("b"), F.explode("nodes").alias("a")).where("a <> b").select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints differ in at most ``radius`` bits, directly or through others.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. Texts without words have fingerprint 0 and are linked like any other.
    Rows with a null doc_id get a fingerprint and take the group of their equals; the group is
    null if no row with an id has the same fingerprint.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    # Equal fingerprints need no search, so a text with millions of copies enters it once.
    nodes = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(fingerprint_links(nodes, radius))
    component = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate group of ``docs`` (doc_id, text): doc_id and copy, the xxhash64 of its text.

    It is the one with the smallest doc_id, or one without an id if the group has no others. Groups are
    linked by fingerprints alone, so ids may be null or repeated.
    """
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")
    prints = fingerprints(docs.withColumn("copy", F.xxhash64("text")), shingle, ("copy",))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(named).alias("first")).withColumn("node", F.col("fingerprint")))
    groups = connected_components(fingerprint_links(nodes.select("node", "fingerprint"), radius))
    return nodes.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(
        F.min("first").alias("first")).select("first.doc_id", "first.copy")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
