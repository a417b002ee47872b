"""Turns a raw text corpus into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.contamination import benchmark_matches
from churnwise.llm.language import UNDETERMINED, has_letters, predicted_language, train_language_model
from churnwise.llm.line_runs import remove_repeated_runs
from churnwise.llm.packing import pack_documents
from churnwise.llm.simhash import first_of_near_duplicates
from churnwise.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters to tell a language by, which includes null and empty texts."""
    model = train_language_model(docs)
    if not model.languages:  # nothing is labelled, so the model can't tell any text from one without letters
        return docs.where(has_letters())
    return docs.where(predicted_language(spark, model) != UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages out of the texts; a document that loses all its lines goes."""
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = remove_repeated_runs(docs.select("doc_id", "text", row), keep=("row",))
    return cut.where("removed_lines = 0 OR text <> ''").select(*[
        F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any has one."""
    document = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"))
    first = first_of_near_duplicates(docs).select(F.struct("doc_id", "copy").alias("_document"))
    kept = docs.withColumn("_document", document).join(first, "_document", "left_semi")
    # Rows may repeat both id and text.
    place = F.row_number().over(Window.partitionBy("_document").orderBy("_document"))
    return kept.withColumn("_place", place).where("_place = 1").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the ``benchmark`` table, copied or edited."""
    copy = F.xxhash64("text")  # names the text, as ids may be missing or repeated
    leaks = benchmark_matches(docs.select(copy.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.withColumn("_copy", copy).join(
        leaks.select(F.col("doc_id").alias("_copy")).distinct(), "_copy", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in a training sequence of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
