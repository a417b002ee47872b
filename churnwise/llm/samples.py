"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, documents_per_class: int) -> DataFrame:
    """Whole texts of about ``documents_per_class`` documents with ``label`` 1 and as many with 0: doc_id, text and label.

    The ids are chosen from ``labels`` alone, by a hash. Their number has a bound, so they are
    broadcast, and all other texts are dropped where they are read.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(f"{label} IN (0, 1)").distinct()
    sizes = {r[label]: r["count"] for r in labels.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col(label) == 1, documents_per_class / sizes.get(1, 1)).otherwise(documents_per_class / sizes.get(0, 1))
    return stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(labels.where(place < share)), "doc_id"), "labelled-sample")
