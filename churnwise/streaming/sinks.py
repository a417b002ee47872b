"""Restart-safe sinks for streaming queries.

* Append sinks use Spark's file sink, which records committed files in its own
  log, so a restarted query neither loses nor repeats rows.
* Update-mode aggregations write each micro-batch's changed groups to a folder
  named after the batch id (``_epoch=<id>``), overwriting it, so a batch that is
  replayed after a failure rewrites the same folder. The current value of a key
  is its row from the highest epoch.
* Totals that batches add to are carried forward: each batch merges its own with those
  after the batch before and writes the whole result to its folder. The newest folder
  is the current state, so reading it costs the same after any number of batches.
* ``foreachBatch`` writers whose batches each hold whole, distinct keys (the
  hourly health rows) also write one overwritten folder per batch id; all
  their folders together are the result (:func:`read_epochs`).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources import storage


def epoch_path(path: str, epoch_id: int) -> str:
    return os.path.join(path, f"_epoch={epoch_id}")


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/_epoch=<id>`` (idempotent per batch id)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_path(path, epoch_id))

    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest row per key of an epoch sink."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no stream output at {path}")
    rows = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an epoch sink whose batches each hold distinct keys; empty when no batch wrote yet."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def carry_forward(totals: DataFrame, path: str, epoch_id: int, keys: Sequence[str], merges: Sequence[Column],
                  before: str | None = None) -> DataFrame:
    """Merge a batch's ``totals`` with those after the batch before, write the result and read it back.

    The earlier totals come from the epoch sink ``before``, or else from ``path`` itself. A replayed
    batch starts from the same earlier totals again.
    """
    previous = epoch_path(before or path, epoch_id - 1)
    if storage.exists(totals.sparkSession, previous):
        totals = totals.unionByName(totals.sparkSession.read.schema(totals.schema).parquet(previous))
    merged = totals.groupBy(*keys).agg(*merges)
    epoch_writer(path)(merged, epoch_id)
    return merged.sparkSession.read.schema(merged.schema).parquet(epoch_path(path, epoch_id))


def newest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """What the latest batch left in an epoch sink."""
    epochs = [int(n.removeprefix("_epoch=")) for n in storage.names(spark, path) if n.startswith("_epoch=")]
    return spark.read.parquet(epoch_path(path, max(epochs)))
