"""Tables that change while others read them: every change is a new version, complete or not there at all.

A version is a folder of its own, named after its number. It counts once Spark has put its success
marker into it, which happens in one step after all files are written. Readers take the latest such
version and keep it for as long as they read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import storage


def _complete(spark: SparkSession, path: str) -> dict[int, str]:
    if not storage.exists(spark, path):
        return {}
    folders = [os.path.join(path, name) for name in storage.names(spark, path)]
    return {int(os.path.basename(f).split("-")[0]): f for f in folders if storage.exists(spark, os.path.join(f, "_SUCCESS"))}


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the latest complete version, or None before the first."""
    return max(_complete(spark, path), default=None)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the latest."""
    versions = _complete(spark, path)
    return spark.read.parquet(versions[max(versions) if version is None else version])


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as ``version``. Files of a run that was stopped stay aside and are never read."""
    df.write.parquet(os.path.join(path, f"{version:08d}-{uuid.uuid4().hex[:8]}"))
