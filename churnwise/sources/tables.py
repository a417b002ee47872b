"""Scans of the retention tables.

Every table is a Parquet dataset ``<base_dir>/<name>.parquet``. Scans are lazy,
so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources import storage

TABLES = (
    "customer_profiles",
    "order_lines",
    "support_tickets",
    "churn_labels",
    "web_events",
    "campaign_sends",
    "outcome_events",
    "api_requests",
    "prediction_log",
    "drift_reports",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: files named ``<name>.parquet`` (file or folder) under ``base_dir``.

    New files that land in the folder are picked up as they arrive.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    path = table_path(base_dir, name)
    if storage.is_folder(spark, path):
        source = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        source = base_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
