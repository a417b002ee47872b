"""Shared pieces of the jobs: table access, default snapshot, output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise import config
from churnwise.session import new_output_dir
from churnwise.sources.tables import read_table

SNAPSHOT = config.DEFAULT_SNAPSHOT


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def output_dir(spark: SparkSession, job: str) -> str:
    return new_output_dir(spark, job)


def written(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back what a job wrote, so the returned frame starts from storage, not lineage."""
    return spark.read.format(fmt).load(path)
