"""File sinks and the CSV source of the retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    required: bool = True,
    infer: bool = True,
) -> DataFrame | None:
    """Header CSV scan; types are declared, inferred, or else all text. An absent optional file gives None."""
    from churnwise.sources import storage

    if not required and not storage.exists(spark, path):
        return None
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_table(df: DataFrame, path: str, key_first: str | None = None, fmt: str = "parquet") -> str:
    """Overwrite ``path`` with ``df`` (key column first when named)."""
    if key_first:
        df = df.select(key_first, *[c for c in df.columns if c != key_first])
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return path


def write_features(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Feature table with ``customer_id`` first."""
    return write_table(df, path, key_first="customer_id", fmt=fmt)


def write_report(df: DataFrame, path: str, key: str | None = None) -> str:
    """A small report as JSON: one object per row, or one object keyed by ``key``.

    Keyed reports are nested as ``{key_value: {column: value, ...}}`` in a single
    JSON document, built with ``map_from_entries`` inside Spark.
    """
    if key is None:
        df.coalesce(1).write.mode("overwrite").json(path)
        return path
    values = [c for c in df.columns if c != key]
    nested = df.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct(*values)))).alias("report")
    )
    nested.select(F.to_json("report").alias("value")).coalesce(1).write.mode("overwrite").text(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> str:
    """Write partitioned by ``partition_col``; rewriting replaces only the partitions present in ``df``.

    Rows are first rebalanced on the partition column, so each task writes few
    partition folders instead of every task writing a small file into every
    folder; adaptive execution splits a folder holding a large share of the rows
    over several tasks and merges small ones.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path
