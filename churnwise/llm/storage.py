"""Intermediate tables of the operators, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnwise.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later uses start from the files, so nothing is computed twice and the loss of
    an executor costs at most its own tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
