"""Session settings and output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "churnwise", **conf: str) -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Outputs, stream checkpoints and lineage cuts all live under it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is where tables are written, so it is shared storage too.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir to a location every executor can reach."
            )
        root = warehouse.rstrip("/") + "/_churnwise"
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Reliable checkpoint of ``df`` in the shared folder; later reads start from it, not from lineage.

    Used where one intermediate table feeds several branches of a plan, so its
    inputs are computed once and survive the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)
