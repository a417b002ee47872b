"""Saving and loading fitted churn pipelines with a model version."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from churnwise.sources import storage


@dataclass
class LoadedModel:
    model: PipelineModel
    version: str
    fallback: bool
    threshold: float  # the probability from which on class 1 is predicted


def save_model(spark: SparkSession, model: PipelineModel, path: str, version: str | None = None,
               fallback: bool = False, threshold: float = 0.5) -> str:
    """Persist the pipeline under ``path/model`` with a small metadata file; returns the version."""
    model.write().overwrite().save(os.path.join(path, "model"))
    if version is None:
        version = str(storage.mtime_seconds(spark, os.path.join(path, "model")) or "unknown")
    storage.write_text(spark, os.path.join(path, "model_meta.json"),
                       json.dumps({"model_version": version, "fallback": fallback, "threshold": threshold}))
    return version


def load_model(spark: SparkSession, path: str, version: str | None = None) -> LoadedModel:
    """Reload a saved pipeline. Version: explicit, else recorded, else the save time in seconds, else 'unknown'.

    Scoring without a model is an error, so a missing model raises.
    """
    model_dir = os.path.join(path, "model")
    if not storage.exists(spark, model_dir):
        raise FileNotFoundError(f"no churn model at {model_dir}")
    meta_text = storage.read_text(spark, os.path.join(path, "model_meta.json"))
    meta = json.loads(meta_text) if meta_text else {}
    if version is None:
        version = meta.get("model_version") or str(storage.mtime_seconds(spark, model_dir) or "unknown")
    return LoadedModel(PipelineModel.load(model_dir), version, bool(meta.get("fallback", False)),
                       float(meta.get("threshold", 0.5)))
