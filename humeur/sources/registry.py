"""A model registry folder: saved Spark ML models plus one manifest table.

Each saved model lives at ``<registry>/<task>_<epoch seconds>`` (Spark ML format) and has
one row in ``<registry>/models`` (Parquet, append-only) with the registry columns of
``humeur.operators.naive_bayes``: labels, bucket count, smoothing and parameters. Any
reader can score with the manifest row alone; the Spark ML copy serves Spark ML users.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from humeur.operators.naive_bayes import NaiveBayesParams

REGISTRY_SCHEMA = ("model_path string, task string, saved_at timestamp, num_features int, smoothing double, "
                   "labels array<double>, pi array<double>, theta array<array<double>>")


def manifest_path(registry_dir: str) -> str:
    return f"{registry_dir.rstrip('/')}/models"


def model_path(registry_dir: str, task: str, epoch_seconds: int) -> str:
    return f"{registry_dir.rstrip('/')}/{task}_{epoch_seconds}"


def save_model(spark: SparkSession, model: NaiveBayesModel, params: NaiveBayesParams, registry_dir: str,
               clock=time.time) -> NaiveBayesParams:
    """Save ``model`` under the task and the current epoch seconds; record its manifest row."""
    epoch = int(clock())
    path = model_path(registry_dir, params.task, epoch)
    saved = NaiveBayesParams(path, params.task, datetime.fromtimestamp(epoch, tz=timezone.utc),
                             params.num_features, params.smoothing, params.labels, params.pi, params.theta)
    model.write().save(path)
    spark.createDataFrame([saved.as_row()], REGISTRY_SCHEMA).write.mode("append").parquet(manifest_path(registry_dir))
    return saved


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The manifest table of a registry folder (same columns as a model store)."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(manifest_path(registry_dir))


def load_spark_model(path: str) -> NaiveBayesModel:
    return NaiveBayesModel.load(path)
