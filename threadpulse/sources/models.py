"""Versions of saved models: readers always get one that is complete.

A folder of models holds one sub-folder a version, and the table ``released``, to which a version's
row is added once all of it is written. A save that breaks off has no row, so nobody reads it, and
the version before it stays in use. Nothing is overwritten or moved, which also suits object stores.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.model import load_model, save_model
from threadpulse.session import path_exists

RELEASED = "version int, folder string, fitted_rows long"


def latest_release(spark: SparkSession, path: str) -> Row | None:
    """(version, folder, fitted_rows) of the newest complete version, or None."""
    if not path_exists(spark, f"{path}/released"):
        return None
    released = spark.read.schema(RELEASED).json(f"{path}/released")
    return released.orderBy(F.col("version").desc(), "folder").first()


def new_version_folder(path: str) -> str:
    return f"{path}/{uuid.uuid4().hex[:12]}"


def release(spark: SparkSession, path: str, folder: str, fitted_rows: int | None = None) -> int:
    """Put the complete models in ``folder`` into use; returns their version number."""
    before = latest_release(spark, path)
    version = 1 if before is None else before.version + 1
    row = spark.createDataFrame([(version, folder.rpartition("/")[2], fitted_rows)], RELEASED)
    row.coalesce(1).write.mode("append").json(f"{path}/released")
    return version


def save_version(spark: SparkSession, model: PipelineModel, path: str, fitted_rows: int | None = None) -> int:
    """Save vocabulary and classifiers as a new version and switch readers to it."""
    return release(spark, path, save_model(model, new_version_folder(path)), fitted_rows)


def load_version(spark: SparkSession, path: str) -> tuple[PipelineModel, Row]:
    """The newest complete version under ``path``, and its row in ``released``."""
    newest = latest_release(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete version of the models exists in {path}")
    return load_model(f"{path}/{newest.folder}"), newest
