"""Spark session settings and the shared work folder.

Jobs that write (reports, staged tables, models, stream sinks and their
checkpoints) write under the folder that the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. Each run takes
a new sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings for the jobs in this package: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions (one story can
# hold a large share of all comments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "threadpulse",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the package's recommended settings, for local use.

    On a cluster, pass the cluster's ``spark.checkpoint.dir`` in ``conf`` (or in
    the cluster defaults). Locally an unset one becomes a fresh local folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this package's outputs: ``spark.checkpoint.dir``.

    Only a local session without the setting gets a folder of its own; a cluster
    session without it is an error, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="threadpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder."""
    return f"{work_dir(spark)}/threadpulse/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the work folder and read back.

    What follows starts from files, so a lost executor costs no more than the current step."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A path under the work folder that is the same for the same inputs."""
    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p
                                      for p in parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/threadpulse/{name}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store it names. Other errors of the store are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a scan that yields fewer partitions than the cluster has cores.

    A file written as one row group is read by one task; the text work that
    follows is per-row and heavy, so spreading it pays for the extra exchange.
    Scans that already have enough partitions are returned unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


_served: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once a session: their Python functions need it."""
    context = spark.sparkContext
    if context.applicationId not in _served:
        package = Path(__file__).resolve().parent
        folder = tempfile.mkdtemp(prefix="package-")
        context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
        _served.add(context.applicationId)
