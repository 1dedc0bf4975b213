"""Tables that a stream writes batch by batch, and that stay quick to read for years.

The rows lie in a folder a batch, which a repeated batch overwrites. From time to time the
folders are folded into the first of a new generation. Readers switch to it once it is complete (see
``sources.models``, which does the same for models), and only read the current generation. So
reading doesn't slow down with the number of batches, and folding that breaks off changes
nothing. Older generations are left for the store's own clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threadpulse.sources.models import latest_release, release

FOLD_EVERY = 50


def generation(spark: SparkSession, table: str) -> str:
    """The folder that holds the current rows of ``table``."""
    newest = latest_release(spark, table)
    return f"{table}/{newest.folder if newest else 'start'}"


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of the current generation, the folded ones and those of later batches."""
    return spark.read.schema(schema).parquet(f"{generation(spark, table)}/*")


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of a batch, in place of those that an earlier try of it left."""
    rows.write.mode("overwrite").parquet(f"{generation(rows.sparkSession, table)}/batch-{batch_id}")


def fold(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Start a new generation of ``table`` with ``rows``, which say the same as its batches."""
    folder = f"{table}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/folded")
    release(spark, table, folder)
