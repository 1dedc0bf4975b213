"""Readers for the job's inputs, each with a declared schema.

The inputs are one folder (or file) per table. Parquet is the default; the
comment and story feeds can also be JSON lines (plain or compressed, such as
bzip2) and the labels a CSV file with a header, as they are delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Files of table ``name`` as a stream sees them: the table file and any later
    files named ``<name>-<part>.parquet`` that land beside it."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Comments with the declared comment schema, from Parquet or JSON lines."""
    if fmt == "json":
        from threadpulse.sources.dump import read_comment_lines
        return read_comment_lines(spark, path).drop("source_file", "line_number")
    return spark.read.schema(schemas.COMMENTS).parquet(path)


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stories with the declared schema, keeping ``id``, ``title`` and ``score``."""
    reader = spark.read.schema(schemas.SUBMISSIONS)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    return df.select("id", "title", "score")


def read_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Hand labels as two text columns, ``Input_id`` and ``labeldjt``, untouched."""
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"').option("multiLine", True)  # labels may hold quotes and line breaks
              .csv(path))
    else:
        df = spark.read.schema(schemas.COMMENT_LABELS).parquet(path)
    return df.select(F.col("Input_id").cast("string"), F.col("labeldjt").cast("string"))
