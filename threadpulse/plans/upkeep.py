"""Keeping stored tables up to date: new dumps and deleted comments."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas, session
from threadpulse.functions.scalar import epoch_to_day
from threadpulse.operators import aggregate as agg
from threadpulse.operators.prepare import latest_versions
from threadpulse.plans import jobs
from threadpulse.sources import dump as dp
from threadpulse.sources.tables import read_table

FIELDS = schemas.COMMENTS.fieldNames()
WITHDRAWN = "[deleted]"


def merge_dump(comments: DataFrame, records: DataFrame) -> DataFrame:
    """The newest version of every comment, with ``from_dump``: 1 if the dump brought it.

    ``records`` are dump records with source_file and line_number. Of equally new versions the
    dump's counts, and there the last by file and line. So taking in a dump again changes nothing.
    """
    stored = comments.select(*FIELDS, F.lit(0).alias("from_dump"), F.lit(None).cast("string").alias("source_file"),
                             F.lit(None).cast("long").alias("line_number"))
    arrived = records.select(*FIELDS, F.lit(1).alias("from_dump"), "source_file", "line_number")
    order = ("retrieved_on", "from_dump", "source_file", "line_number")
    return latest_versions(stored, arrived, order=order).select(*FIELDS, "from_dump")


def refresh_report(model, comments: DataFrame, lines: DataFrame, submissions: DataFrame, out: str) -> DataFrame:
    """Take in dump ``lines`` and write the daily report anew, counting every comment once.

    Writes to new folders under ``out``: ``quarantine`` (invalid lines with file, line number and
    reason), ``comments`` (the merged table, which the next dump can be merged with) and ``daily``,
    which is returned: day, comments, new_comments (those from the dump), pos and neg.
    """
    spark = comments.sparkSession
    classified = dp.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dp.quarantine_rows(classified).write.mode("errorifexists").parquet(f"{out}/quarantine")
        merge_dump(comments, classified.where("reason IS NULL")).write.mode("errorifexists").parquet(f"{out}/comments")
    finally:
        classified.unpersist()
    merged = session.spread(spark.read.parquet(f"{out}/comments"))
    flagged = jobs.score_once(model, merged, submissions, keep=("from_dump",))
    daily = flagged.groupBy(epoch_to_day("created_utc").alias("day")).agg(
        F.count("*").alias("comments"), F.sum("from_dump").alias("new_comments"), *agg.shares())
    daily.write.mode("errorifexists").parquet(f"{out}/daily")
    return spark.read.parquet(f"{out}/daily")


def refresh_report_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``comment_dump`` into ``comments`` and refresh the daily report with the saved models."""
    inputs = jobs.load_inputs(spark, data_dir)
    return refresh_report(jobs.saved_or_trained(spark, data_dir), inputs["comments"],
                          session.spread(read_table(spark, data_dir, "comment_dump")), inputs["submissions"],
                          session.fresh_path(spark, "refreshed-report"))


def purge_withdrawn(comments: DataFrame, lines: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """Write the three tables anew under ``out`` without comments that their authors deleted.

    A comment is withdrawn if any copy of it, in ``comments`` or in a valid dump line, has the body
    '[deleted]'. All its rows, valid lines and labels go; invalid lines stay. Returns the log, which
    holds no text: id, comment_rows, dump_lines and label_rows that went. The given tables are only read.
    """
    spark = comments.sparkSession
    classified = dp.classify_lines(lines).select("source_file", "line_number", "line", "body", F.when(F.col("reason").isNull(), F.col("id")).alias("id"))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gone = comments.select("id", "body").union(classified.select("id", "body"))
        gone = session.saved(gone.where((F.col("body") == WITHDRAWN) & F.col("id").isNotNull()).select("id").distinct(), "withdrawn")
        tables = {"comments": comments, "comment_dump": classified, "comment_labels": labels.withColumn("id", F.col("Input_id"))}
        for name, table in tables.items():
            kept = table.join(gone, "id", "left_anti")
            kept.select(*(comments.columns if name == "comments" else lines.columns if name == "comment_dump" else labels.columns)).write.parquet(f"{out}/{name}")
        counted = {"comments": "comment_rows", "comment_dump": "dump_lines", "comment_labels": "label_rows"}
        rows = reduce(DataFrame.unionByName, [
            table.select("id", *[F.lit(int(name == other)).alias(column) for other, column in counted.items()]).join(gone, "id", "left_semi")
            for name, table in tables.items()])
        rows.groupBy("id").agg(*[F.sum(c).alias(c) for c in counted.values()]).write.parquet(f"{out}/log")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out}/log")


def purge_withdrawn_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored comments, dump lines and labels without withdrawn comments; returns the log."""
    inputs = jobs.load_inputs(spark, data_dir)
    return purge_withdrawn(inputs["comments"], read_table(spark, data_dir, "comment_dump"), inputs["comment_labels"],
                           session.fresh_path(spark, "purged"))
