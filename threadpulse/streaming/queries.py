"""Named streaming queries over a folder of input tables.

Each runs its stream over everything that has arrived, then starts it again
from the same checkpoint, as a restarted job would; the second run finds no new
input, so the returned table shows that a restart neither loses nor repeats
rows. Each table arrives as one large file, so micro-batches are spread over the
cluster's cores before the text work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse import schemas, session
from threadpulse.plans import jobs
from threadpulse.sources.tables import read_table, table_pattern
from threadpulse.streaming import jobs as st


def _twice(start) -> None:
    for _ in range(2):
        st.run_to_end(start())


def stream_tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    base = session.fresh_path(spark, "stream-tokenize")
    source = table_pattern(data_dir, "comments")
    cores = spark.sparkContext.defaultParallelism
    _twice(lambda: st.tokenize_stream(st.read_stream(spark, source), f"{base}/table", f"{base}/checkpoint",
                                      spread_to=cores))
    return spark.read.parquet(f"{base}/table")


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    base = session.fresh_path(spark, "stream-score")
    model = jobs.saved_or_trained(spark, data_dir)
    submissions = read_table(spark, data_dir, "submissions")
    source = table_pattern(data_dir, "comments")
    cores = spark.sparkContext.defaultParallelism
    _twice(lambda: st.score_stream(st.read_stream(spark, source), model, submissions,
                                   f"{base}/table", f"{base}/checkpoint", spread_to=cores))
    return spark.read.parquet(f"{base}/table")


def stream_ingest_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    base = session.fresh_path(spark, "stream-ingest")
    source = table_pattern(data_dir, "comment_dump")
    _twice(lambda: st.ingest_stream(st.read_stream(spark, source, schemas.COMMENT_DUMP),
                                    f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"))
    return spark.read.schema(schemas.COMMENTS).parquet(f"{base}/table")
