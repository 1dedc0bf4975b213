"""A live table of every story's sentiment, kept from a stream of comment versions.

Each batch adds one row for every comment that it brings a version of: when that version was
crawled, its story, and its flags if it counts. So a version that doesn't count is remembered too, and no
older one takes its place later. Folding the batches leaves one row a comment (see ``generations``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse import session
from threadpulse.functions.scalar import strip_id_prefix
from threadpulse.operators import aggregate as agg
from threadpulse.operators.prepare import latest_versions
from threadpulse.plans import jobs
from threadpulse.sources.tables import read_table, table_pattern
from threadpulse.streaming import jobs as st
from threadpulse.streaming.generations import FOLD_EVERY, fold, read_batches, write_batch

VERSIONS = "comment_id string, retrieved_on long, story_id string, created_utc long, pos int, neg int"


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every comment; ``story_id`` is NULL where it doesn't count."""
    return latest_versions(read_batches(spark, table, VERSIONS), key="comment_id")


def fold_batches(spark: SparkSession, table: str) -> None:
    """Start a new generation of ``table`` with one row a comment."""
    fold(spark, table, read_versions(spark, table))


def story_stream(comments: DataFrame, model, submissions: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the comment versions behind ``story_sentiment`` in ``table``, whatever the order of arrival."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_versions(batch).persist()  # grouped by id, so it is spread already
        try:
            flagged = jobs.score_once(model, newest, submissions).select("comment_id", "pos", "neg")
            kept = newest.select(F.col("id").alias("comment_id"), "retrieved_on", "link_id", "created_utc").join(flagged, "comment_id", "left")
            kept = kept.withColumn("story_id", F.when(F.col("pos").isNotNull(), strip_id_prefix("link_id")))
            write_batch(kept.select("comment_id", "retrieved_on", "story_id", "created_utc", "pos", "neg"), table, batch_id)
        finally:
            newest.unpersist()
        if (batch_id + 1) % fold_every == 0:
            fold_batches(spark, table)

    writer = comments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def story_sentiment(spark: SparkSession, table: str, submissions: DataFrame) -> DataFrame:
    """Per story with a counted comment: title and score of its newest version, how many comments
    count, the time of the last, and the shares of positive and negative ones."""
    counted = read_versions(spark, table).where("story_id IS NOT NULL").groupBy("story_id").agg(
        F.count("*").alias("comments"), F.max("created_utc").alias("last_comment"), *agg.shares())
    stories = latest_versions(submissions).select(F.col("id").alias("story_id"), "title", F.col("score").alias("s_score"))
    return counted.join(stories, "story_id").select("story_id", "title", "s_score", "comments", "last_comment", "pos", "neg")


def stream_story_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``comments`` into the live table, restart the stream, fold its batches and read it."""
    base, model = session.fresh_path(spark, "story-sentiment"), jobs.saved_or_trained(spark, data_dir)
    submissions = read_table(spark, data_dir, "submissions")
    for _ in range(2):
        stream = st.read_stream(spark, table_pattern(data_dir, "comments"))
        st.run_to_end(story_stream(stream, model, submissions, f"{base}/table", f"{base}/checkpoint"))
    fold_batches(spark, f"{base}/table")
    return story_sentiment(spark, f"{base}/table", submissions)
