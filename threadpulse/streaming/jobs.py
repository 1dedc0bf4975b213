"""Structured Streaming versions of the tokenizer, scorer, dump ingest and rollups.

Every stream keeps its progress in a checkpoint folder, so a stopped job picks
up where it left off. Sinks are Parquet file sinks, whose commit log makes each
micro-batch land exactly once even when a batch is retried after a failure. The
rollups keep per-key running means in the state store and write each batch's
changed keys to a folder of its own, so a replayed batch overwrites itself instead
of counting twice. Those folders are folded from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse import schemas
from threadpulse.operators import aggregate as agg
from threadpulse.operators import model as ml
from threadpulse.operators.prepare import attach_stories, drop_marked, keep_state_flairs
from threadpulse.operators.tokenize import sanitize, with_terms
from threadpulse.sources import dump as dp
from threadpulse.streaming.generations import FOLD_EVERY, fold, read_batches, write_batch


def read_stream(spark: SparkSession, path: str, schema=schemas.COMMENTS,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` (a folder or a file
    pattern), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def tokenize_stream(comments: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    spread_to: int | None = None) -> StreamingQuery:
    """Append the four sanitized strings of every arriving comment to ``sink``.

    ``spread_to`` spreads each micro-batch over that many partitions before the
    text work, for sources that arrive as a few large files.
    """
    if spread_to:
        comments = comments.repartition(spread_to)
    tokens = sanitize(comments, "body", keep=["id", "retrieved_on"])
    return _append(tokens, sink, checkpoint, available_now)


def score_stream(comments: DataFrame, model, submissions: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True, spread_to: int | None = None) -> StreamingQuery:
    """Score arriving comments with a fixed model and append the flagged corpus rows.

    Scoring happens before the stream-static join to the stories, as in the
    batch job. ``spread_to`` works as for ``tokenize_stream``.
    """
    if spread_to:
        comments = comments.repartition(spread_to)
    narrow = drop_marked(comments).select(
        F.col("id").alias("comment_id"), "link_id", F.col("author_flair_text").alias("state"),
        "created_utc", F.col("score").alias("c_score"), "body")
    scored = agg.apply_thresholds(ml.score(model, with_terms(narrow, "body", keep=[
        "comment_id", "link_id", "state", "created_utc", "c_score"])))
    corpus = attach_stories(scored, submissions).select(
        "comment_id", "link_id", "state", "created_utc", "title", "c_score", "s_score", "pos", "neg")
    return _append(corpus, sink, checkpoint, available_now)


def record_digest() -> F.Column:
    """SHA-256 of a record's columns, the key for dropping repeated deliveries."""
    return F.sha2(F.to_json(F.struct(*schemas.COMMENTS.fieldNames())), 256)


def ingest_stream(lines: DataFrame, table_sink: str, quarantine_sink: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Validate arriving dump lines into a comments table and a quarantine.

    Good records are deduplicated across all batches on a digest of their
    columns (the state holds one 32-byte key per distinct record); invalid lines
    are appended to the quarantine with file, line number and reason.
    """
    classified = dp.classify_lines(lines)
    good = (classified.where(F.col("reason").isNull())
            .select(*schemas.COMMENTS.fieldNames())
            .withColumn("_digest", record_digest())
            .dropDuplicates(["_digest"]).drop("_digest"))
    bad = dp.quarantine_rows(classified)
    return [_append(good, table_sink, f"{checkpoint}/table", available_now),
            _append(bad, quarantine_sink, f"{checkpoint}/quarantine", available_now)]


def maintain_sentiment(flagged: DataFrame, key: str, sink: str, checkpoint: str,
                       available_now: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep per-key positive and negative shares over a stream of flagged rows.

    No watermark is set, so a row arriving months late still updates its own
    key. Each batch adds the keys it changed to ``sink``, and ``read_maintained``
    takes the newest value of each key. After every ``fold_every`` batches only
    those values are kept, so that reading stays as quick as after the first.
    """
    running = flagged.groupBy(key).agg(F.avg("pos").alias("pos"), F.avg("neg").alias("neg"))
    key_type = running.schema[key].dataType.simpleString()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), sink, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, sink, newest_shares(batch.sparkSession, sink, key, key_type))

    writer = (running.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(add_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newest_shares(spark: SparkSession, sink: str, key: str, key_type: str) -> DataFrame:
    """Each key's row from the newest batch that changed it, with that batch's id."""
    updates = read_batches(spark, sink, f"{key} {key_type}, pos double, neg double, batch_id bigint")
    latest = updates.groupBy(key).agg(F.max_by(F.struct("pos", "neg", "batch_id"), "batch_id").alias("v"))
    return latest.select(key, "v.*")


def read_maintained(spark: SparkSession, sink: str, key: str, key_type: str) -> DataFrame:
    """The current shares per key."""
    return newest_shares(spark, sink, key, key_type).drop("batch_id")


def daily_rollup(flagged: DataFrame, sink: str, checkpoint: str, tz: str = "UTC",
                 available_now: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Per-day shares over a stream of flagged corpus rows."""
    return maintain_sentiment(agg.with_day(flagged, tz), "day", sink, checkpoint, available_now, fold_every)


def state_rollup(flagged: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Per-state shares over a stream of flagged corpus rows."""
    return maintain_sentiment(keep_state_flairs(flagged, "state"), "state", sink, checkpoint, available_now, fold_every)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain what has arrived, raising on failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
