"""Streams over a landing folder, stopped and restarted between arrivals."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.operators import aggregate as agg
from threadpulse.operators.prepare import US_STATES, attach_stories
from threadpulse.operators.tokenize import sanitize
from threadpulse.sources.tables import read_table
from threadpulse.streaming import jobs as st
from threadpulse.streaming.generations import generation

from table_rows import rows_of

DAY = 86400


def _land(spark, folder, rows, part):
    df = spark.createDataFrame(rows, schemas.COMMENTS)
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part-{part}"))


def _comment(i, created, body="a b. c", flair="Texas", link="t3_s1"):
    return (f"c{i}", "u", body, created, link, link, 1, flair, "sub", "t5_x", "false", 0, 0, created + 10, False)


def test_tokenize_stream_matches_batch_across_restarts(spark, data_root):
    base = tempfile.mkdtemp(prefix="stream-tok-")
    comments = read_table(spark, os.path.join(data_root, "sf0.001"), "comments")
    first, second = comments.randomSplit([0.5, 0.5], seed=1)
    landing = f"{base}/in"
    first.write.parquet(f"{landing}/a")
    run = lambda: st.run_to_end(st.tokenize_stream(
        st.read_stream(spark, f"{landing}/*"), f"{base}/out", f"{base}/ck"))
    run()
    run()
    second.write.parquet(f"{landing}/b")
    run()
    got = spark.read.parquet(f"{base}/out")
    want = sanitize(comments, "body", keep=["id", "retrieved_on"])
    assert got.count() == comments.count()
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_rollup_counts_late_rows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-roll-")
    landing = f"{base}/in"
    t0 = 1480550400
    batches = [
        [_comment(1, t0), _comment(2, t0 + 100), _comment(3, t0 + DAY)],
        [_comment(4, t0 + 2 * DAY), _comment(5, t0 + 5)],          # row 5 arrives late for day 1
        [_comment(6, t0 + DAY + 7, flair="Ohio")],
    ]
    subs = spark.createDataFrame([("s1", "T", 3)], "id string, title string, score long")

    def flagged():
        stream = st.read_stream(spark, f"{landing}/*")
        flags = stream.select(F.col("id").alias("comment_id"), "link_id", F.col("author_flair_text").alias("state"),
                              "created_utc", (F.col("created_utc") % 2).cast("int").alias("pos"),
                              (F.col("created_utc") % 3 == 0).cast("int").alias("neg"))
        return attach_stories(flags, subs)

    for i, rows in enumerate(batches):
        _land(spark, landing, rows, i)
        st.run_to_end(st.daily_rollup(flagged(), f"{base}/daily", f"{base}/ck-daily"))
        st.run_to_end(st.daily_rollup(flagged(), f"{base}/daily", f"{base}/ck-daily"))
    got = st.read_maintained(spark, f"{base}/daily", "day", "date")
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.COMMENTS)
    batch_flags = all_rows.select("created_utc", (F.col("created_utc") % 2).cast("int").alias("pos"),
                                  (F.col("created_utc") % 3 == 0).cast("int").alias("neg"))
    want = agg.sentiment_by_day(batch_flags)
    assert rows_of(got) == rows_of(want.select("day", "pos", "neg"))


def test_rollup_reads_few_folders_after_many_batches(spark, tmp_path):
    sums, schema = {}, "state string, pos int, neg int"
    for i in range(8):
        # Every batch brings Ohio again, and a state that no later batch has.
        rows = [("Ohio", i % 2, 1), (US_STATES[i], 1, i % 2)]
        for state, *flags in rows:
            sums.setdefault(state, []).append(flags)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        sink = str(tmp_path / "table")
        st.run_to_end(st.state_rollup(st.read_stream(spark, f"{tmp_path}/in/*", schema), sink, str(tmp_path / "ck"), fold_every=3))
        st.read_maintained(spark, sink, "state", "string").limit(1).write.parquet(f"{sink}/broken{i}/folded")  # folding that ends here
        got = {r.state: (r.pos, r.neg) for r in st.read_maintained(spark, sink, "state", "string").collect()}
        assert got == {state: tuple(sum(x) / len(x) for x in zip(*flags)) for state, flags in sums.items()}
        assert len(os.listdir(generation(spark, sink))) <= 3


def test_ingest_stream_drops_repeats_across_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = f"{base}/in"
    # Made-up dump lines: one record delivered in two batches, and one bad line.
    good = '{"id": "x1", "link_id": "t3_a", "created_utc": 5, "score": 1}'
    for i, lines in enumerate([[good, "not json"], [good]]):
        df = spark.createDataFrame([("dump", i * 10 + j, l) for j, l in enumerate(lines)], schemas.COMMENT_DUMP)
        df.coalesce(1).write.parquet(f"{landing}/p{i}")
        st.run_to_end(st.ingest_stream(st.read_stream(spark, f"{landing}/*", schemas.COMMENT_DUMP),
                                       f"{base}/t", f"{base}/q", f"{base}/ck"))
    assert [r.id for r in spark.read.parquet(f"{base}/t").collect()] == ["x1"]
    assert spark.read.parquet(f"{base}/q").count() == 1
