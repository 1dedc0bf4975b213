"""The live table of stories, fed in several orders, with restarts and folding that breaks off."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from forum_tables import FIELDS, keeps, newest, write_forum
from table_rows import rows_of
from threadpulse import schemas
from threadpulse.plans import jobs
from threadpulse.streaming import jobs as st
from threadpulse.streaming import stories
from threadpulse.streaming.generations import generation


def test_a_batch_is_read_once(spark, tmp_path):
    folder = str(tmp_path / "forum")
    rows, read = write_forum(spark, folder), spark.sparkContext.accumulator(0)
    inputs = jobs.load_inputs(spark, folder)
    model = jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False).model

    def counted(value):
        read.add(1)
        return value

    comments = st.read_stream(spark, f"{folder}/comments.parquet").withColumn("id", F.udf(counted, "string")("id"))
    st.run_to_end(stories.story_stream(comments, model, inputs["submissions"], str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    assert read.value == len(rows["comments"])


def test_stories_are_the_same_in_any_batches(spark, tmp_path):
    folder = str(tmp_path / "forum")
    rows = write_forum(spark, folder)
    inputs, results = jobs.load_inputs(spark, folder), []
    model = jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False).model
    for seed, n in ((1, 3), (2, 5)):
        own, base = rows["comments"].copy(), str(tmp_path / str(seed))
        random.Random(seed).shuffle(own)
        table = f"{base}/table"

        def run():
            st.run_to_end(stories.story_stream(st.read_stream(spark, f"{base}/in/*"), model, inputs["submissions"], table, f"{base}/ck", fold_every=2))

        for k in range(n):
            part = [tuple(row.get(f) for f in FIELDS) for row in own[k::n]]
            spark.createDataFrame(part, schemas.COMMENTS).coalesce(1).write.parquet(f"{base}/in/{k}")
            run()
            before = stories.read_versions(spark, table)
            before.limit(3).write.parquet(f"{table}/broken{k}/folded")  # folding that ends here
        run()
        assert len(list((tmp_path / str(seed) / "table").glob("*/batch-*"))) == n
        assert spark.read.parquet(generation(spark, table) + "/*").count() < len(own) + 50
        results.append(rows_of(stories.story_sentiment(spark, table, inputs["submissions"])))
    assert results[0] == results[1]
    want = defaultdict(list)
    for row in newest(rows["comments"]).values():
        if keeps(row):
            want[row["link_id"][3:]].append(row["created_utc"])
    titles = {i: (title, score) for i, title, score, _ in rows["submissions"]}
    assert [r[:5] for r in results[0]] == sorted((i, *titles[i], len(own), max(own)) for i, own in want.items())
