"""Jobs on small built tables: upserts, saved models, salted joins and monthly losses."""

from __future__ import annotations

import bz2
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threadpulse import schemas
from threadpulse.operators import aggregate as agg
from threadpulse.operators import model as ml
from threadpulse.operators import prepare as pr
from threadpulse.plans import jobs

STORIES = [("s1", "One", 5), ("s2", "Two", 6)]


def comments(spark, rows):
    """Comment rows from (id, link_id, body, score, retrieved_on)."""
    df = spark.createDataFrame(rows, "id string, link_id string, body string, score long, retrieved_on long")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(0 if f.name == "created_utc" else None)
                       .cast(f.dataType).alias(f.name) for f in schemas.COMMENTS])


@pytest.fixture(scope="module")
def submissions(spark):
    return spark.createDataFrame(STORIES, "id string, title string, score long")


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled comments, enough for a vocabulary.
    rows = [(f"c{i}", ("good fine", "bad poor", "table chair")[i % 3], ("1", "-1", "0")[i % 3]) for i in range(90)]
    return ml.train_models(spark.createDataFrame(rows, "id string, body string, labeldjt string"), cross_validation=False).model


def test_upsert_keeps_the_newest_version(spark, submissions, model, tmp_path):
    first = comments(spark, [("a", "t3_s1", "good", 1, 200), ("b", "t3_s2", "bad", 2, 100)])
    stored = jobs.score_corpus(model, first, submissions, keep=("retrieved_on",)).select(*jobs.SCORED_COLUMNS, "retrieved_on")
    changed = comments(spark, [("a", "t3_s1", "old", 9, 100), ("b", "t3_s2", "good", 3, 300), ("b", "t3_s2", "good", 3, 300),
                               ("n", "t3_s1", "new", 4, 50)])
    once = jobs.upsert_scored_comments(spark, model, stored, changed, submissions, str(tmp_path / "1"))
    assert sorted((r.comment_id, r.c_score) for r in once.collect()) == [("a", 1), ("b", 3), ("n", 4)]
    twice = jobs.upsert_scored_comments(spark, model, once, changed, submissions, str(tmp_path / "2"))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_no_filter_repeats_the_tokenizer_or_a_model(spark, submissions, model):
    # Both stories are hot here, so the join is salted.
    rows = comments(spark, [(f"c{i}", f"t3_s{i % 2 + 1}", "good", 1, i) for i in range(9)])
    plan = jobs.score_corpus(model, rows, submissions)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert "regexp_replace" in plan and "_row_salt" in plan and filters
    assert not [line for line in filters if "regexp_replace" in line or "UDF" in line]


def test_unreadable_models_are_not_replaced(spark, tmp_path):
    broken = tmp_path / "models"
    broken.mkdir()
    with pytest.raises(Exception, match="metadata|empty|exist"):
        jobs.saved_or_trained(spark, "/nowhere", str(broken))
    assert list(broken.iterdir()) == []


def test_folds_without_a_class_have_no_area(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(Vectors.dense(float(i % 7), i % 2), 1 if i % 5 == 0 and i < 20 else 0, i % 5) for i in range(60)]
    vectors = spark.createDataFrame(rows, ["features", "positive", "fold"])
    assert [auc for _, auc in ml.cross_validate(vectors, "positive")[1]] == [None]


def test_dropped_vocabulary_terms_are_reported(spark):
    training = spark.createDataFrame([(["a", "b", "c"],)] * 10, "terms array<string>")
    with pytest.warns(UserWarning, match="1 of 3 terms"):
        assert ml.fit_vocabulary(training, max_terms=2).count() == 2


def test_salted_join_is_the_same_in_any_partitioning(spark, submissions):
    rows = comments(spark, [(f"c{i}", "t3_s1" if i % 4 else "t3_s2", "x", i, i) for i in range(200)])
    plain = sorted(map(repr, pr.attach_stories(rows, submissions).collect()))
    for parts in (1, 7):
        salted = pr.attach_stories(rows.repartition(parts), submissions, hot_ids=["s1", "s2"])
        assert sorted(map(repr, salted.collect())) == plain


def test_salt_does_not_bring_the_model_into_a_filter(spark, submissions, model, tmp_path):
    rows = comments(spark, [(f"c{i}", "t3_s1", "good", i, i) for i in range(50)])
    rows.write.parquet(str(tmp_path / "c"))
    scored = jobs.score_corpus(model, spark.read.parquet(str(tmp_path / "c")), submissions)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "_row_salt" in plan
    filters = [line for line in plan.splitlines() if "Filter" in line.split("(")[0]]
    assert filters and not any("regexp_replace" in line or "UDF" in line for line in filters)


def test_series_fills_gaps_from_one_scan(spark, tmp_path):
    days = [(dt.date(2017, 1, d), 0.5, 0.1) for d in (1, 2, 5)]
    spark.createDataFrame(days, "day date, pos double, neg double").write.parquet(str(tmp_path / "d"))
    series = agg.daily_series(spark.read.parquet(str(tmp_path / "d")))
    assert sorted((r.day.day, r.pos) for r in series.collect()) == [(1, 0.5), (2, 0.5), (3, None), (4, None), (5, 0.5)]
    assert series._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_monthly_losses(spark, submissions):
    rows = comments(spark, [("a", "t3_s1", "x", 1, 1), ("a", "t3_s1", "x", 1, 2), ("b", "t3_zz", None, 1, 1), ("c", None, "x", 1, 1),
                            ("d", "t3_s2", None, 1, 1), ("e", "t3_s2", "&gt; q \\s", 1, 1), ("f", "t3_s2", "no \\s", 1, 1)])
    found = {r.outcome: (r.year, r.month, r.rows, r.ids, round(r.share * 7)) for r in
             pr.losses_by_month(rows, submissions.union(submissions)).collect()}
    assert found == {"scored": (1970, 1, 2, 1, 2), "no_story": (1970, 1, 2, 2, 2), "no_body": (1970, 1, 1, 1, 1),
                     "quote": (1970, 1, 1, 1, 1), "marker": (1970, 1, 1, 1, 1)}


def test_job_on_delivered_files_with_its_own_settings(spark, tmp_path):
    # Made-up comments whose words give away their labels.
    kinds = [("good fine", "1"), ("bad poor", "-1"), ("table chair", "0")]
    lines = [json.dumps({"id": f"c{i}", "link_id": "t3_s1", "body": kinds[i % 3][0], "created_utc": 86400 * (i % 2), "score": i % 5})
             for i in range(120)]
    (tmp_path / "comments.json.bz2").write_bytes(bz2.compress("\n".join(lines).encode()))
    (tmp_path / "stories.json.bz2").write_bytes(bz2.compress(json.dumps({"id": "s1", "title": " One ", "score": 5}).encode()))
    (tmp_path / "labels.csv").write_text("Input_id,labeldjt\n" + "".join(f"c{i},{kinds[i % 3][1]}\n" for i in range(120)))
    inputs = jobs.load_delivered(spark, *(str(tmp_path / f) for f in ("comments.json.bz2", "stories.json.bz2", "labels.csv")))

    def overall(name, **settings):
        rows = jobs.report_sentiment(spark, inputs, str(tmp_path / name), **settings).collect()
        assert [r.group_key for r in rows if r.report == "title"] == [" One "]
        return [(round(r.pos, 6), round(r.neg, 6)) for r in rows if r.report == "overall"]

    assert overall("low", thresholds=(0.0, 1.0), grid=(1.0, 0.01)) == [(1.0, 0.0)]
    third = round(1 / 3, 6)
    assert overall("middle", thresholds=(0.5, 0.5), grid=(0.01,), cross_validation=False) == [(third, third)]


def test_delivered_files_are_parsed_once(spark, tmp_path):
    """The job reads its inputs several times: from columns, not from the compressed lines."""
    line = {"id": "c1", "body": "fine, so far", "link_id": "t3_s1", "created_utc": 1, "score": 2}
    (tmp_path / "comments.json.bz2").write_bytes(bz2.compress(json.dumps(line).encode()))
    (tmp_path / "stories.json.bz2").write_bytes(bz2.compress(json.dumps({"id": "s1", "title": "a story", "score": 3}).encode()))
    (tmp_path / "labels.csv").write_text("Input_id,labeldjt\nc1,1\n")
    inputs = jobs.load_delivered(spark, *[str(tmp_path / name) for name in ("comments.json.bz2", "stories.json.bz2", "labels.csv")])
    for table in inputs.values():
        assert table.count() == 1 and all(file.endswith(".parquet") for file in table.inputFiles())
    assert inputs["comments"].first()["body"] == "fine, so far"
