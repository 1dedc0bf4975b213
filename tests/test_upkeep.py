"""Stored tables that take in dumps, deletions and new models, in any order and repeatedly."""

from __future__ import annotations

import itertools
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forum_tables import keeps, newest, write_forum
from table_rows import rows_of
from threadpulse import schemas
from threadpulse.operators import model as ml
from threadpulse.plans import jobs, upkeep
from threadpulse.sources import models as mv
from threadpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forum"))
    return folder, write_forum(spark, folder)


@pytest.fixture(scope="module")
def model(spark, forum):
    inputs = jobs.load_inputs(spark, forum[0])
    return jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False).model


def valid_lines(rows):
    for file, number, line in rows["comment_dump"]:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if {"id", "link_id", "created_utc", "score"} <= record.keys():
            yield file, number, record


def test_dump_is_merged_once(spark, forum, model, tmp_path):
    folder, rows = forum
    best = {i: ((row["retrieved_on"], 0, "", 0), row) for i, row in newest(rows["comments"]).items()}
    for file, number, record in valid_lines(rows):
        rank = (record.get("retrieved_on") or -1, 1, file, number)
        if record["id"] not in best or rank > best[record["id"]][0]:
            best[record["id"]] = (rank, record)
    days = Counter((record["created_utc"] // 86400, rank[1]) for rank, record in best.values() if keeps(record))
    comments, lines, submissions = (read_table(spark, folder, name) for name in ("comments", "comment_dump", "submissions"))
    daily = upkeep.refresh_report(model, comments, lines, submissions, str(tmp_path / "1"))
    found = {r.day.toordinal() - 719163: (r.comments, r.new_comments) for r in daily.collect()}
    assert found == {day: (days[day, 0] + days[day, 1], days[day, 1]) for day, _ in days} and sum(new for _, new in found.values()) > 5
    quarantined = spark.read.parquet(str(tmp_path / "1" / "quarantine")).collect()
    assert len(quarantined) == len(rows["comment_dump"]) - len(list(valid_lines(rows))) and all(r.reason for r in quarantined)
    merged = spark.read.schema(schemas.COMMENTS).parquet(str(tmp_path / "1" / "comments"))
    again = upkeep.refresh_report(model, merged, lines, submissions, str(tmp_path / "2"))
    assert rows_of(again) == rows_of(daily)
    assert rows_of(spark.read.parquet(str(tmp_path / "2" / "comments"))) == rows_of(spark.read.parquet(str(tmp_path / "1" / "comments")))


def test_scored_table_is_the_same_in_any_order_of_arrival(spark, forum, model, tmp_path):
    inputs = jobs.load_inputs(spark, forum[0])
    comments = inputs["comments"].where("retrieved_on % 3 = 0 OR score = 77")
    parts = [comments.where(f"pmod(hash(retrieved_on), 3) = {k}") for k in range(3)]
    results = []
    for order in itertools.islice(itertools.permutations(range(3)), 0, 6, 2):
        stored = None
        for step, k in enumerate([*order, order[0]]):
            stored = jobs.upsert_scored_comments(spark, model, stored, parts[k], inputs["submissions"], str(tmp_path / f"{order}-{step}"))
        results.append(rows_of(stored))
    assert results[0] == results[1] == results[2]
    want = {i for i, row in newest([r.asDict() for r in comments.collect()]).items() if keeps(row)}
    assert {r.comment_id for r in jobs.scored_rows(stored).collect()} == want
    assert jobs.scored_rows(stored).count() < stored.count()  # the rest are marks


def test_changed_comments_are_read_once(spark, forum, model, tmp_path):
    inputs, read = jobs.load_inputs(spark, forum[0]), spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    changed = inputs["comments"].withColumn("id", F.udf(counted, "string")("id"))
    jobs.upsert_scored_comments(spark, model, None, changed, inputs["submissions"], str(tmp_path / "scored"))
    assert read.value == len(forum[1]["comments"])


def test_withdrawn_comments_go_everywhere(spark, forum, tmp_path):
    folder, rows = forum
    dump = list(valid_lines(rows))
    gone = {row["id"] for row in [*rows["comments"], *(r for *_, r in dump)] if row.get("body") == "[deleted]"}
    assert len(gone) > 8 and "d2" in gone and "c3" not in {r["id"] for *_, r in dump if r.get("body") == "[deleted]"}
    tables = [read_table(spark, folder, name) for name in ("comments", "comment_dump", "comment_labels")]
    log = upkeep.purge_withdrawn(*tables, str(tmp_path / "1"))
    counts = [Counter(x) for x in ((r["id"] for r in rows["comments"]), (r["id"] for *_, r in dump), (i for i, _ in rows["comment_labels"]))]
    assert {tuple(r) for r in log.collect()} == {(i, *(c[i] for c in counts)) for i in gone}
    purged = [spark.read.parquet(str(tmp_path / "1" / name))
              for name in ("comments", "comment_dump", "comment_labels")]
    lost = {(file, number) for file, number, record in dump if record["id"] in gone}
    assert Counter(r.id for r in purged[0].collect()) == Counter(r["id"] for r in rows["comments"] if r["id"] not in gone)
    assert sorted((r.source_file, r.line_number, r.line) for r in purged[1].collect()) == sorted(r for r in rows["comment_dump"] if r[:2] not in lost)
    assert Counter(r.Input_id for r in purged[2].collect()) == Counter(i for i, _ in rows["comment_labels"] if i not in gone)
    assert upkeep.purge_withdrawn(*purged, str(tmp_path / "2")).count() == 0


def test_readers_never_see_a_save_that_broke_off(spark, model, tmp_path):
    path = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        mv.load_version(spark, path)
    assert mv.save_version(spark, model, path, 10) == 1
    model.stages[0].save(mv.new_version_folder(path) + "/stages/0")  # a save that ends here
    loaded, version = mv.load_version(spark, path)
    assert (version.version, version.fitted_rows) == (1, 10)
    assert loaded.stages[0].vocabulary == model.stages[0].vocabulary
    assert mv.save_version(spark, model, path, 20) == 2
    assert mv.load_version(spark, path)[1].fitted_rows == 20


def test_models_fitted_again_on_all_rows(spark, forum, model):
    inputs = jobs.load_inputs(spark, forum[0])
    labelled = jobs.attach_labels(inputs["comment_labels"], inputs["comments"])
    again, rows = ml.refit(model, labelled)
    assert rows == labelled.count() and again.stages[0].vocabulary == model.stages[0].vocabulary
    assert again.stages[1].coefficients != model.stages[1].coefficients


def test_reports_with_sizes(spark, forum, tmp_path):
    folder, rows = forum
    reports = jobs.report_with_sizes(spark, jobs.load_inputs(spark, folder), str(tmp_path / "out"), cross_validation=False)
    found = {(r.report, r.group_key): r.comments for r in reports.collect()}
    own = [(row, story) for row in rows["comments"] if keeps(row) for story in rows["submissions"] if story[0] == row["link_id"][3:]]
    want = Counter({("overall", "all"): len(own)}) + Counter(("title", story[1]) for _, story in own)
    want += Counter(("c_score", str(row["score"])) for row, _ in own) + Counter(("s_score", str(story[2])) for _, story in own)
    assert {key: n for key, n in found.items() if key[0] not in ("day", "month", "state")} == want
    for report in ("day", "month"):
        assert sum(n for key, n in found.items() if key[0] == report) == len(own)
