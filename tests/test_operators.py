"""Relational operators and reports on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from threadpulse.functions.scalar import epoch_to_day, label_class, strip_id_prefix
from threadpulse.operators import aggregate as agg
from threadpulse.operators import prepare as pr

from table_rows import rows_of

D = dt.date


def test_binarize_labels_reads_numbers_only(spark):
    values = ["1", "-1", "0", "1.0", "-1.0", "+1", " 1", "1 ", "2", "NaN", "x", "neg", "", None, "01", "1e0"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "Input_id string, labeldjt string")
    got = {r.labeldjt: (r.positive, r.negative) for r in pr.binarize_labels(df).collect()}
    assert got["1"] == got["1.0"] == got["+1"] == got[" 1"] == got["1 "] == got["01"] == (1, 0)
    assert got["-1"] == got["-1.0"] == (0, 1)
    for neutral in ("0", "2", "NaN", "x", "neg", "", None, "1e0"):
        assert got[neutral] == (0, 0), neutral


def test_label_class(spark):
    df = spark.createDataFrame([("1",), ("-1.0",), ("x",), (None,)], "l string")
    assert [r.c for r in df.select(label_class("l").alias("c")).collect()] == [
        "positive", "negative", "neutral", "neutral"]


def test_attach_labels_repeats_and_exact_ids(spark):
    labels = spark.createDataFrame([("a1", "1"), ("a1", "-1"), ("A1", "1"), ("a1 ", "1"), (None, "1"),
                                    ("zz", "0")], "Input_id string, labeldjt string")
    comments = spark.createDataFrame([("a1", "x", 1, None, "t3_s"), ("a1", "x2", 2, None, "t3_s")],
                                     "id string, body string, created_utc long, author_flair_text string, link_id string")
    out = pr.attach_labels(labels, comments)
    assert out.count() == 4
    assert rows_of(out, "id", "labeldjt") == sorted([("a1", "1")] * 2 + [("a1", "-1")] * 2, key=repr)


def test_strip_prefix_and_story_join(spark):
    df = spark.createDataFrame([("t3_abc",), ("t1_abc",), ("t3",), ("ab",), (None,), ("t3_",)], "l string")
    assert [r.s for r in df.select(strip_id_prefix("l").alias("s")).collect()] == ["abc", "abc", "", "", None, ""]
    comments = spark.createDataFrame(
        [("c1", "t3_s1"), ("c2", "t1_s1"), ("c3", "t3_zz"), ("c4", None), ("c5", "t3")],
        "comment_id string, link_id string")
    subs = spark.createDataFrame([("s1", "T", 5), ("s1", "T", 7), ("", "empty", 0)],
                                 "id string, title string, score long")
    got = rows_of(pr.attach_stories(comments, subs), "comment_id", "link_id", "s_score")
    assert got == sorted([("c1", "s1", 5), ("c1", "s1", 7), ("c2", "s1", 5), ("c2", "s1", 7),
                          ("c5", "", 0)], key=repr)


def test_drop_marked_and_state_flairs(spark):
    df = spark.createDataFrame([("a", "fine /s", "Texas"), ("b", "&gt; quote", "texas"), ("c", "x \\s", "Ohio"),
                                ("d", None, " Ohio"), ("e", "ok", "New  York"), ("f", "ok", "District of Columbia")],
                               "id string, body string, state string")
    assert [r.id for r in pr.drop_marked(df).collect()] == ["a", "e", "f"]
    assert [r.id for r in pr.keep_state_flairs(df).collect()] == ["a", "c", "f"]


def test_latest_versions_is_order_free_and_idempotent(spark):
    rows = [("a", 1, "old"), ("a", 3, "[deleted]"), ("a", 2, "mid"), ("b", 5, None), ("b", 5, None)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    once = rows_of(pr.latest_versions(df))
    assert once == [("a", 3, "[deleted]"), ("b", 5, None)]
    again = pr.latest_versions(pr.latest_versions(df), df.orderBy(F.desc("retrieved_on")))
    assert rows_of(again) == once


def test_split_is_stable_and_balanced(spark):
    ids = spark.range(4000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    a = rows_of(pr.assign_half(ids))
    b = rows_of(pr.assign_half(ids.repartition(7).unionByName(ids.limit(0))))
    assert a == b
    share = sum(1 for _, h in a if h == "train") / len(a)
    assert abs(share - 0.5) < 0.05


def test_label_profile(spark):
    labels = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1"), ("zz", "1"), (None, None), ("c", " 1")],
                                   "Input_id string, labeldjt string")
    comments = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "id string")
    got = {r.labeldjt: (r.rows, r.distinct_ids, r.matched, r["class"]) for r in pr.label_profile(labels, comments).collect()}
    assert got == {"1": (4, 3, 3, "positive"), None: (1, 0, 0, "neutral"), " 1": (1, 1, 1, "positive")}


def test_epoch_to_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1484578573,), (0,), (-1,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        utc = [r.d for r in df.select(epoch_to_day("t").alias("d")).collect()]
        pacific = [r.d for r in df.select(epoch_to_day("t", "America/Los_Angeles").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == [D(2017, 1, 16), D(1970, 1, 1), D(1969, 12, 31)]
    assert pacific == [D(2017, 1, 16), D(1969, 12, 31), D(1969, 12, 31)]


def _flagged(spark, rows):
    return spark.createDataFrame(rows, "created_utc long, state string, title string, c_score long, s_score long, pos int, neg int")


def test_reports_on_fixed_flags(spark):
    day1, day2 = 1480550400, 1480550400 + 86400
    rows = [(day1, "Texas", "A", 1, 10, 1, 0)] + [(day2, "texas", None, -2, 10, 0, 1)] * 9
    f = _flagged(spark, rows)
    assert rows_of(agg.sentiment_overall(f)) == [(0.1, 0.9)]
    assert rows_of(agg.sentiment_by_state(f)) == [("Texas", 1.0, 0.0)]
    assert rows_of(agg.sentiment_by_title(f)) == sorted([("A", 1.0, 0.0), (None, 0.0, 1.0)], key=repr)
    monthly = agg.sentiment_by_month(agg.sentiment_by_day(f)).first()
    assert (monthly.month, monthly.year, monthly.pos, monthly.neg) == (12, 2016, 0.5, 0.5)


def test_empty_corpus_gives_null_overall(spark):
    f = _flagged(spark, [])
    assert rows_of(agg.sentiment_overall(f)) == [(None, None)]
    assert rows_of(agg.day_span(agg.sentiment_by_day(f))) == [(None, None)]
    assert agg.daily_series(agg.sentiment_by_day(f)).count() == 0


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.2, 0.25), (0.21, 0.26), (None, 1.0)], "p_pos double, p_neg double")
    assert [(r.pos, r.neg) for r in agg.apply_thresholds(df).collect()] == [(0, 0), (1, 1), (0, 1)]


def test_daily_series_fills_gaps_by_date(spark):
    daily = spark.createDataFrame([(D(2017, 6, 13), 0.5, 0.5), (D(2017, 6, 16), 1.0, 0.0), (D(2018, 12, 31), 0.0, 0.0)],
                                  "day date, pos double, neg double")
    kept = agg.exclude_days(daily)
    series = rows_of(agg.daily_series(kept))
    assert series == [(D(2017, 6, 13), 0.5, 0.5), (D(2017, 6, 14), None, None),
                      (D(2017, 6, 15), None, None), (D(2017, 6, 16), 1.0, 0.0)]


def test_top_titles_break_ties_by_title_nulls_last(spark):
    by_title = spark.createDataFrame([(None, 1.0, 0.0), ("b", 1.0, 0.0), ("a", 1.0, 0.5), ("c", 0.2, 0.0)],
                                     "title string, pos double, neg double")
    assert [r.title for r in agg.top_titles(by_title, "pos", 3).collect()] == ["a", "b", None]


def test_attach_regions_keeps_every_vertex(spark):
    report = spark.createDataFrame([("Texas", 0.5, 0.25), ("Alaska", 1.0, 0.0)], "state string, pos double, neg double")
    regions = spark.createDataFrame([("texas", None, 1, 1, 0.0, 0.0), ("texas", None, 1, 2, 1.0, 0.0),
                                     ("ohio", None, 2, 3, 2.0, 2.0)],
                                    "region string, subregion string, group long, order long, long double, lat double")
    got = rows_of(agg.net_sentiment(agg.attach_regions(report, regions)), "order", "pos", "difference")
    assert got == [(1, 0.5, 0.25), (2, 0.5, 0.25), (3, None, None)]


def test_long_reports_key_formats(spark):
    f = _flagged(spark, [(1480550400, "Ohio", "t", 3, -4, 1, 1)])
    long = {r.report: r.group_key for r in agg.long_reports(agg.all_reports(f)).collect()}
    assert long == {"overall": "all", "day": "2016-12-01", "state": "Ohio", "title": "t", "c_score": "3",
                    "s_score": "-4", "month": "2016-12", "top_pos": "t", "top_neg": "t"}


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: one story holds most comments and has two crawled versions.
    comments = spark.createDataFrame(
        [(f"c{i}", "t3_hot" if i % 10 else f"t3_s{i % 7}") for i in range(600)] + [("dup", "t3_hot")] * 50,
        "comment_id string, link_id string")
    subs = spark.createDataFrame([("hot", "Megathread", 1), ("hot", "Megathread", 2)] +
                                 [(f"s{i}", f"T{i}", i) for i in range(7)], "id string, title string, score long")
    assert sorted(pr.hot_story_ids(comments)) == sorted([f"s{i}" for i in range(7)] + ["hot"])
    hot = pr.hot_story_ids(comments, share=0.05)
    assert hot == ["hot"]
    plain = rows_of(pr.attach_stories(comments, subs))
    salted = rows_of(pr.attach_stories(comments, subs, hot_ids=hot, buckets=8))
    assert salted == plain and len(plain) == 2 * (540 + 50) + 60


def test_salted_join_on_real_tables_keeps_every_pair(spark, data_root):
    import os

    from threadpulse.sources.tables import read_table
    folder = os.path.join(data_root, "sf0.01")
    comments = read_table(spark, folder, "comments").select(
        F.col("id").alias("comment_id"), "link_id", "created_utc")
    subs = read_table(spark, folder, "submissions")
    hot = pr.hot_story_ids(comments)
    assert len(hot) >= 1
    plain = rows_of(pr.attach_stories(comments, subs))
    assert rows_of(pr.attach_stories(comments, subs, hot_ids=hot)) == plain
