"""Analyses of comments and classifiers on an invented forum, against plain counts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forum_tables import keeps, newest, write_forum
from plain_tokenizer import term_bag
from threadpulse.operators import model as ml
from threadpulse.operators.threads import reply_depths
from threadpulse.plans import analysis, jobs


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forum"))
    return folder, write_forum(spark, folder)


@pytest.fixture(scope="module")
def weights(spark, forum):
    return analysis.term_weights(spark, forum[0]).collect()


def corpus(rows):
    """Comments that count, once for each version of their story."""
    return [row for row in rows["comments"] if keeps(row) for story in rows["submissions"] if story[0] == row["link_id"][3:]]


def month(row):
    return dt.datetime.fromtimestamp(row["created_utc"], dt.UTC).strftime("%Y-%m")


def plain_depths(comments):
    found = {}
    for start in comments:
        chain, at = [], start
        while at in comments and at not in found and at not in chain and (comments[at] or "").startswith("t1_"):
            chain.append(at)
            at = comments[at][3:]
        depth = found.get(at, 1 if at not in chain and (comments.get(at) or "").startswith("t3_") else None)
        found.setdefault(at, depth)
        for one in reversed(chain):
            depth = found[one] = None if depth is None else depth + 1
    return {i: d for i, d in found.items() if d and i in comments}


def test_depths_of_long_chains_loops_and_missing_parents(spark):
    comments = {f"a{i}": f"t1_a{i - 1}" for i in range(1, 2500)} | {"a0": "t3_s"}  # a chain of 2,500
    comments |= {f"b{i}": f"t1_b{(i + 1) % 7}" for i in range(7)} | {"b8": "t1_b3", "b9": "t1_b8"}  # a loop and replies to it
    comments |= {"own": "t1_own", "lost": "t1_gone", "below": "t1_lost", "none": None, "odd": "t2_a1", "short": "t1_", "case": "t1_A1", "reply": "t1_a2499"}
    want = plain_depths(comments)
    assert want["a2499"] == 2500 and want["reply"] == 2501 and "b8" not in want
    found = reply_depths(spark.createDataFrame(list(comments.items()), "id string, parent_id string").repartition(4))
    assert {r.id: r.depth for r in found.collect()} == want


def test_sentiment_by_reply_depth(spark, forum):
    folder, rows = forum
    versions = newest(rows["comments"])
    depths = plain_depths({i: row["parent_id"] for i, row in versions.items()})
    found = analysis.sentiment_by_reply_depth(spark, folder).collect()
    assert {r.depth: r.comments for r in found} == Counter(depths.get(i) for i, row in versions.items() if keeps(row))
    assert all(0 <= r.pos <= 1 and 0 <= r.neg <= 1 for r in found) and len(found) > 4


def test_weights_give_the_models_own_probabilities(spark, forum, weights):
    folder, rows = forum
    inputs = jobs.load_inputs(spark, folder)
    labelled = jobs.attach_labels(inputs["comment_labels"], inputs["comments"])
    model = ml.train_models(labelled, cross_validation=False).model
    bodies = {r.id: r.body for r in labelled.collect()}
    scored = {r.id: (r.p_pos, r.p_neg) for r in ml.score(model, ml.training_table(labelled)).dropDuplicates(["id"]).collect()}
    by = {p: {r.term: r for r in weights if r.polarity == p} for p in ("positive", "negative")}
    assert by["positive"].keys() == by["negative"].keys() and len(by["positive"]) > 15
    once = {i for i, n in Counter(r.id for r in labelled.select("id", "body").distinct().collect()).items() if n == 1}
    for i in once:
        for p, probability in zip(by.values(), scored[i]):
            odds = next(iter(p.values())).intercept + sum(p[t].weight for t in term_bag(bodies[i]) if t in p)
            assert probability == pytest.approx(1 / (1 + math.exp(-odds)), rel=1e-9)


def test_coverage_equals_a_plain_count(spark, forum, weights):
    folder, rows = forum
    vocabulary, want = {r.term for r in weights}, defaultdict(lambda: [0, 0, 0, 0])
    for row in corpus(rows):
        terms = term_bag(row["body"])
        known = sum(t in vocabulary for t in terms)
        want[month(row)] = [a + b for a, b in zip(want[month(row)], (1, len(terms), known, known == 0))]
    found = analysis.vocabulary_coverage_by_month(spark, folder).collect()
    assert {f"{r.year}-{r.month:02}": [r.comments, r.terms, r.known_terms, r.unknown_comments] for r in found} == want
    assert all(r.coverage == r.known_terms / r.terms for r in found)


def test_feature_sets_share_their_rows(spark, forum):
    folder, rows = forum
    copies = Counter(row["id"] for row in rows["comments"] if row["link_id"][3:] != "s5")
    found = analysis.score_feature_gain(spark, folder).collect()
    assert {r.labelled_rows for r in found} == {sum(copies[i] for i, _ in rows["comment_labels"])}
    assert sorted((r.polarity, r.feature_set) for r in found) == sorted((p, s) for p in ml.POLARITIES for s in analysis.FEATURE_SETS)
    plain = {r.polarity: r.auc for r in found if r.feature_set == "terms"}
    assert all(r.auc > 0.7 and r.gain == r.auc - plain[r.polarity] for r in found)


def test_state_effects_add_up(spark, forum, weights):
    folder, rows = forum
    found = analysis.explain_state_sentiment(spark, folder).collect()
    own, uses = corpus(rows), defaultdict(Counter)
    for row in own:
        for group in {"all", row["author_flair_text"]}:
            uses[group].update(term_bag(row["body"]))
    sizes = Counter(row["author_flair_text"] for row in own)
    weight = {(r.polarity, r.term): r.weight for r in weights}
    assert {(r.state, r.term) for r in found} == {(s, t) for s in ("Ohio", "Texas") for _, t in weight}
    for r in found:
        assert r.comments == sizes[r.state]
        assert r.state_use == pytest.approx(uses[r.state][r.term] / r.comments) and r.corpus_use == pytest.approx(uses["all"][r.term] / len(own))
        assert r.pos_effect == pytest.approx((r.state_use - r.corpus_use) * weight["positive", r.term], abs=1e-9)
        assert r.neg_effect == pytest.approx((r.state_use - r.corpus_use) * weight["negative", r.term], abs=1e-9)


def test_term_uses_of_states_are_never_broadcast(spark, forum):
    """They are a number for each state and term, however small their file is."""
    plan = analysis.explain_state_sentiment(spark, forum[0])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_corrected_reports(spark, forum):
    folder, rows = forum
    found = analysis.corrected_sentiment_reports(spark, folder).collect()
    own = corpus(rows)
    want = Counter({("overall", "all"): len(own)}) + Counter(("month", month(r)) for r in own)
    want += Counter(("state", r["author_flair_text"]) for r in own if r["author_flair_text"] in ("Ohio", "Texas"))
    assert {(r.report, r.group_key): r.comments for r in found if r.polarity == "negative"} == want and len(found) == 2 * len(want)
    for r in found:
        if r.hit_rate > r.false_rate:
            assert r.corrected_share == pytest.approx(min(1, max(0, (r.flagged_share - r.false_rate) / (r.hit_rate - r.false_rate))))
        else:
            assert r.corrected_share is None
    shares = spark.createDataFrame([(0.5, 0.9, 0.1), (0.05, 0.9, 0.1), (0.5, 0.4, 0.4), (0.5, None, 0.1)], "f double, h double, e double")
    assert [r[0] for r in shares.select(analysis.corrected_share(F.col("f"), F.col("h"), F.col("e"))).collect()] == [pytest.approx(0.5), 0.0, None, None]


def test_comments_to_label_next(spark, forum):
    folder, rows = forum
    labelled, first = {i for i, _ in rows["comment_labels"]}, {}
    for i, row in sorted(newest(rows["comments"]).items()):
        if keeps(row) and i not in labelled:
            first.setdefault(row["body"], i)
    found = analysis.comments_to_label_next(spark, folder).collect()
    assert {r.body: r.id for r in found} == first and [r["rank"] for r in found] == list(range(1, len(first) + 1))
    assert [(r.distance, r.id) for r in found] == sorted((min(abs(r.p_pos - 0.2), abs(r.p_neg - 0.25)), r.id) for r in found)
    assert [r.id for r in analysis.comments_to_label_next(spark, folder, n=7).collect()] == [r.id for r in found[:7]]
