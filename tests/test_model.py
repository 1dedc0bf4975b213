"""Vocabulary, classifiers, AUC and model persistence on small built corpora."""

from __future__ import annotations

import math
import random
import tempfile
import time

import pytest

from threadpulse.operators import model as ml
from threadpulse.operators.tokenize import with_terms


def _separable(spark, n_per_class=100):
    # Made-up comments: each class has its own marker words, plus shared filler.
    rnd = random.Random(7)
    rows = []
    for i in range(3 * n_per_class):
        kind = i % 3
        words = [rnd.choice(["the", "a", "of", "and", "it"]) for _ in range(5)]
        words += {0: ["great", "love"], 1: ["awful", "hate"], 2: ["table", "chair"]}[kind]
        rnd.shuffle(words)
        label = {0: "1", 1: "-1", 2: "0"}[kind]
        rows.append((f"c{i}", " ".join(words), label))
    return spark.createDataFrame(rows, "id string, body string, labeldjt string")


def test_vocabulary_counts_rows_not_occurrences(spark):
    rows = [(f"r{i}", ["ten"] + (["nine"] * 3 if i < 9 else []), "0") for i in range(10)] + \
           [("r10", ["other"], "0")]
    df = spark.createDataFrame(rows, "id string, terms array<string>, labeldjt string")
    vocab = {r.term: r.doc_count for r in ml.fit_vocabulary(df).collect()}
    assert vocab == {"ten": 10}


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([("a", ["x"], "1")], "id string, terms array<string>, labeldjt string")
    with pytest.raises(ml.EmptyVocabularyError):
        ml.vocabulary_model(ml.fit_vocabulary(df))


def test_largest_vocabulary_reaches_the_vectorizer_at_once(spark):
    terms = [f"é{n}" for n in range(ml.MAX_TERMS)]
    began = time.monotonic()
    vectorizer = ml.vectorizer_of(terms)
    assert time.monotonic() - began < 8
    assert vectorizer.vocabulary == terms
    counted = vectorizer.transform(spark.createDataFrame([(["é7", "é7", "other"],)], "terms array<string>")).first()
    assert counted.features.size == ml.MAX_TERMS and dict(zip(counted.features.indices, counted.features.values)) == {7: 2}


def test_known_terms_are_counted_in_the_pass_that_makes_them(spark):
    df = spark.createDataFrame([(0, "a b, a"), (1, None), (2, "c"), (3, "b")], "i int, body string").coalesce(1)
    used = with_terms(df, keep=["i"]).select("i", ml.term_use(ml.vectorizer_of(["a", "a_b"]))("terms").alias("u"))
    # Tokens a b , a; words a b a; the pair a_b.
    assert {r.i: tuple(r.u) for r in used.collect()} == {0: (8, 5), 1: (0, 0), 2: (2, 0), 3: (2, 0)}
    assert used._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_auc_is_exact_with_ties(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert ml.area_under_roc(df, "s", "y") == pytest.approx(brute, abs=1e-12)
    assert ml.area_under_roc(df.where("y = 1"), "s", "y") is None


def test_folds_share_out_each_class(spark):
    rows = [(f"c{i}", float(i % 20 == 0), float(i % 3 == 1)) for i in range(200)] + [(None, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "id string, positive double, negative double")
    for size in (201, 250_000):  # all rows take turns together, or in three groups
        dealt = ml.with_folds(df, size)
        sizes = dealt.groupBy("positive", "negative", "fold").count().collect()
        for kind in {(r.positive, r.negative) for r in sizes}:
            own = [r["count"] for r in sizes if (r.positive, r.negative) == kind]
            assert max(own) - min(own) <= 1 + size // ml.ROWS_PER_DEAL
        again = ml.with_folds(df.repartition(5), size)
        assert sorted(map(str, dealt.collect())) == sorted(map(str, again.collect()))
    rare = ml.with_folds(df, 201).where("positive = 1").select("fold").distinct().count()
    assert rare == ml.FOLDS


@pytest.fixture(scope="module")
def trained(spark):
    return ml.train_models(_separable(spark), cross_validation=True, with_train_auc=True)


def test_separable_corpus_is_learned(trained):
    by = {m["polarity"]: m for m in trained.metrics}
    for polarity in ("positive", "negative"):
        assert by[polarity]["train_rows"] + by[polarity]["test_rows"] == 300
        assert by[polarity]["holdout_auc"] > 0.95
        assert by[polarity]["cv_auc"] > 0.95
    assert by["positive"]["train_rows"] == by["negative"]["train_rows"]


def test_probability_is_logistic_of_counts(spark, trained):
    from threadpulse.operators.tokenize import with_terms
    terms = with_terms(_separable(spark).limit(20), "body", keep=["id"])
    scored = trained.model.transform(terms).select("features", "pos_probability").collect()
    pos_model = trained.model.stages[1]
    w, b = pos_model.coefficients.toArray(), pos_model.intercept
    for r in scored:
        margin = float(r.features.dot(w)) + b
        assert r.pos_probability[1] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-9)


def test_saved_and_reloaded_model_scores_the_same(spark, trained):
    from threadpulse.operators.tokenize import with_terms
    terms = with_terms(_separable(spark), "body", keep=["id"])
    path = ml.save_model(trained.model, tempfile.mkdtemp(prefix="model-") + "/m")
    reloaded = ml.load_model(path)
    a = {r.id: (r.p_pos, r.p_neg) for r in ml.score(trained.model, terms).collect()}
    b = {r.id: (r.p_pos, r.p_neg) for r in ml.score(reloaded, terms).collect()}
    assert a == b and len(a) == 300


def test_gradients_grow_with_the_cores_not_with_the_rows():
    assert [ml.partitions_for(rows, cores=12) for rows in (0, 3_000, 20_000, 340_000, 2_000_000)] == [1, 1, 5, 12, 12]
    assert ml.partitions_for(10_000_000, cores=12) == 40  # none is too large for an executor


def test_vectors_are_made_before_the_fits(spark, monkeypatch):
    """Both classifiers are fitted at the same time, and would make the vectors twice."""
    cached, train = [], ml.train_polarity

    def tables():
        return len(spark.sparkContext._jsc.sc().getRDDStorageInfo())

    def fit(*args):
        cached.append(tables())
        return train(*args)

    monkeypatch.setattr(ml, "train_polarity", fit)
    before = tables()
    ml.train_models(_separable(spark), cross_validation=False)
    assert cached[0] == before + 2  # the terms and the vectors


def test_scores_are_those_of_the_stages_and_take_one_pass(spark):
    model = ml.train_models(_separable(spark), cross_validation=False).model
    bodies = [None, "", "love love the great day", "awful. hate it", "nothing known"]
    terms = with_terms(spark.createDataFrame(list(enumerate(bodies)), "id int, body string"), keep=["id"])
    scored = ml.score(model, terms)
    expected = {r.id: (r.pos_probability[1], r.neg_probability[1]) for r in model.transform(terms).collect()}
    assert len(expected) == len(bodies)
    for r in scored.collect():
        assert (r.p_pos, r.p_neg) == pytest.approx(expected[r.id], rel=1e-12)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan.replace("pythonUDF", "")
