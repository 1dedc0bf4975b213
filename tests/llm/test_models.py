"""Language identification and language-model scores on texts that the models never saw."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from corpus_rows import frame, texts
from threadpulse.llm import blocks as bl
from threadpulse.llm import lmscore
from threadpulse.llm.language import LanguageModel, identify_language, train_language_model
from threadpulse.llm.lmscore import score_texts


def test_held_out_languages(spark, docs, none, data):
    model = train_language_model(docs)
    fresh = frame(spark, [(i, text, lang, None, 0) for i, (text, lang) in enumerate(texts(90, seed=5))])
    right = [r.lang == r.lang_pred for r in identify_language(fresh, model).collect()]
    assert sum(right) / len(right) >= 0.95
    odd = {r.text: (r.lang_pred, r.lang_score) for r in identify_language(docs, model).collect()}
    assert odd[None] == odd[""] == odd["123 456 !!"] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in odd.values())
    assert identify_language(none, model).count() == 0
    assert train_language_model(none) is None
    assert identify_language(docs, None).where("lang_pred != 'und'").count() == 0


def test_documents_without_labels_stay(spark, docs, data):
    kept = known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, text, *_ in data if re.search("[^\\W\\d_]", text or "")}


def test_models_in_one_session_do_not_mix(spark, docs):
    first = train_language_model(docs)
    renamed = docs.withColumn("lang", F.when(F.col("lang") == "de", "xx").when(F.col("lang") == "fr", "xx").otherwise(F.col("lang")))
    second = train_language_model(renamed)
    known = docs.where("lang = 'de' and text rlike '[a-z]'").coalesce(1)
    assert {r.lang_pred for r in identify_language(known, first).collect()} <= {"de", "en", "fr"}
    assert {r.lang_pred for r in identify_language(known, second).collect()} <= {"en", "xx"}


def test_gradients_match_differences():
    rng, model = np.random.default_rng(3), LanguageModel(["a", "b"], seed=1)
    model.out["out"] += rng.normal(size=model.out["out"].shape).astype(np.float32) / 4
    runs, labels = rng.integers(97, 102, (6, 5)), np.array([0, 1, 0, 1, 1, 0])

    def loss():
        return -model.positions(runs)[0][:, np.arange(6), labels].astype(float).mean()

    for weights, grad in model.gradients(runs, labels):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept, step = weights[at], np.float32(0.01)
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        below = loss()
        weights[at] = kept
        assert grad[at] == pytest.approx((above - below) / 0.02, rel=0.05, abs=1e-4)


def test_scores(spark, none):
    made = texts(300, seed=2)
    rows = [(i, text if i else None, lang, None, 0) for i, (text, lang) in enumerate(made)]
    docs = frame(spark, rows).withColumn("training", F.col("doc_id") % 4 != 1)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for i, text, *_ in rows}
    seen = Counter(w for i, own in tokens.items() if i % 4 != 1 for w in own)
    total = sum(seen.values())
    for i, own in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
    # The score, from counts of words and pairs in plain dictionaries.
    blocks = bl.pack_documents(docs)
    weights, by_class, words_of = lmscore.train_classes(blocks), Counter(), Counter()
    kinds = dict(zip([w for own in tokens.values() for w in own], lmscore.Tokens(pa.array([t for _, t, *_ in rows], pa.string())).kind))
    for w, n in seen.items():
        by_class[kinds[w]] += n
        words_of[kinds[w]] += 1
    pairs = Counter(pair for i, own in tokens.items() if i % 4 != 1 for pair in zip([None, *own], own))
    groups = defaultdict(list)
    for n in seen.values():
        groups[int(math.log2(n))].append(n)
    growth = lmscore.follower_growth(np.array([sum(g) for g in groups.values()]), np.array([len(g) for g in groups.values()]), len(pairs))
    assert sum(len(g) * (sum(g) / len(g)) ** growth for g in groups.values()) == pytest.approx(len(pairs))

    def softmax(w, context):
        share = (seen[w] + 0.1) / (by_class[kinds[w]] + 0.1 * (words_of[kinds[w]] + 1))
        return math.exp(lmscore.class_log_probabilities(weights, np.array([context]))[0][kinds[w]]) * share

    def probability(w, before, context):
        n = seen[before]
        new = growth * n ** (growth - 1) if n else 1
        return new * softmax(w, context) + ((1 - new) * pairs[before, w] / n if n else 0)

    for i in (0, 1, 5, 40, 41):
        own, contexts = tokens[i], lmscore.Tokens(pa.array([rows[i][1]], pa.string())).context
        want = sum(math.log10(probability(w, b, c)) for w, b, c in zip(own, [None, *own], contexts))
        assert found[i].score == pytest.approx(want, rel=1e-4)
    # All next tokens together, with an unseen one of each class, are certain.
    context = int(contexts[3])
    rest = np.exp(lmscore.class_log_probabilities(weights, np.array([context]))[0])
    unseen = sum(rest[k] * 0.1 / (by_class[k] + 0.1 * (words_of[k] + 1)) for k in range(lmscore.CLASSES))
    n = seen[own[2]]
    total_probability = sum(probability(w, own[2], context) for w in seen) + unseen * (growth * n ** (growth - 1) if n else 1)
    assert total_probability == pytest.approx(1, rel=1e-4)
    held_out = [r for i, r in found.items() if i % 4 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(none.withColumn("training", F.lit(True))).count() == 0
