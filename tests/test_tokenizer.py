"""The tokenizer against hand-traced cases, a linked comment and a plain-Python oracle."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadpulse.functions import text as tx
from threadpulse.operators.tokenize import sanitize, with_terms
from threadpulse.sources.tables import read_table

from plain_tokenizer import sanitize as py_sanitize
from plain_tokenizer import term_bag as py_terms

# Hand-traced: input -> (parsed, unigrams, bigrams, trigrams), trailing spaces omitted.
CASES = {
    "One two three four": ("one two three four", "one two three four",
                           "one_two two_three three_four", "one_two_three two_three_four"),
    "Good plan, it's late.": ("good plan , it's late .", "good plan it's late", "good_plan it's_late", ""),
    "see [the docs](https://x.io/a). Next": ("see the docs . next", "see the docs next",
                                             "see_the the_docs", "see_the_docs"),
    "[docs](http://x.io), next": ("docs next", "docs next", "docs_next", ""),
    "HTTP://X.io": ("http//x.io :", "", "", ""),
    "/r/python /u/bob": ("r/python /u/bob", "r/python /u/bob", "r/python_/u/bob", ""),
    "and/or /r/x": ("andor /r/x", "andor /r/x", "andor_/r/x", ""),
    "r/rust": ("rrust", "rrust", "", ""),
    "U.S.A. wins": ("usa . wins", "usa wins", "", ""),
    "pay $1,000.50 now": ("pay 1000.50 , now", "pay now", "", ""),
    "wait...what?": ("waitwhat? . . .", "", "", ""),
    ",hi there": ("hi , there", "hi there", "", ""),
    "a & b - c": ("a b - c", "a b - c", "a_b b_- -_c", "a_b_- b_-_c"),
    "&gt; quoted": ("gt ; quoted", "gt quoted", "", ""),
    "a\\nb": ("a b", "a b", "a_b", ""),
    "dont": ("dont", "dont", "", ""),
    "***": ("", "", "", ""),
    "": ("", "", "", ""),
}

# A sample comment with a bare link, two real newlines and an apostrophe, and its
# four strings when every white-space character is first mapped to a space.
LINKED_BODY = "Solar isn't dear; coal is. http://sun.example/a,b.png\n\nSo: buy two panels."
LINKED_STRINGS = ("solar isn't dear ; coal is . so : buy two panels . ", "solar isn't dear coal is so buy two panels ",
                  "solar_isn't isn't_dear coal_is buy_two two_panels ", "solar_isn't_dear buy_two_panels ")


def _spaced(s: str) -> str:
    return "".join(w + " " for w in s.split(" ")) if s else ""


def test_hand_traced_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "body string")
    got = {r["body"]: (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"])
           for r in sanitize(df).collect()}
    for body, expected in CASES.items():
        assert got[body] == tuple(_spaced(e) for e in expected), body


def test_null_body_gives_null_strings_and_empty_bag(spark):
    df = spark.createDataFrame([(None,)], "body string")
    row = sanitize(df).first()
    assert (row.parsed, row.unigrams, row.bigrams, row.trigrams) == (None, None, None, None)
    assert with_terms(df).first().terms == []


def test_term_bags_keep_newlines_unless_mapped(spark):
    df = spark.createDataFrame([("Hi, you two",), ("a\nb c",)], "body string")
    bags = {r.body: r.terms for r in with_terms(df).collect()}
    assert bags["Hi, you two"] == "hi , you two hi you two you_two".split(" ")
    assert bags["a\nb c"] == "a b c a b c a b_c".split(" ")


def test_linked_comment(spark):
    df = spark.createDataFrame([(LINKED_BODY,)], "body string")
    row = sanitize(df, whitespace_to_space=True).first()
    assert (row.parsed, row.unigrams, row.bigrams, row.trigrams) == LINKED_STRINGS
    assert py_sanitize(LINKED_BODY.replace("\n", " ")) == LINKED_STRINGS


def test_steps_match_their_definitions(spark):
    df = spark.createDataFrame([("x \\n y\\nz",), ("(http://a.b/c)).d",), ("u/x /r/y",),
                                ("a  b\tc",)], "t string")
    out = df.select(tx.normalize_breaks("t").alias("b"), tx.strip_links("t").alias("l"),
                    tx.normalize_mentions("t").alias("m"), tx.split_words("t").alias("w")).collect()
    assert out[0].b == "x y z"
    assert out[1].l == ".d"
    assert out[2].m == "ux /r/y"
    assert out[3].w == ["a", "b\tc"]


def _compare_with_python(spark, df):
    rows = sanitize(df.select("id", "body"), "body", keep=["id", "body"]).collect()
    bad = [r.id for r in rows
           if (r.parsed, r.unigrams, r.bigrams, r.trigrams) != py_sanitize(r.body)]
    assert not bad, f"{len(bad)} of {len(rows)} rows differ, e.g. {bad[:5]}"
    terms = with_terms(df.select("id", "body"), "body", keep=["id", "body"]).collect()
    bad = [r.id for r in terms if r.terms != py_terms(r.body)]
    assert not bad, f"{len(bad)} term bags differ, e.g. {bad[:5]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_match_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    _compare_with_python(spark, read_table(spark, path, "comments"))


PIECES = list("ab Z.,!?;:/ru|&#$[]()\t\n-_'  ÉΣ") + [
    "http://", "https://", "\\n", "&gt;", "/r/", "(http://x.y/z)."]
TEXT = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_random_texts_match_plain_python(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, body string")
    _compare_with_python(spark, df)


def test_plan_has_no_python_and_reads_only_needed_columns(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "comments")
    plan = sanitize(df, "body", keep=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<id:string,body:string>" in plan


def test_terms_of_a_batch_stay_with_their_text(spark):
    bodies = [None, "", "a b", "c\nd. e f g", " ", "U.S.A, x.y,z w"] * 3
    df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").coalesce(1)
    assert {r.id: r.terms for r in with_terms(df).collect()} == {i: py_terms(b) for i, b in enumerate(bodies)}


def test_batches_fold_like_columns(spark):
    texts = ["a.b,c. d", "", "!x!y?! z", "a.*.b", "two  spaces ,", "3.14.15,9", ".", "é.ж,", "x"]
    columns = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(tx.fold_text("t").alias("f"))
    batch = pa.array(["cut off.", *texts]).slice(1)
    assert [f.split() for f in tx.fold_lowered(batch).to_pylist()] == [r.f.split() for r in columns.collect()]


def test_large_batches_are_cut_in_parts(monkeypatch):
    texts = pa.array(["a b , c", None, "", "d\ne f"] * 5)
    whole = tx.terms_of_texts(texts)
    monkeypatch.setattr(tx, "_PART_BYTES", 8)
    assert tx.terms_of_texts(texts).equals(whole)
