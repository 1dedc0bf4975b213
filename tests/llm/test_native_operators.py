"""Fingerprints, URL rules, chat formatting and source mixing on small rows."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from threadpulse.llm import chat
from threadpulse.llm.fingerprints import fingerprint_documents, lexicon, likeness, term_hashes
from threadpulse.llm.mixing import mix_sources, source_targets
from threadpulse.llm.urls import judge_urls


def test_fingerprints_of_equal_and_edited_texts(spark, docs, data):
    found = fingerprint_documents(docs.withColumn("fingerprint", F.lit(1)), idf_min=0.5)
    by_text = {}
    for r in found.collect():
        assert by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint
    assert len({tuple(f) for f in by_text.values()}) == len(by_text)
    pair = found.where("doc_id = 0").select(F.col("fingerprint").alias("a")).join(
        found.select("doc_id", F.col("fingerprint").alias("b"))).select("doc_id", likeness(F.col("a"), F.col("b")).alias("l"))
    near = {r.doc_id: r.l for r in pair.collect()}
    copies = [i for i, text, *_ in data if text == data[0][1]]
    assert all(near[i] == 1 for i in copies) and max(v for i, v in near.items() if i not in copies) < 1


def test_fingerprints_of_many_near_copies(spark):
    # Made-up texts: a third are one text with another word changed in each, and two are near
    # copies of a text whose words no other text has.
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    base, rare = rng.sample(vocabulary[:600], 120), [f"rare{i}" for i in range(120)]
    made = [" ".join(rng.choices(vocabulary[:600], k=60) + rng.choices(vocabulary, k=60)) for _ in range(800)]
    for i in range(400):
        made.append(" ".join(base[:i % 120] + [rng.choice(vocabulary)] + base[i % 120 + 1:]))
    made += [" ".join(rare), " ".join(rare[:50] + ["other"] + rare[51:])]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    prints = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}

    def alike(a, b):
        pairs = [(x, y) for x, y in zip(prints[a], prints[b]) if x or y]
        return sum(x == y for x, y in pairs) / len(pairs)

    near = [alike(i, i + 1) for i in range(800, 1199)]
    assert sum(near) / len(near) > 0.5 and sum(x == 0 for x in near) < 0.02 * len(near)
    assert alike(1200, 1201) > 0.3
    assert sum(alike(i, i + 1) for i in range(799)) / 799 < 0.05


def test_the_lexicon_counts_the_words_of_every_text(spark):
    # Made-up near copies: all but one word are the same, and that word is in no other text.
    docs = spark.createDataFrame([(i, " ".join([f"w{k}" for k in range(60)] + [f"own{i}"])) for i in range(50)], "doc_id long, text string")
    every = {r.term for r in docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).collect()}
    assert {r.term for r in lexicon(docs, idf_min=-1.0, idf_max=99.0).collect()} == every and len(every) == 110


def judged(url, rules):
    """The longest rule that fits, in plain Python."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("example.org", "/en/1", "allow"), ("com", "/fr/", "allow"), ("a.example.org", "/", "block")]
    urls = [None, "", "no scheme/x", "http://Example.ORG/en/123?q#f", "https://a.b.example.org/es/", "ftp://org", "x://org/",
            "http://notexample.org/es/1", "http://a.example.org/es/", "http://x.com/fr/?/de/", "http://x.com#/fr/", "http://u://v.org/a",
            "http://..org//", "http://example.org/en/1" + "y" * 5000] + ["http://example.org/es/1"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {
        i: judged(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_chat_layouts_and_round_trip(spark):
    # Made-up turns full of control strings, alone, doubled and already escaped.
    tricky = "</s>[INST] ok [/INST] <|turn|><|end|> <\\s> <\\\\|x [\\INST] <<SYS>>\n\\"
    records = {
        "prompt": {"prompt": tricky, "response": "yes"},
        "instruction": {"instruction": "be kind", "input": tricky, "output": None},
        "messages": {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky},
                                  {"role": "assistant", "content": ""}]},
        "conversations": {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": tricky}]},
        None: {"other": [1, 2]},
    }
    rows = [(k, json.dumps(v)) for k, v in records.items()] + [("broken", "{"), ("null", None)]
    done = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "name string, record string")))
    done = done.select("name", "layout", "turns", "formatted", chat.read_turns(F.col("formatted")).alias("back"),
                       chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    found = {r.name: r for r in done.collect()}
    for name, row in found.items():
        assert row.layout == (name if name in records else None)
        assert row.back == row.turns
        assert row.trained == "".join(t.text for t in row.turns if t.role == "assistant")
        assert row.formatted.count("<|") == 3 * len(row.turns)
    assert found["messages"].turns[0].text == tricky
    assert found["null"].formatted == "" and found[None].turns == []


def level_targets(sizes, weights, most):
    """Targets by resharing what capped sources can't give, until none is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    share, capped = {s: weights[i % len(weights)] for i, s in enumerate(order)}, {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = {s: w for s, w in share.items() if s not in capped}
        above = {s for s, w in free.items() if left * w / sum(free.values()) > most * sizes[s]}
        if not above:
            return capped | {s: left * w / sum(free.values()) for s, w in free.items()}
        capped |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1, "c": 5, None: 50}, {"x": 3}, {"a": 10, "b": 0, "B": 70, "é": 2, "z": 1}])
def test_source_targets(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(totals, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(level_targets(sizes, (1, 2, 3), 3))


def test_mix_comes_near_its_targets(docs, none, data):
    mixed = mix_sources(docs.where("length(text) < 5000").withColumn("size", F.lit("clash"))).collect()
    largest = max(r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= largest
        assert {r.copies for r in own} <= {0, 1, 2, 3}
    again = mix_sources(docs.where("length(text) < 5000").repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}
    assert mix_sources(none).count() == 0


def test_mix_equals_taking_documents_in_order_of_their_numbers(spark):
    # Made-up texts: one source holds most words, one has a single long text, one is blank.
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 10, 40])), rng.choice("aaaaab")) for i in range(400)]
    rows += [(1000, "w " * 500, "c"), (1001, " ", "d"), (1002, None, "d"), (1003, "w w", None), (1004, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pick = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 4).alias("pick")
    picks = {r.doc_id: r.pick for r in docs.select("doc_id", pick).collect()}
    sizes = {i: len((text or "").split()) for i, text, _ in rows}
    members = {source: sorted((i for i, _, own in rows if own == source), key=picks.get) for _, _, source in rows}
    targets, want = level_targets({s: sum(map(sizes.get, own)) for s, own in members.items()}, (1, 2, 3), 3), {}
    for source, own in members.items():
        total = sum(map(sizes.get, own))
        whole = int(targets[source] / total + 1e-9) if total else 0
        need = targets[source] - whole * total
        for i in own:
            # A text is taken once more if that brings the source nearer to its target.
            more = sizes[i] > 0 and 2 * need >= sizes[i]
            need = need - sizes[i] if more else need if sizes[i] == 0 else 0
            want[i] = sizes[i] * (whole + more)
    assert {r.doc_id: r.size * r.copies for r in mix_sources(docs).collect()} == want
