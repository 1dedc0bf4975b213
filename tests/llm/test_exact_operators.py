"""Operators with one right answer, against plain statements of their rules."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm.components import connected_components
from threadpulse.llm.decontaminate import covered, find_benchmark
from threadpulse.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates, variant_masks
from threadpulse.llm.substrings import drop_repeated_passages
from threadpulse.llm.tokencounts import count_tokens

SPACED, PLAIN = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_repeated_passages(docs, data):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(data):
        own, gone = SPACED.findall(text or ""), set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        want[doc_id] = (len(own), [w for k, w in enumerate(own) if k not in gone])
    kept = drop_repeated_passages(docs.withColumn("n_words", F.lit("taken"))).collect()
    got = {r.doc_id: (r.n_words, SPACED.findall(r.text or "")) for r in kept}
    assert got == want
    assert sum(r.n_removed for r in kept) > 300
    untouched = {i: t for i, t, *_ in data}
    assert all(r.text == untouched[r.doc_id] for r in kept if not r.n_removed)


def test_benchmark_passages(spark, docs, data):
    passage = data[7][1].split()[2:30]
    items = [(1, " ".join(passage)), (2, "x " + " ".join(passage[4:18]).upper()), (10, data[12][1].split()[1]),
             (3, None), (None, data[20][1][:200]), (5, "..."), (1, " ".join(passage))]
    windows = defaultdict(set)
    for item, text in items:
        own = PLAIN.findall(lower(text))
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])] |= {str(item)} - {"None"}
    want = {}
    for doc_id, text, *_ in data:
        own, hit, found = PLAIN.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(own[k:k + n])]
        want[doc_id] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 100):  # in one pass, and part by part
        found = find_benchmark(docs, benchmark, part_bytes).withColumn("n_hit", covered(F.col("hit_spans")))
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    # Rows without an id, or with the same one, keep their own results in several passes too.
    unnamed = docs.withColumn("before", F.col("doc_id")).withColumn("doc_id", F.when(F.col("doc_id") > 30, 1))
    found = find_benchmark(unnamed, benchmark, 100).withColumn("n_hit", covered(F.col("hit_spans")))
    assert {r.before: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want


def simhash(text):
    own = SPACED.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k:k + 4]).encode(), 42) for k in range(max(1, len(own) - 3))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id that links of at most four bits lead to, by trying all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_near_duplicates(docs, data):
    prints = {doc_id: simhash(text) for doc_id, text, *_ in data}
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r["print"] & (1 << 64) - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups(prints)
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(groups(prints).values())


def test_one_row_stays_of_repeated_and_missing_ids(spark, data):
    one, two, three = (data[i][1] for i in (1, 3, 7))
    made = [(5, one), (5, one), (5, one + " "), (9, one), (None, two), (None, two), (None, one), (5, three), (2, three), (None, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, (r.text or "").strip()) for r in kept.collect()), key=str)
    assert found == sorted([(5, one), (None, two), (2, three), (None, "")], key=str)


def test_links_of_dense_groups(spark):
    # Chains and clusters of made-up fingerprints, more than a bucket compares pair by pair.
    prints = {i: ((1 << i % 50) | (1 << (i * 7) % 50) | (1 << (i * i) % 50)) << 10 * (i % 2) for i in range(120)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints.values())]
    linked = {r.node: r.component for r in link_fingerprints(spark.createDataFrame(signed, "print long")).collect()}
    want, by_print = groups(prints), {p: i for i, p in prints.items()}
    assert len({linked.get(p, p) for p, in signed}) == len({want[by_print[p]] for p, in signed})


@pytest.mark.parametrize("joined", [1, 2, 3])
def test_variants_meet_within_four_bits(joined):
    rng, masks = random.Random(joined), variant_masks(joined)
    for _ in range(500):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(mask & differing == 0 for mask in masks)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_token_counts_and_cache(spark, docs, data, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Made-up texts with control strings, odd white space and characters of other scripts.
    tricky = ["a<|endoftext|> b", "x  \n\n y\t z \u3000w", "it's 12,345 \u00e9\u00e8\x1c\x1d \x85k", "日本語 テスト", "<|endoftext|>", " "]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(tricky)], "doc_id long, text string")
    everything = docs.select("doc_id", "text").union(more)
    cache = str(tmp_path / "cache")
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in everything.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(everything, path, cache).collect()} == want
    entries = spark.read.parquet(cache).count()
    assert entries == len({t or "" for _, t in everything.collect()})
    assert {r.doc_id: r.n_tokens for r in count_tokens(everything, path, cache).collect()} == want
    assert spark.read.parquet(cache).count() == entries


def test_empty_tables(spark, none, tmp_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert drop_repeated_passages(none).count() == 0
    assert find_benchmark(none, benchmark).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(none, path, str(tmp_path / "cache")).count() == 0
