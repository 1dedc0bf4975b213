"""Interactions of text filters, against a plain run of every order."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from threadpulse.llm.filteraudit import failure_combinations, filter_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, ids, doc_id):
    own, found = WORD.findall(text), ""
    found += "A" * (len(own) < 200)
    found += "B" * (100 * len(set(own)) < 50 * len(own))
    found += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
    found += "D" * bool(re.search(r"[#$%&*|]", text))
    return found + "E" * (doc_id is not None and any(i is not None and i < doc_id for i in ids[text]))


def made_rows():
    # Invented texts around the limits of every filter, with copies, repeated ids and missing values.
    rng, rows = random.Random(4), []
    for i in range(150):
        n, known = rng.choice([5, 199, 200, 260]), rng.choice([90, 4000])
        own = [f"w{rng.randrange(known)}é" for _ in range(n)]
        if rng.random() < 0.3:
            own = [w.upper() + "ABC" for w in own]
        text = rng.choice([" ", "\t", " \n"]).join(own) + rng.choice(["", "", " $5", " |"])
        rows.append((i, text, rng.choice(["a", "b", None, ""])))
    rows += [(1000 + i, rows[i % 7][1], "a") for i in range(60)]
    return rows + [(3, None, "b"), (4, "", "b"), (5, " \n", None), (None, rows[0][1], "a"), (None, None, "a"), (rows[0][0], rows[0][1], "a")] + rows[:3]


def test_every_order_equals_a_plain_run(spark):
    rows = made_rows()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 1100, 2)] + [(3, None, 1), (8, 1, None), (8, 0, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    ids = defaultdict(list)
    for i, text, _ in rows:
        ids[text or ""].append(i)
    found = [(source or "", i, fails(text or "", ids, i)) for i, text, source in rows]
    assert len({f for *_, f in found}) > 12
    want, lost = {}, defaultdict(int)
    for part in {p for p, *_ in found}:
        own = [(i, f) for p, i, f in found if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = [f for _, f in own if letter in f]
                want[part, "".join(order), step] = [
                    len(left), len(out), len(failing) - len(out), sum(f == letter for f in failing),
                    sum(i in good and i is not None for i, _ in out), sum(i in toxic and i is not None for i, _ in out)]
                lost[part, letter] += len(out)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    docs = docs.withColumn("part", F.lit("own")).withColumn("digest", F.lit(1)).withColumn("n", F.lit(7))
    table = filter_orders(failure_combinations(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    got = {(r.part, r.filter_order, r.step): [*r[3:9]] for r in table}
    assert got == want
    assert all(r.shapley == lost[r.part, r.filter_order[r.step - 1]] for r in table)


def test_no_documents(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders(failure_combinations(none, labels)).count() == 0


def test_own_filters(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (2, "x", "s"), (3, "yy", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = failure_combinations(docs, labels, {"L": F.length("text") > 1}, copies="R")
    assert {(r.failed, r.docs) for r in found.collect()} == {("", 1), ("R", 1), ("L", 1)}
    steps = {(r.filter_order, r.step): (r.removed, r.kept, r.shapley) for r in filter_orders(found, "LR").collect()}
    assert steps == {("LR", 1): (1, 2, 2), ("LR", 2): (1, 1, 2), ("RL", 1): (1, 2, 2), ("RL", 2): (1, 1, 2)}
