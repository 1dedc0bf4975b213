"""Near-duplicate groups by word pairs, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadpulse.llm import chosenpath as cp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    own = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return set(zip(own, own[1:])) if len(own) > 1 else set(own)


def plain_groups(rows):
    """Smallest id that links lead to, for distinct sets, by trying all pairs."""
    sets = [(i, plain_set(text)) for i, text in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((sets[k][0] for k, own in enumerate(group) if own == g and sets[k][0] is not None), default=None) for g in set(group)}
    return sorted(((i, len(own), ids[g] if own else i) for (i, own), g in zip(sets, group)), key=str)


def made_rows(families=12, size=14, seed=3):
    """Invented texts: families of edited copies near the limit, chains, copies and odd ones."""
    rng, rows = random.Random(seed), []
    known = [f"w{i}" for i in range(3000)]
    for family in range(families):
        own = rng.choices(known, k=rng.choice([30, 80, 200]))
        for _ in range(size):
            rows.append(" ".join(own))
            own = own.copy() if rng.random() < 0.5 else rows[-rng.randint(1, 2) if len(rows) > 1 else -1].split()
            for _ in range(rng.randint(0, len(own) // 14)):
                own[rng.randrange(len(own))] = rng.choice(known)
    rows += [None, "", " \n", "one", "ONE", "two", rows[0], rows[0].upper(), rows[0].replace(" ", " \t"), " ".join(known * 3)]
    made = [(i * 7 % 1009, text) for i, text in enumerate(rows)]
    return made + [(None, rows[0]), (None, "no id"), (None, "no  id"), made[5], (made[5][0], rows[30])]


def found_groups(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs = docs.withColumn("id", F.lit("own")).withColumn("sketch", F.lit(1)).withColumn("digest", F.lit(2))
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in cp.similar_documents(docs, **settings).collect()), key=str)


# All in one node and task; nodes that branch; groups that don't fit a task.
@pytest.mark.parametrize("settings", [{}, {"small_node": 12}, {"small_node": 40, "task_shingles": 700}])
def test_groups_equal_a_comparison_of_all_pairs(spark, settings):
    rows = made_rows()
    want = plain_groups(rows)
    assert len({c for *_, c in want}) > 30
    assert found_groups(spark, rows, **settings) == want


def test_large_group_of_edited_copies(spark):
    rng = random.Random(8)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(700):
        own = base.copy()
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        rows.append((i, " ".join(own)))
    rows += [(1000 + i, " ".join(f"y{i}-{k}" for k in range(50))) for i in range(50)]
    found = found_groups(spark, rows, small_node=100, task_shingles=9000)
    assert [c for i, _, c in found if i < 700] == [0] * 700 and all(i == c for i, _, c in found if i >= 1000)


def test_edited_copies_do_not_branch_on(spark, monkeypatch):
    """Copies that differ in places of their own leave a node together, though less similar ones share it."""
    rng, crowded, staged = np.random.default_rng(5), [], cp.staged

    def counted(df, name):
        table = staged(df, name)
        if name == "crowded":
            crowded.append(table.count())
        return table

    monkeypatch.setattr(cp, "staged", counted)
    base = rng.integers(0, 256, cp.POSITIONS, np.uint8)
    share = np.repeat([0.85, 0.35], [3000, 900])[:, None]  # of positions where a made-up sketch is like the base
    sketches = np.where(rng.random((3900, cp.POSITIONS)) < share, base, rng.integers(0, 256, (3900, cp.POSITIONS), np.uint8))
    sets = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sketches)], "id long, sketch binary")
    linked = cp.connected_components(cp.candidate_links(sets, small_node=100))
    assert linked.where("node BETWEEN 0 AND 2999").select("component").distinct().count() == 1
    assert crowded[0] > 3000 and sum(crowded[1:]) < crowded[0] / 5


def test_trees_find_pairs_at_the_limit():
    rng, met = np.random.default_rng(1), 0
    for levels in (1, 2, 3):
        trees = cp.trees_needed(levels)
        for trial in range(300):
            one = rng.integers(0, 256, (1, cp.POSITIONS), np.uint8)
            other = np.where(rng.random(one.shape) < 0.8, one, one + np.uint8(1)).astype(np.uint8)
            both, node = np.concatenate((one, other)), None
            for tree in range(trees):
                rows, node = np.arange(2), np.repeat(np.array([trial * 100 + tree], np.uint64), 2)
                for _ in range(levels):
                    on, node = cp.children(node, both[rows])
                    rows = rows[on]
                if set(node[rows == 0]) & set(node[rows == 1]):
                    met += 1
                    break
    assert met >= 897


def test_no_documents(spark, none):
    assert cp.similar_documents(none).count() == 0
    assert cp.similar_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 2
