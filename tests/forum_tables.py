"""A small invented forum as the folder of tables that the queries read."""

from __future__ import annotations

import json
import random

from pyspark.sql import SparkSession

from threadpulse import schemas

FIELDS = schemas.COMMENTS.fieldNames()
MONTH = 30 * 86400
WORDS = {"1": "good fine great love", "-1": "bad poor awful hate", "0": "table chair lamp door"}


def made_comments(n: int = 400, seed: int = 3) -> list[dict]:
    """Comments with re-crawled versions, exact copies, replies, quotes, markers and missing stories."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        label = rng.choice(["1", "-1", "0"])
        body = " ".join(rng.choices(WORDS[label].split() + ["the", "a", "of"], k=rng.randint(1, 12))) + rng.choice(["", ".", " new" + str(i)])
        parent = "t3_s1" if i < 5 or rng.random() < 0.4 else f"t1_c{rng.randrange(i)}"
        rows.append({
            "id": f"c{i}", "author": "u", "created_utc": 1480550400 + rng.randrange(20) * MONTH + i, "link_id": f"t3_s{rng.randrange(6)}",
            "parent_id": rng.choice([parent] * 12 + ["t1_gone", None, "x"]), "score": rng.randint(-5, 9), "retrieved_on": 2_000_000_000 + i,
            "author_flair_text": rng.choice(["Ohio", "Texas", "ohio", None]),
            "body": rng.choice([body] * 12 + [None, "&gt; " + body, body + " \\s", "[deleted]"])})
    for row in rng.sample(rows, 40):
        again = row | {"retrieved_on": row["retrieved_on"] + rng.choice([-5000, 5000]), "score": 77}
        rows.append(again | {"body": rng.choice([again["body"], "good good", "[deleted]", "&gt; quote"])})
    return rows + rows[:10]


def write_forum(spark: SparkSession, folder: str, comments: list[dict] | None = None) -> dict[str, list]:
    """Write comments, submissions, comment_labels and comment_dump to ``folder``; returns their rows."""
    comments, rng = comments or made_comments(), random.Random(1)
    stories = [(f"s{i}", f"Story {i // 2}", i, 1000 + v) for i in range(5) for v in range(1 + i % 2)]
    labels = []
    for row in comments[:350]:
        kinds = [k for k, own in WORDS.items() if row["body"] and set(own.split()) & set(row["body"].split())]
        labels.append((row["id"], kinds[0] if kinds else "0"))
    labels += [("nobody", "1"), (None, "1"), ("c1", " 1"), ("c2", None)]
    dump = []
    for i, row in enumerate(comments[:60:2]):
        newer = row | {"retrieved_on": row["retrieved_on"] + rng.choice([-1, 0, 1]) * 3, "score": 500 + i}
        dump += [json.dumps(newer)] * rng.choice([1, 1, 2])
    dump += [json.dumps({"id": f"d{i}", "link_id": "t3_s1", "created_utc": 1480550400 + i, "score": 1, "body": b})
             for i, b in enumerate(["good", "bad", "[deleted]", "&gt; no", "fine"])] + ["not json", "", '{"id": "x"}', '{"id": "c3", "body": "[deleted]"}']
    lines = [("f1" if i % 2 else "f2", i, line) for i, line in enumerate(dump)]
    schema = {"comments": schemas.COMMENTS, "submissions": schemas.SUBMISSIONS, "comment_labels": schemas.COMMENT_LABELS, "comment_dump": schemas.COMMENT_DUMP}
    rows = {"comments": [tuple(row.get(f) for f in FIELDS) for row in comments],
            "submissions": [tuple({"id": i, "title": t, "score": s, "retrieved_on": r}.get(f) for f in schemas.SUBMISSIONS.fieldNames()) for i, t, s, r in stories],
            "comment_labels": labels, "comment_dump": lines}
    for name, own in rows.items():
        spark.createDataFrame(own, schema[name]).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return {"comments": comments, "submissions": stories, "comment_labels": labels, "comment_dump": lines}


def keeps(row: dict) -> bool:
    """Whether the corpus rules keep a comment of these tables."""
    body, link = row["body"], row["link_id"]
    return body is not None and "&gt;" not in body and "\\s" not in body and link is not None and link[3:] in {f"s{i}" for i in range(5)}


def newest(comments: list[dict]) -> dict[str, dict]:
    found = {}
    for row in comments:
        if row["id"] not in found or row["retrieved_on"] > found[row["id"]]["retrieved_on"]:
            found[row["id"]] = row
    return found
