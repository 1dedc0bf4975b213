"""Small invented documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = {"en": "the ing and ly wh ou er", "de": "sch ung ei und ch pf ver", "fr": "eau oi que ai ment le ou"}


def words(rng: random.Random, lang: str, n: int) -> list[str]:
    parts = SYLLABLES[lang].split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]


def texts(n: int = 60, seed: int = 1) -> list[tuple[str, str]]:
    """(text, lang) of invented prose; every fifth repeats a passage of an earlier one."""
    rng, made = random.Random(seed), []
    for i in range(n):
        lang = ("en", "de", "fr")[i % 3]
        own = words(rng, lang, rng.randint(5, 150))
        if i % 5 == 4:
            own[3:3] = made[rng.randrange(i)][0].split()[:40]
        made.append((" ".join(own), lang))
    return made


def rows(n: int = 60) -> list[tuple]:
    """Documents with NULL, empty and blank texts, exact copies, tabs and a very long text."""
    made = texts(n)
    long_text = "\t".join(words(random.Random(9), "de", 30_000))
    odd = [(None, None), ("", "en"), (" \n\t ", "en"), ("123 456 !!", None), (made[0][0], "en"), (made[0][0], "en"),
           ("Ünïcode  wörds\u00a0here\x1c and\x85there", "de"), (long_text, "de"), ("one two", "fr")]
    return [(i * 3, text, lang, None if i % 11 == 10 else f"s{i % 4}", len(text or ""))
            for i, (text, lang) in enumerate(made + odd)]


def frame(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, SCHEMA).repartition(3)
