"""From raw documents to a training mix, in five stages.

Each stage takes documents and returns those it keeps, so stages can be run one by one. ``run``
writes each stage's result to the shared work folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.decontaminate import covered, find_benchmark, is_contaminated
from threadpulse.llm.language import UNKNOWN, identify_language, train_language_model
from threadpulse.llm.mixing import mix_sources
from threadpulse.llm.simhash import drop_near_duplicates
from threadpulse.llm.substrings import drop_repeated_passages
from threadpulse.llm.tables import read_llm_table, staged

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with a score of MIN_LANGUAGE_SCORE or more.

    The model learns from the labels in ``docs``. Where they give nothing to learn from, no
    language can be told, and all documents with a letter stay."""
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no word left go."""
    kept = drop_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_benchmark(docs, read_llm_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated(covered(F.col("hit_spans")), F.col("n_words"))).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``: how often."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = read_llm_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
