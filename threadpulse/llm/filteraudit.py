"""Audit how text filters interact: what each removes, alone and in every order.

Most filters look at one text. The filter for copies asks whether the same text exists under a
smaller doc_id: a left-semi join on the text's hash, the exact text and the smaller id. Its rows
and those that fail other filters are put together, and each row's failures become one bit
combination. There are few combinations, whatever the number of documents, and all orders
of the filters are then judged on their counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.tables import read_llm_table, staged

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text between ASCII white space."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+", -1))


def text_filters(text: Column) -> dict[str, Column]:
    """When a text that isn't NULL fails: A few words, B repeated words, C capitals, D symbols."""
    own = words(text)
    return {
        "A": F.size(own) < 200,
        "B": 100 * F.size(F.array_distinct(own)) < 50 * F.size(own),
        "C": 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """The ``rows`` (with doc_id, text and its ``digest``) whose text exists under a smaller doc_id.

    Copies are reduced to their smallest id before the join, so a row meets one partner
    however many copies there are, and rows of a very common text can be split over tasks.
    """
    firsts = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = staged(firsts.where("first_id < last_id").select("digest", "text", "first_id"), "first-copies")
    return rows.join(firsts, (rows["digest"] == firsts["digest"]) & (rows["text"] == firsts["text"])
                     & (firsts["first_id"] < rows["doc_id"]), "left_semi")


def failure_combinations(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                         copies: str = "E") -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each source by the filters that they fail.

    ``filters`` maps one letter each to a condition on the column ``text``, which is never NULL
    there (a missing text is empty); the default is ``text_filters``. ``copies`` names the filter
    for later copies. ``failed`` holds the letters in order. ``part`` is the source, empty for
    NULL. ``good`` and ``toxic`` count documents with quality=1 and toxic=1 in any row of
    ``labels``. Rows are counted as often as they occur. Without a doc_id a row is neither a
    later copy nor the first one, and has no labels. Other columns are ignored.
    """
    filters = text_filters(F.col("text")) if filters is None else filters
    letters = [*filters, copies]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("digest"))
    failed = [F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(filters.values())]
    own = rows.select("doc_id", "part", "digest", F.lit(1).alias("n"), sum(failed, F.lit(0)).alias("bits"))
    marked = later_copies(rows).select("doc_id", "part", "digest", F.lit(0).alias("n"), F.lit(1 << len(filters)).alias("bits"))
    judged = own.unionByName(marked).groupBy("doc_id", "part", "digest").agg(F.sum("n").alias("n"), F.bit_or("bits").alias("bits"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    named = F.concat(*[F.when(F.col("bits").bitwiseAND(1 << bit) > 0, letter).otherwise("") for bit, letter in enumerate(letters)])
    return judged.join(known, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")).select("part", named.alias("failed"), "docs", "good", "toxic")


def filter_orders(combinations: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each step removes in every order of the filters, for each part.

    Takes the table of ``failure_combinations``. Counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (it would remove them, but an earlier step did),
    ``unique_fails`` (no other filter removes them), ``good_lost`` and ``toxic_lost`` among those
    removed, and ``shapley``: what the step's filter removes, summed over all orders. The table
    has ``n! * n`` rows a part for ``n`` letters.
    """
    orders, n = ["".join(order) for order in permutations(letters)], len(letters)
    ordered = combinations.select("*", F.explode(F.array(*[F.lit(o) for o in orders])).alias("filter_order"))
    # The step that removes a document is the first whose filter it fails.
    gone = F.least(F.lit(n + 1), *[F.when(F.contains("failed", F.lit(x)), F.instr("filter_order", x)) for x in letters])
    steps = ordered.withColumn("gone", gone).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    now = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    fails, removed = F.contains("failed", now), F.col("gone") == F.col("step")

    def total(condition: Column, of: str | Column = "docs") -> Column:
        return F.sum(F.when(condition, of if isinstance(of, Column) else F.col(of)).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("gone") > F.col("step")).alias("kept"), total(removed).alias("removed"),
        total(fails & (F.col("gone") < F.col("step"))).alias("redundant"), total(F.col("failed") == now).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        total(fails, F.col("docs") * F.expr(f"{len(orders)} div length(failed)")).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters on ``documents`` interact, by source and in all their orders."""
    docs, labels = (read_llm_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_orders(failure_combinations(docs, labels))
