"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random pick number. A source that should give
``q`` times its own size and a rest gives every document ``q`` times, and once more
those documents whose pick number lies below the source's threshold. Thresholds come
from histograms: document sizes summed by source and leading bits of the pick number.
Only the bucket in which a budget runs out is then split by the next bits, until it
holds a single document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.llm.tables import read_llm_table, staged

WORD = r"[^\x20\x09-\x0D]+"
PICK_BITS, LEVEL_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn. Together the
    targets make up the corpus size. None exceeds ``max_repeats`` times its source; what
    a source can't give goes to the others by weight. The table has one row a source, so
    its unpartitioned windows stay small however many documents there are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # In order of size by weight, sources reach their limit first to last. The level is the
    # share a unit of weight gets when all sources before a row are at their limits.
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = max_repeats * F.col("source_size")
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(room).over(before), F.lit(0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (weighted.withColumn("level", left / weight_left)
              .withColumn("place", F.row_number().over(by_room)))
    first_free = F.min(F.when(room >= F.col("level") * F.col("weight"), F.struct("place", "level")))
    return (levels.withColumn("level", first_free.over(everything)["level"])
            .withColumn("target", F.least(F.col("level") * F.col("weight"), room.cast("double")))
            .select("source", "source_size", "target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``repeats`` for every document, one more for picks below ``edge``."""
    plan = targets.withColumn(
        "repeats", F.when(F.col("source_size") > 0,
                          F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
    plan = staged(plan.withColumn("need", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-plan")
    open_ends = plan.where("need >= 0.5").select("source", "need", F.lit(0).cast("long").alias("low"))
    for shift in range(PICK_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        ends = open_ends.select(F.col("source").alias("s"), "need", "low")
        here = sizes.join(ends, F.col("source").eqNullSafe(F.col("s"))
                          & (F.shiftright("pick", shift + LEVEL_BITS) == F.shiftright("low", shift + LEVEL_BITS)))
        buckets = (here.groupBy("source", "need", F.shiftright("pick", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("docs")))
        upto = Window.partitionBy("source").orderBy("bucket")
        last = (buckets.withColumn("before", F.sum("size").over(upto) - F.col("size"))
                .where("before < need").groupBy("source")
                .agg(F.max(F.struct("bucket", "before", "need", "size", "docs")).alias("b")))
        open_ends = staged(last.select(
            "source", (F.col("b.need") - F.col("b.before")).alias("need"),
            F.shiftleft("b.bucket", shift).alias("low"), "b.size", "b.docs"), "mix-edges")
        if not open_ends.where("docs > 1").head(1):
            break
    # The document at the edge is taken if that brings the source nearer to its target.
    edge = F.when(F.col("need") * 2 >= F.col("size"), F.col("low") + (1 << shift)).otherwise(F.col("low"))
    edges = open_ends.select(F.col("source").alias("s"), edge.alias("edge"))
    return (plan.join(edges, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "repeats", F.coalesce("edge", F.lit(0)).alias("edge")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``copies`` says how often the mix takes the document, from 0 to ``max_repeats``. It
    depends on the input's rows alone, not on their order or partitions. A NULL source is a
    source of its own; a NULL or blank text has size 0. Rows that agree in id and text share
    a pick number and are taken together. Columns of the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    pick = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - PICK_BITS)
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), pick.alias("pick")),
                   "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _thresholds(sizes.where("size > 0"), source_targets(totals, weights, max_repeats))
    plan = staged(plan, "mix-thresholds").withColumnRenamed("source", "mix_source")
    copies = (plan["repeats"] + (pick < plan["edge"]).cast("long")).cast("int")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]), "left")
            .select(*[docs[c] for c in docs.columns], word_count(docs["text"]).alias("size"),
                    plan["source_size"], plan["target"], copies.alias("copies")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` a mix weighted 1, 2, 3 takes."""
    mixed = mix_sources(read_llm_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
