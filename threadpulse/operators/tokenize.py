"""Table-level tokenizer: the four sanitized strings and the bag of terms.

Each stage gets its own ``select`` so that the token list is computed once per
row and then shared by all that is made of it; no expression refers to another
row's data, so the work is a narrow map over partitions.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from threadpulse.functions import text as tx
from threadpulse.session import send_package

SANITIZED = ("parsed", "unigrams", "bigrams", "trigrams")


def _token_lists(df: DataFrame, text: Column, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` with the token list of ``text``, and what pairs and triples are made of."""
    # The regular expressions of steps 1-3 get their own projection, where they
    # are compiled to code and evaluated once per row; the list functions that
    # follow would otherwise evaluate them in interpreted mode, some twice.
    staged = df.select(*keep, F.col(text_col).isNull().alias("_null"), tx.clean_text(text).alias("_clean"))
    staged = staged.select(*keep, "_null", tx.tokens_of_clean("_clean").alias("_tokens"))
    staged = staged.select(*keep, "_null", "_tokens", tx.word_gate("_tokens").alias("_gated"))
    return staged.select(*keep, "_null", "_tokens", "_gated", tx.pair_array("_gated").alias("_pairs"))


def sanitize(df: DataFrame, text_col: str = "body", keep: list[str] | None = None,
             whitespace_to_space: bool = False) -> DataFrame:
    """Add ``parsed``, ``unigrams``, ``bigrams`` and ``trigrams`` for ``text_col``.

    ``keep`` lists the columns carried through (default: all of them). With
    ``whitespace_to_space`` every white-space character is first mapped to a
    space, as for text read straight from a JSON dump; by default real newlines
    stay inside tokens. A NULL text gives NULL strings.
    """
    keep = list(df.columns) if keep is None else list(keep)
    text = F.col(text_col)
    if whitespace_to_space:
        text = tx.map_whitespace_to_space(text)

    def nullable(c):
        return F.when(F.col("_null"), F.lit(None).cast("string")).otherwise(c)

    return _token_lists(df, text, text_col, keep).select(
        *keep,
        nullable(tx.render("_tokens")).alias("parsed"),
        nullable(tx.render(tx.unigram_array("_gated"))).alias("unigrams"),
        nullable(tx.render(tx.present("_pairs"))).alias("bigrams"),
        nullable(tx.render(tx.present(tx.triple_array("_pairs", "_gated")))).alias("trigrams"),
    )


def _terms(lowered: pa.Array, folded: pa.Array) -> pa.Array:
    """The terms of each text in ``folded`` or, where that is NULL, of the one in ``lowered``."""
    return tx.terms_of_texts(pc.coalesce(folded, tx.fold_lowered(lowered)))


def with_terms(df: DataFrame, text_col: str = "body", keep: list[str] | None = None,
               terms_col: str = "terms") -> DataFrame:
    """Add the bag of terms of ``text_col``; a NULL text gives an empty bag."""
    keep = list(df.columns) if keep is None else list(keep)
    send_package(df.sparkSession)
    # Spark's regular expressions and list functions take several times as long to fold the texts and
    # make the terms one by one.
    bag = F.arrow_udf(_terms, ArrayType(StringType()))
    cleaned = df.select(*keep, tx.clean_text(text_col).alias("_clean"))
    # How a capital sigma is lower-cased depends on what follows it once punctuation is detached.
    sigma = F.when(F.col("_clean").contains("\u03a3"), tx.fold_text("_clean"))
    return cleaned.select(*keep, bag(F.lower("_clean"), sigma).alias(terms_col))
