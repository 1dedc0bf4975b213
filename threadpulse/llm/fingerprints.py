"""I-Match document fingerprints over randomised subsets of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen band. Very
common terms say little about a text, and very rare ones are often typing errors. Near copies
of a text count once, so that a text does not make its own words common. A text's
fingerprint is a list of hashes, one for each subset of the lexicon, each over the sorted
distinct terms of the text that are in the subset. Large subsets agree for nearly equal
texts only; small ones still agree after larger edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import staged

# Each subset keeps the terms in whose hash this many bits, not shared with another subset, are 0: the
# whole lexicon, then a half of it, an eighth, and so on down to six subsets of one term in 128.
SUBSET_BITS = (0, 1, 3, 5, 6, 6, 7, 7, 7, 7, 7, 7)
# Texts with fewer terms of the lexicon are known by other terms too, up to so many in all.
FEWEST_TERMS = 32


def word_list(text: Column) -> Column:
    """Lower-case words (letters and digits) of ``text`` in their order."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def term_hashes(text: Column) -> Column:
    """64-bit hashes of the distinct words of ``text``."""
    return F.transform(F.array_distinct(word_list(text)), lambda w: F.xxhash64(w))


def near_copy_key(text: Column) -> Column:
    """The lowest hash of three words in a row, the first words following the last.

    Two texts have the same key with a chance equal to the share of such triples that they
    have in common: nearly always if few words differ, hardly ever if they are unrelated.
    NULL for texts without words."""
    def lowest(words: Column) -> Column:
        after = lambda i, n: F.get(words, (i + n) % F.size(words))
        return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, after(i, 1), after(i, 2))))
    # An array of one, so that the words are found once.
    return F.transform(F.array(word_list(text)), lowest)[0]


def lexicon(docs: DataFrame, idf_min: float = 2.0, idf_max: float = 6.0) -> DataFrame:
    """Hashes (column ``term``) of the terms in ``docs.text`` with ln(texts / df) in the band.

    Every text gives all its terms, but texts with one ``near_copy_key`` count as one text. A term of
    the band occurs in at least a share exp(-idf_max) of those that count, so there are at most
    exp(idf_max) times as many as one has distinct terms on average, however large the corpus.
    """
    # Every text has the term NULL as well, whose count is that of the texts.
    terms = F.concat(F.array(F.lit(None).cast("long")), term_hashes(F.col("text")))
    # Both are found before the terms are dealt out, so that the key is made once a text.
    uses = docs.select(near_copy_key(F.col("text")).alias("key"), terms.alias("terms")).select("key", F.explode("terms").alias("term")).distinct()
    df = staged(uses.groupBy("term").agg(F.count("*").alias("df")), "term-counts")
    n_texts = (df.where("term is null").first() or (None, 1))[1]
    return df.where(F.col("term").isNotNull() & F.log(n_texts / F.col("df")).between(idf_min, idf_max)).select("term")


class Lexicon:
    """The terms of a lexicon as a constant hash table, for use inside column expressions.

    Slot ``h mod slots`` holds the terms with that remainder, filled up with zeros to a common
    width. The table goes through the driver as one string; ``lexicon`` bounds its size."""

    def __init__(self, terms: DataFrame) -> None:
        terms = staged(terms, "lexicon")
        self.slots = max(1, terms.count())
        filled = terms.groupBy(F.pmod("term", F.lit(self.slots)).alias("slot")).agg(F.collect_list("term").alias("terms"))
        self.width = filled.agg(F.max(F.size("terms"))).first()[0] or 1
        every = terms.sparkSession.range(self.slots).withColumnRenamed("id", "slot").join(filled, "slot", "left")
        none = F.array().cast("array<bigint>")
        padded = F.transform(F.array_sort(F.collect_list(F.struct("slot", "terms"))), lambda s: F.concat(
            F.coalesce(s["terms"], none),
            F.array_repeat(F.lit(0).cast("long"), self.width - F.coalesce(F.size(s["terms"]), F.lit(0)))))
        # Split and cast are folded to one array constant when a plan is optimised.
        self.table = F.split(F.lit(every.agg(F.array_join(F.flatten(padded), ",")).first()[0]), ",").cast("array<bigint>")

    def has(self, term: Column) -> Column:
        first = (F.pmod(term, F.lit(self.slots)) * self.width + 1).cast("int")
        return F.array_contains(F.slice(self.table, first, self.width), term)


def fingerprint(text: Column, words: Lexicon) -> Column:
    """Array of hashes, one for each subset; 0 where the text has no term of the subset.

    A text with fewer than FEWEST_TERMS terms of the lexicon is filled up with its other terms,
    in an order that is the same for all texts, so an edit changes few of them. A text without
    any word is known by a hash of the whole text. NULL counts as empty."""
    def telling(terms: Column) -> Column:
        in_band = F.filter(terms, words.has)

        def filled(known: Column) -> Column:
            others = F.array_sort(F.transform(F.array_except(terms, known), lambda t: F.struct(F.xxhash64(t).alias("at"), t.alias("term"))))
            more = F.slice(others, 1, F.greatest(F.lit(0), FEWEST_TERMS - F.size(known)))
            return F.array_sort(F.when(F.size(known) < FEWEST_TERMS, F.concat(known, F.transform(more, lambda o: o["term"]))).otherwise(known))
        return F.transform(F.array(in_band), filled)[0]

    whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
    first_bits = [sum(SUBSET_BITS[:i]) for i in range(len(SUBSET_BITS))]
    masks = F.array(*[F.lit(((1 << n) - 1) << at).cast("long") for n, at in zip(SUBSET_BITS, first_bits)])

    def of_subsets(terms: Column) -> Column:
        def one(mask: Column) -> Column:
            kept = F.filter(terms, lambda t: t.bitwiseAND(mask) == 0)
            return F.when(F.size(kept) > 0, F.xxhash64(kept)).otherwise(F.lit(0).cast("long"))
        return F.transform(masks, one)

    # An array of one, so that the terms are found once for all subsets.
    return F.transform(F.transform(F.array(term_hashes(text)), telling), lambda t: of_subsets(F.when(F.size(t) > 0, t).otherwise(whole)))[0]


def likeness(left: Column, right: Column) -> Column:
    """Share of subsets with equal hashes, among those that either text has terms of (0 to 1)."""
    pairs = F.filter(F.arrays_zip(left.alias("a"), right.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)


def as_hex(hashes: Column) -> Column:
    """The fingerprint as one string, 16 hexadecimal digits a subset."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, **band: float) -> DataFrame:
    """Add ``fingerprint`` (array of hashes) to ``docs`` by the lexicon of its own texts.

    Equal texts have equal fingerprints. An existing column of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), Lexicon(lexicon(docs, **band))))
