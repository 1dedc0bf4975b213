"""Relational preparation: projections, filters, labels, joins, splits, versions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.scalar import (
    epoch_to_day,
    is_negative_label, is_positive_label, label_class, strip_id_prefix)

# The 50 US state names and the District of Columbia, in their usual spelling.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "District of Columbia", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois",
    "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts",
    "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada",
    "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota",
    "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina",
    "South Dakota", "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington",
    "West Virginia", "Wisconsin", "Wyoming",
]

# Substrings that keep a comment out of the scoring corpus: an escaped quote
# marker and a backslash followed by a lower-case s.
DROP_MARKERS = ("&gt;", "\\s")


def project_inputs(comments: DataFrame) -> DataFrame:
    """The comment columns the job uses, renamed for the scored table."""
    return comments.select(
        F.col("id").alias("comment_id"), "body", "created_utc",
        F.col("author_flair_text").alias("state"), "link_id", F.col("score").alias("c_score"))


def binarize_labels(labels: DataFrame, label_col: str = "labeldjt") -> DataFrame:
    """Add 0/1 ``positive`` and ``negative`` flags for labels 1 and -1."""
    return labels.withColumns({
        "positive": is_positive_label(label_col).cast("int"),
        "negative": is_negative_label(label_col).cast("int"),
    })


def not_marked(text: Column | str = "body", markers=DROP_MARKERS) -> Column:
    """True for a non-NULL text that holds none of ``markers``."""
    c = F.col(text) if isinstance(text, str) else text
    keep = c.isNotNull()
    for marker in markers:
        keep = keep & ~c.contains(marker)
    return keep


def drop_marked(df: DataFrame, text_col: str = "body", markers=DROP_MARKERS) -> DataFrame:
    """Drop rows whose text is NULL or contains a quote or backslash-s marker."""
    return df.where(not_marked(text_col, markers))


def keep_state_flairs(df: DataFrame, col: str = "state", allowed=US_STATES) -> DataFrame:
    """Keep rows whose flair equals, case-sensitively, a US state name."""
    return df.where(F.col(col).isin(list(allowed)))


def attach_labels(labels: DataFrame, comments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of labels to comments on ``Input_id = id``, exact match.

    ``keep`` names further comment columns to carry along.

    A repeated label repeats the comment and a re-crawled comment repeats the
    label. Labels are the small side; adaptive execution broadcasts them when
    their measured size allows and shuffles both sides otherwise.
    """
    c = comments.select("id", "body", "created_utc", "author_flair_text", "link_id", *keep)
    return (labels.select("Input_id", "labeldjt")
            .join(c, F.col("Input_id") == F.col("id"), "inner")
            .select("id", "body", "created_utc", "author_flair_text", "link_id", "labeldjt", *keep))


def stories(submissions: DataFrame) -> DataFrame:
    """Story columns for the corpus join: ``story_id``, ``title``, ``s_score``."""
    return submissions.select(F.col("id").alias("story_id"), "title",
                              F.col("score").alias("s_score"))


# A story is hot when it holds more than this share of the rows being joined, so
# there are at most 1 / HOT_STORY_SHARE hot stories.
HOT_STORY_SHARE = 0.01
# Rows of a hot story are spread over this many join partitions.
SALT_BUCKETS = 64
# Columns that tell the rows of a story apart.
SALT_COLUMNS = ("comment_id", "id", "created_utc", "retrieved_on")


def hot_story_ids(df: DataFrame, link_col: str = "link_id", share: float = HOT_STORY_SHARE) -> list[str]:
    """Story ids (prefix stripped) that hold more than ``share`` of the rows of ``df``.

    Reads only ``link_col``; the per-story counts are combined map-side, and at
    most ``1 / share`` ids come back to the driver.
    """
    counts = df.groupBy(strip_id_prefix(link_col).alias("story_id")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)  # so that the rows are read once
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        hot = counts.where(F.col("story_id").isNotNull() & (F.col("n") > share * total))
        return [r["story_id"] for r in hot.select("story_id").collect()]
    finally:
        counts.unpersist()


def attach_stories(df: DataFrame, submissions: DataFrame, link_col: str = "link_id",
                   hot_ids: list[str] | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join rows to their stories on ``link_col`` stripped of its prefix.

    The stripped id replaces ``link_col``. Repeated or re-crawled rows on either
    side multiply; rows whose story is missing drop. This is a shuffle join on
    the story id, or a broadcast of the stories when adaptive execution measures
    them small. With ``hot_ids`` (see ``hot_story_ids``) the rows of those
    stories are spread over ``buckets`` salts and only those stories' rows are
    copied once per salt, so a megathread never lands in one task even without
    adaptive skew handling.
    """
    keyed = df.withColumn(link_col, strip_id_prefix(link_col))
    story_rows = stories(submissions)
    if not hot_ids:
        joined = keyed.join(story_rows, F.col(link_col) == F.col("story_id"), "inner")
        return joined.drop("story_id")
    hot = F.col(link_col).isin(list(hot_ids))
    # Salted by the row's own values, so a task that runs again deals its rows as before. Only
    # stored columns count: Spark may repeat what the salt is made of in a filter at the scan,
    # which must not hold a tokenizer or a model.
    stored = [c for c in SALT_COLUMNS if c in keyed.columns] or [link_col]
    salt = F.coalesce(F.pmod(F.xxhash64(*stored), F.lit(buckets)), F.lit(0))
    keyed = keyed.withColumn("_row_salt", F.when(hot, salt).otherwise(F.lit(0)))
    salts = F.when(F.col("story_id").isin(list(hot_ids)), F.sequence(F.lit(0), F.lit(buckets - 1)))
    story_rows = story_rows.withColumn("_story_salt", F.explode(F.coalesce(salts, F.array(F.lit(0)))))
    joined = keyed.join(story_rows, (F.col(link_col) == F.col("story_id"))
                        & (F.col("_row_salt") == F.col("_story_salt")), "inner")
    return joined.drop("story_id", "_row_salt", "_story_salt")


def attach_submissions(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments joined to their stories, with the scored table's column names."""
    c = comments.select(F.col("id").alias("comment_id"), "link_id", "created_utc", "body",
                        F.col("author_flair_text").alias("state"),
                        F.col("score").alias("c_score"))
    return attach_stories(c, submissions, hot_ids=hot_story_ids(comments)).select(
        "comment_id", "link_id", "created_utc", "body", "state", "c_score", "title", "s_score")


def scoring_corpus(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Comments to score: joined to stories, quotes and markers removed.

    The body filter runs before the join, so it is pushed to the scan side and
    removed comments are never shuffled.
    """
    c = drop_marked(comments).select(
        F.col("id").alias("comment_id"), "link_id", F.col("author_flair_text").alias("state"),
        "created_utc", "body", F.col("score").alias("c_score"))
    return attach_stories(c, submissions, hot_ids=hot_story_ids(comments)).select(
        "comment_id", "link_id", "state", "created_utc", "body", "title", "c_score", "s_score")


def sample_corpus(df: DataFrame, fraction: float = 1.0, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The job's fraction is 1.0, which keeps every row without a sampling pass.
    """
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def assign_half(df: DataFrame, id_col: str = "id", seed: int = 2017,
                train_buckets: int = 8) -> DataFrame:
    """Add ``half`` = ``train`` or ``test`` from a seeded hash of the id.

    The first hex digit of md5(seed:id) falls in 0-7 for half the ids, so the
    split is 50/50, the same for every row of an id and independent of how the
    data is partitioned or ordered.
    """
    digit = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col))), 1, 1)
    hexdigits = "0123456789abcdef"[:train_buckets]
    return df.withColumn("half", F.when(digit.isin(list(hexdigits)), "train").otherwise("test"))


def with_story(df: DataFrame, submissions: DataFrame, link_col: str = "link_id") -> DataFrame:
    """The rows whose story exists, each once, however often the story repeats."""
    ids = submissions.select(F.col("id").alias("_story_id"))
    return df.join(ids, strip_id_prefix(link_col) == F.col("_story_id"), "left_semi")


def latest_versions(*versions: DataFrame, key: str = "id", order: str | tuple[str, ...] = "retrieved_on") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order``.

    Several ``order`` columns decide one after the other; NULL is the lowest value of each.

    Given several tables (a stored table and new arrivals), they are merged, so
    the result does not depend on the order of arrival and merging a table into
    itself changes nothing. ``max_by`` aggregates map-side first, so an id with
    many versions is combined before the shuffle.
    """
    rows = versions[0]
    for more in versions[1:]:
        rows = rows.unionByName(more)
    cols = [c for c in rows.columns]
    newest = F.col(order) if isinstance(order, str) else F.struct(*order)
    merged = rows.groupBy(key).agg(F.max_by(F.struct(*cols), newest).alias("_row"))
    return merged.select("_row.*")


def label_profile(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per distinct raw label value (NULL being one value).

    ``rows``: label rows with the value; ``distinct_ids``: distinct non-NULL ids
    among them; ``matched``: rows whose id names a comment; ``class``: what the
    value means. ``matched`` comes from a semi join against the distinct comment
    ids, so a re-crawled comment does not count a label twice. Only comment ids that
    have a label are deduplicated: labels are few beside comments.
    """
    counts = labels.groupBy("labeldjt").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Input_id").alias("distinct_ids"))
    labelled = labels.select("Input_id").distinct()
    ids = comments.select(F.col("id").alias("Input_id")).join(labelled, "Input_id", "left_semi").distinct()
    matched = (labels.join(ids, "Input_id", "left_semi")
               .groupBy("labeldjt").agg(F.count(F.lit(1)).alias("matched")))
    joined = counts.join(matched, counts["labeldjt"].eqNullSafe(matched["labeldjt"]), "left")
    return joined.select(
        counts["labeldjt"], "rows", "distinct_ids",
        F.coalesce(matched["matched"], F.lit(0)).alias("matched"),
        label_class(counts["labeldjt"]).alias("class"))


def losses_by_month(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per UTC month, how many comments each preparation step removes, and how many are scored.

    A comment counts under the first step that removes it: no story, no body, a quote, a
    marker. Stories are reduced to distinct ids, so a re-crawled story doesn't count twice.
    """
    ids = submissions.select(F.col("id").alias("story")).where("story IS NOT NULL").distinct()
    steps = comments.select("id", "created_utc", strip_id_prefix("link_id").alias("link"), "body").join(
        ids, F.col("link") == F.col("story"), "left")
    outcome = (F.when(F.col("story").isNull(), "no_story").when(F.col("body").isNull(), "no_body")
               .when(F.col("body").contains("&gt;"), "quote").when(F.col("body").contains("\\s"), "marker")
               .otherwise("scored"))
    day = epoch_to_day("created_utc")
    counts = steps.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), outcome.alias("outcome")).agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("ids"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("year", "month")))
