"""Declared schemas of the inputs and outputs.

Reading with a declared schema skips the inference pass over the data and makes
a missing field NULL instead of changing the table's shape.
"""

from pyspark.sql import types as T

COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("edited", T.StringType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("stickied", T.BooleanType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
])

COMMENT_LABELS = T.StructType([
    T.StructField("Input_id", T.StringType()),
    T.StructField("labeldjt", T.StringType()),
])

COMMENT_DUMP = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

STATE_SHAPES = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("group", T.LongType()),
    T.StructField("order", T.LongType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

TABLES = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "comment_labels": COMMENT_LABELS,
    "comment_dump": COMMENT_DUMP,
    "state_shapes": STATE_SHAPES,
}

# A report read back by position: a key, then the two shares.
DAILY_REPORT = "day date, pos double, neg double"
STATE_REPORT = "state string, pos double, neg double"
