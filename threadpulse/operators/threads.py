"""Reply trees: how deep each comment lies below its story."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.scalar import strip_id_prefix
from threadpulse.session import saved


def reply_depths(comments: DataFrame) -> DataFrame:
    """(id, depth) of every comment whose chain of parents ends at a story.

    ``comments`` has one row per ``id``, and ``parent_id``. A comment right under its story has depth
    1, a reply one more than its parent. Comments have no row if the chain upwards leads to a
    missing comment, to one without a usable parent, or back to itself.

    Each round doubles how far a comment looks up: it takes over what the comment that it points to
    knows. So a chain of a thousand replies takes ten rounds. As long as some comment has an
    open depth that exists, a round settles one; what is left after a round that settles none are
    loops and replies to them.
    """
    parent = F.col("parent_id")
    start = comments.select("id", F.when(parent.startswith("t3_"), 1).alias("depth"),
                            F.when(parent.startswith("t1_"), strip_id_prefix("parent_id")).alias("up"), F.lit(1).alias("steps"))
    start = saved(start.where("id IS NOT NULL AND (depth IS NOT NULL OR up IS NOT NULL)"), "reply-parents")
    settled, open_ends = start.where("depth IS NOT NULL").select("id", "depth"), start.where("depth IS NULL").drop("depth")
    while True:
        above = settled.selectExpr("id AS above", "depth AS above_depth", "string(NULL) AS above_up", "0 AS above_steps").unionByName(
            open_ends.selectExpr("id AS above", "int(NULL) AS above_depth", "up AS above_up", "steps AS above_steps"))
        looked = open_ends.join(above, F.col("up") == F.col("above")).select(
            "id", (F.col("steps") + F.col("above_depth")).alias("depth"), F.col("above_up").alias("up"),
            (F.col("steps") + F.col("above_steps")).alias("steps"))
        looked = saved(looked, "reply-depths")
        found = looked.where("depth IS NOT NULL").select("id", "depth")
        if found.isEmpty():
            return settled
        settled, open_ends = settled.unionByName(found), looked.where("depth IS NULL").drop("depth")
