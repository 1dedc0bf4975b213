"""Judge URLs by rules on hosts and paths, through short hash prefixes.

A URL is expanded into every expression that could name it: each suffix of its host
joined with each prefix of its path that is as long as some rule's path. Expressions and
rules meet in an equality join on the first four bytes of their SHA-256 digests; the full
digest then confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import lower_ascii, staged

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _keyed(expressions: DataFrame) -> DataFrame:
    digest = F.sha2("expression", 256)
    return expressions.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). A rule fits its
    host and all subdomains where the path starts with the rule's. The longest rule wins,
    and of equal rules ``block``. Where none fits, ``rule`` is NULL and the verdict is
    ``default``. A NULL url, or one without ``://``, has an empty host and path. Columns of
    the added names are replaced.
    """
    pages = (pages.drop("host", "path", "rule", "verdict")
             .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    listed = _keyed(rules.select(F.concat(lower_ascii(F.col("host")), "path").alias("expression"), "verdict")
                    .where("expression is not null").distinct())
    # One number for each length that a rule's path has, so at most as many as a path has characters.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = _keyed(
        pages.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("length", F.explode(fitting))
        .select("host", "path", F.concat("suffix", F.expr("left(path, length)")).alias("expression")))
    found = expressions.alias("e").join(
        listed.alias("r"), (F.col("e.short") == F.col("r.short")) & (F.col("e.digest") == F.col("r.digest")))
    rank = F.struct(F.length("e.expression"), F.col("r.verdict") == "block", F.col("e.expression").alias("rule"),
                    F.col("r.verdict").alias("verdict"))
    judged = staged(found.groupBy("e.host", "e.path").agg(F.max(rank).alias("best"))
                    .select("host", "path", "best.rule", "best.verdict"), "url-verdicts")
    return (pages.join(judged, ["host", "path"], "left")
            .select(*pages.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
