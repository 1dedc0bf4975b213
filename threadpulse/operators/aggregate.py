"""Sentiment reports over a flagged corpus.

A flagged corpus has one row per scored comment-story pair with 0/1 ``pos`` and
``neg`` flags. Every report is a grouping with partial (map-side) aggregation of
the two means, so a hot key such as a megathread's title is combined inside each
task before the shuffle and the shuffle carries one row per key and task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.scalar import epoch_to_day, month_of, year_of
from threadpulse.operators.prepare import US_STATES, keep_state_flairs

# The day whose timestamps are known to be bogus in the source data.
BAD_DAYS = (dt.date(2018, 12, 31),)

# The job's cut-offs on the classifiers' class-1 probabilities (strict >).
POS_THRESHOLD = 0.2
NEG_THRESHOLD = 0.25


def apply_thresholds(df: DataFrame, pos: float = POS_THRESHOLD, neg: float = NEG_THRESHOLD,
                     p_pos: str = "p_pos", p_neg: str = "p_neg") -> DataFrame:
    """0/1 flags from probabilities, on a strict ``>``; both or neither may be set."""
    return df.withColumns({
        "pos": F.when(F.col(p_pos) > F.lit(pos), 1).otherwise(0),
        "neg": F.when(F.col(p_neg) > F.lit(neg), 1).otherwise(0),
    })


def shares():
    """The two means that every report holds."""
    return [F.avg("pos").cast("double").alias("pos"), F.avg("neg").cast("double").alias("neg")]


def sentiment_by(flagged: DataFrame, *keys) -> DataFrame:
    """Share of positive and of negative rows per group of ``keys``."""
    return flagged.groupBy(*keys).agg(*shares())


def sentiment_overall(flagged: DataFrame) -> DataFrame:
    """One row over the whole corpus; NULL shares if it is empty."""
    return flagged.agg(*shares())


def with_day(flagged: DataFrame, tz: str = "UTC", epoch_col: str = "created_utc") -> DataFrame:
    return flagged.withColumn("day", epoch_to_day(epoch_col, tz))


def sentiment_by_day(flagged: DataFrame, tz: str = "UTC") -> DataFrame:
    """Shares per calendar day of ``created_utc`` in ``tz``."""
    return sentiment_by(with_day(flagged, tz), "day")


def sentiment_by_state(flagged: DataFrame, allowed=US_STATES) -> DataFrame:
    """Shares per flair that is exactly a US state name."""
    return sentiment_by(keep_state_flairs(flagged, "state", allowed), "state")


def sentiment_by_title(flagged: DataFrame) -> DataFrame:
    """Shares per title text; stories sharing a title merge, NULL is one title."""
    return sentiment_by(flagged, "title")


def sentiment_by_comment_score(flagged: DataFrame) -> DataFrame:
    return sentiment_by(flagged, "c_score")


def sentiment_by_story_score(flagged: DataFrame) -> DataFrame:
    return sentiment_by(flagged, "s_score")


def sentiment_by_month(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the daily shares per calendar month.

    Each day counts once whatever its number of comments, as the monthly report
    is derived from the daily report.
    """
    return (daily.groupBy(month_of("day").alias("month"), year_of("day").alias("year"))
            .agg(F.avg("pos").alias("pos"), F.avg("neg").alias("neg")))


def exclude_days(daily: DataFrame, days=BAD_DAYS) -> DataFrame:
    """The daily report without the given days."""
    return daily.where(~F.col("day").isin([F.lit(d) for d in days]))


def day_span(daily: DataFrame) -> DataFrame:
    """First and last day of a daily table; both NULL if it is empty."""
    return daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def daily_series(daily: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last day, gaps as NULL.

    Each day brings the missing days up to the next one with it, so the daily table is
    read once. It has one row per day, so its window stays small whatever the corpus size.
    """
    days = daily.where("day IS NOT NULL").select("day", "pos", "neg").withColumn(
        "next", F.lead("day").over(Window.orderBy("day")))
    gap = F.when(F.datediff("next", "day") > 1,
                 F.sequence(F.date_add("day", 1), F.date_sub("next", 1), F.expr("INTERVAL 1 DAY")))
    missing = F.transform(F.coalesce(gap, F.array().cast("array<date>")), lambda d: F.struct(
        d.alias("day"), F.lit(None).cast("double").alias("pos"), F.lit(None).cast("double").alias("neg")))
    return days.select(F.inline(F.concat(F.array(F.struct("day", "pos", "neg")), missing)))


def net_sentiment(report: DataFrame) -> DataFrame:
    """Add ``difference`` = positive share minus negative share."""
    return report.withColumn("difference", F.col("pos") - F.col("neg"))


def threshold_sweep(scored: DataFrame, thresholds: list[str]) -> DataFrame:
    """Per polarity and threshold, how many rows have a probability strictly above it.

    All thresholds are counted in one pass over ``p_pos`` and ``p_neg``."""
    cells = [(polarity, column, t) for polarity, column in (("positive", "p_pos"), ("negative", "p_neg")) for t in thresholds]
    counted = scored.agg(F.count("*").alias("comments"), F.array(*[F.struct(
        F.lit(polarity).alias("polarity"), F.lit(t).cast("decimal(3,2)").alias("threshold"),
        F.count_if(F.col(column) > float(t)).alias("flagged")) for polarity, column, t in cells]).alias("cells"))
    return counted.select("comments", F.inline("cells")).select(
        "polarity", "threshold", "comments", "flagged", F.try_divide("flagged", "comments").alias("share"))


def label_agreement(scored: DataFrame, pos: float = POS_THRESHOLD, neg: float = NEG_THRESHOLD) -> DataFrame:
    """Per polarity, how often flags equal the hand labels ``positive`` and ``negative``."""
    flagged = apply_thresholds(scored, pos, neg)
    rows = [F.struct(F.lit(label).alias("polarity"), F.count("*").alias("test_rows"),
                     F.avg((F.col(flag) == F.col(label)).cast("int")).alias("agreement"),
                     F.avg(label).alias("labelled_share"), F.avg(flag).alias("flagged_share"))
            for label, flag in (("positive", "pos"), ("negative", "neg"))]
    return flagged.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def attach_regions(state_report: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region row with the shares of the state whose lower-cased name matches.

    A right outer join keeps each region row exactly once (state names are
    distinct in lower case); unmatched regions get NULL shares and states without
    a region drop.
    """
    keyed = state_report.select(F.lower("state").alias("region"),
                                *[c for c in state_report.columns if c != "state"])
    return keyed.join(regions, "region", "right").select(
        *regions.columns, *[c for c in keyed.columns if c != "region"])


def top_titles(by_title: DataFrame, by: str = "pos", k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest share ``by``; ties by title, NULL last."""
    return by_title.orderBy(F.col(by).desc(), F.col("title").asc_nulls_last()).limit(k)


def report_rows(name: str, report: DataFrame, key=None) -> DataFrame:
    """A report as rows of the long table: report, group_key, pos, neg."""
    group_key = F.lit("all") if key is None else key
    return report.select(F.lit(name).alias("report"), group_key.cast("string").alias("group_key"),
                         F.col("pos").cast("double").alias("pos"),
                         F.col("neg").cast("double").alias("neg"))


def all_reports(flagged: DataFrame, tz: str = "UTC", k: int = 10) -> dict[str, DataFrame]:
    """The nine reports of the job, keyed by their short names."""
    daily = sentiment_by_day(flagged, tz)
    by_title = sentiment_by_title(flagged)
    return {
        "overall": sentiment_overall(flagged),
        "day": daily,
        "state": sentiment_by_state(flagged),
        "title": by_title,
        "c_score": sentiment_by_comment_score(flagged),
        "s_score": sentiment_by_story_score(flagged),
        "month": sentiment_by_month(daily),
        "top_pos": top_titles(by_title, "pos", k),
        "top_neg": top_titles(by_title, "neg", k),
    }


def group_sizes(flagged: DataFrame) -> DataFrame:
    """(report, group_key, comments): corpus rows behind each group, keyed as in ``long_reports``."""
    day = epoch_to_day("created_utc")
    keys = {"overall": F.lit("all"), "day": F.date_format(day, "yyyy-MM-dd"), "month": F.date_format(day, "yyyy-MM"),
            "title": F.col("title"), "c_score": F.col("c_score"), "s_score": F.col("s_score")}
    sizes = [df.groupBy(F.lit(name).alias("report"), key.cast("string").alias("group_key")).agg(F.count("*").alias("comments"))
             for df, name, key in [(keep_state_flairs(flagged), "state", F.col("state")), *[(flagged, *item) for item in keys.items()]]]
    return reduce(DataFrame.unionByName, sizes)


def long_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The nine reports stacked into one table of (report, group_key, pos, neg)."""
    keys = {
        "overall": None,
        "day": F.date_format("day", "yyyy-MM-dd"),
        "state": F.col("state"),
        "title": F.col("title"),
        "c_score": F.col("c_score"),
        "s_score": F.col("s_score"),
        "month": F.format_string("%04d-%02d", F.col("year"), F.col("month")),
        "top_pos": F.col("title"),
        "top_neg": F.col("title"),
    }
    out = None
    for name, key in keys.items():
        rows = report_rows(name, reports[name], key)
        out = rows if out is None else out.unionByName(rows)
    return out
