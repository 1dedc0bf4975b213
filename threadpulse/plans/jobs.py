"""The sentiment jobs: train, score, report, and incremental rescoring.

Data flow of the full job::

    labels ─ join ─ comments ─ terms ─ vocabulary ─ vectors ─ split ─ 2 classifiers
                                                                          │
    comments ─ drop marked ─ terms ─ vectors ─ probabilities ─ flags ─────┘
                                                   │
                              join stories ─ scored table ─ nine reports ─ CSV

Comments are scored *before* they are joined to their stories, so the join
shuffles narrow rows (ids, keys and flags) instead of comment bodies, and every
comment is tokenized once however many story versions it matches. The scored
table is written once and all reports read it, so the corpus is tokenized and
scored a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import session
from threadpulse.operators import aggregate as agg
from threadpulse.operators import model as ml
from threadpulse.operators.prepare import attach_labels, attach_stories, drop_marked, hot_story_ids, latest_versions, with_story
from threadpulse.operators.tokenize import with_terms
from threadpulse.sources import models as mv
from threadpulse.sources import reports as rp
from threadpulse.sources.tables import read_comments, read_labels, read_submissions, read_table

SCORED_COLUMNS = ["comment_id", "link_id", "state", "created_utc", "title", "c_score",
                  "s_score", "pos", "neg"]


def load_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Comments, stories and labels with their declared schemas."""
    return {
        "comments": session.spread(read_table(spark, data_dir, "comments")),
        "submissions": read_table(spark, data_dir, "submissions"),
        "comment_labels": read_labels(spark, f"{data_dir.rstrip('/')}/comment_labels.parquet"),
    }


def load_delivered(spark: SparkSession, comments: str, submissions: str, labels: str) -> dict[str, DataFrame]:
    """The same inputs from files as delivered: comments and stories as JSON lines (plain
    or compressed), labels as CSV with a header.

    The files are unpacked and parsed once, into columns under the work folder, since a job reads
    its inputs several times."""
    return {
        "comments": session.spread(session.saved(read_comments(spark, comments, "json"), "delivered-comments")),
        "submissions": session.saved(read_submissions(spark, submissions, "json"), "delivered-submissions"),
        "comment_labels": session.saved(read_labels(spark, labels, "csv"), "delivered-labels"),
    }


def train(comments: DataFrame, labels: DataFrame, cross_validation: bool = True, **settings) -> ml.TrainedModels:
    """Both classifiers from the labelled comments; ``settings`` as for ``train_models``,
    such as ``grid`` (regularization values to choose from) and ``max_terms``."""
    return ml.train_models(attach_labels(labels, comments), cross_validation=cross_validation, **settings)


def score_corpus(model, comments: DataFrame, submissions: DataFrame, keep: tuple[str, ...] = (),
                 thresholds: tuple[float, float] = (agg.POS_THRESHOLD, agg.NEG_THRESHOLD)) -> DataFrame:
    """Corpus rows with probabilities and flags, one per comment-story pair.

    Stories holding more than 1% of the comments are joined salted (see
    ``attach_stories``); finding them reads only the ``link_id`` column. ``keep`` names
    further comment columns to carry along. ``thresholds`` are the cut-offs on the positive
    and the negative probability.
    """
    narrow = drop_marked(comments).select(
        F.col("id").alias("comment_id"), "link_id", F.col("author_flair_text").alias("state"),
        "created_utc", F.col("score").alias("c_score"), "body", *keep)
    probabilities = ml.score(model, with_terms(narrow, "body", keep=[
        "comment_id", "link_id", "state", "created_utc", "c_score", *keep]))
    flagged = agg.apply_thresholds(probabilities, *thresholds)
    hot = hot_story_ids(comments)
    return attach_stories(flagged, submissions, hot_ids=hot).select(*SCORED_COLUMNS, "p_pos", "p_neg", *keep)


def score_once(model, comments: DataFrame, submissions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(comment_id, created_utc, pos, neg) of the comments that the corpus rules keep.

    Unlike ``score_corpus``, a comment has one row however often its story repeats. ``keep`` names
    further comment columns to carry along."""
    narrow = drop_marked(comments).select(F.col("id").alias("comment_id"), "link_id", "created_utc", "body", *keep)
    probabilities = ml.score(model, with_terms(narrow, "body", keep=["comment_id", "link_id", "created_utc", *keep]))
    return with_story(agg.apply_thresholds(probabilities), submissions).select("comment_id", "created_utc", "pos", "neg", *keep)


def models_path(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained from ``data_dir`` are kept by default."""
    return session.stable_path(spark, "sentiment-models", data_dir)


def train_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> ml.TrainedModels:
    inputs = load_inputs(spark, data_dir)
    trained = train(inputs["comments"], inputs["comment_labels"])
    fitted = max(m["train_rows"] for m in trained.metrics)
    mv.save_version(spark, trained.model, model_path or models_path(spark, data_dir), fitted)
    return trained


def train_sentiment_models(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and save the vocabulary and both classifiers; report what was measured.

    One row per polarity: vocabulary_size, train_rows, test_rows, cv_auc (mean
    five-fold AUC on the train half) and holdout_auc (AUC on the test half).
    """
    trained = train_and_save(spark, data_dir, model_path)
    rows = [(m["polarity"], m["vocabulary_size"], m["train_rows"], m["test_rows"],
             m["cv_auc"], m["holdout_auc"]) for m in trained.metrics]
    return spark.createDataFrame(rows, "polarity string, vocabulary_size bigint, train_rows bigint, "
                                       "test_rows bigint, cv_auc double, holdout_auc double")


def saved_or_trained(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """Load the saved models, training and saving them first if there are none.

    Only a missing folder leads to training: models that can't be read, or of which no version is
    complete, are an error."""
    path = model_path or models_path(spark, data_dir)
    if session.path_exists(spark, path):
        return mv.load_version(spark, path)[0]
    return train_and_save(spark, data_dir, path).model


def score_comments_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Score every corpus comment with the saved models and write the flagged table."""
    inputs = load_inputs(spark, data_dir)
    model = saved_or_trained(spark, data_dir, model_path)
    out = out_path or session.fresh_path(spark, "scored-comments")
    scored = score_corpus(model, inputs["comments"], inputs["submissions"]).select(*SCORED_COLUMNS)
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_reports(reports: dict[str, DataFrame], folder: str, single_file: bool = True) -> dict[str, str]:
    """Write each report as headerless CSV, by default a single file; fail if a folder exists."""
    written = {}
    for name, report in reports.items():
        written[name] = rp.write_report(report, f"{folder.rstrip('/')}/{name}", single_file)
    return written


def sentiment_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """The whole job over the tables in ``data_dir``; ``settings`` as for ``report_sentiment``."""
    out = out_dir or session.fresh_path(spark, "sentiment-reports")
    return report_sentiment(spark, load_inputs(spark, data_dir), out, **settings)


def report_sentiment(spark: SparkSession, inputs: dict[str, DataFrame], out: str,
                     thresholds: tuple[float, float] = (agg.POS_THRESHOLD, agg.NEG_THRESHOLD),
                     single_file: bool = True, **training) -> DataFrame:
    """Train, save, score the corpus once, and write the nine reports under ``out``.

    ``inputs`` come from ``load_inputs`` or ``load_delivered``; ``training`` are settings of
    ``train``. Returns the reports stacked as (report, group_key, pos, neg).
    """
    trained = train(inputs["comments"], inputs["comment_labels"], **training)
    ml.save_model(trained.model, f"{out}/models")
    scored_path = f"{out}/scored"
    (score_corpus(trained.model, inputs["comments"], inputs["submissions"], thresholds=thresholds)
     .select(*SCORED_COLUMNS).write.mode("errorifexists").parquet(scored_path))
    scored = spark.read.parquet(scored_path)
    # Kept while they are written, so that each grouping runs once.
    reports = {name: report.persist() for name, report in agg.all_reports(scored).items()}
    try:
        write_reports(reports, f"{out}/reports", single_file)
        agg.long_reports(reports).write.mode("errorifexists").parquet(f"{out}/all")
    finally:
        for report in reports.values():
            report.unpersist()
    return spark.read.parquet(f"{out}/all")


def report_with_sizes(spark: SparkSession, inputs: dict[str, DataFrame], out: str, **settings) -> DataFrame:
    """``report_sentiment``, without its lists of top titles and with ``comments``: each group's corpus rows."""
    reports = report_sentiment(spark, inputs, out, **settings)
    sizes = agg.group_sizes(spark.read.parquet(f"{out}/scored"))
    same = (reports["report"] == sizes["report"]) & reports["group_key"].eqNullSafe(sizes["group_key"])
    return reports.join(sizes, same).select(reports["report"], reports["group_key"], "comments", "pos", "neg")


def daily_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive and negative comments per day, from freshly fitted models.

    The smallest end-to-end run: labels, terms, vocabulary, both classifiers
    (no cross-validation), scoring, flags and the daily report.
    """
    inputs = load_inputs(spark, data_dir)
    trained = train(inputs["comments"], inputs["comment_labels"], cross_validation=False)
    scored = score_corpus(trained.model, inputs["comments"], inputs["submissions"])
    return agg.sentiment_by_day(scored)


def upsert_scored_comments(spark: SparkSession, model, stored: DataFrame | None, changed_comments: DataFrame,
                           submissions: DataFrame, out_path: str) -> DataFrame:
    """Rescore changed comments and merge them into the stored scored table by id.

    ``stored`` has the scored columns and ``retrieved_on``, when the scored version was crawled;
    None starts a table. Of each changed comment, the newest version is scored if it is newer than
    what is stored, and replaces it. A version that the corpus rules drop leaves a mark: a row with
    its id and time, and NULL for the rest (see ``scored_rows``). So late arrivals of old versions
    and repeated merges change nothing, in whatever order comments arrive. Other rows stay. The
    merged table is written as a new version at ``out_path`` and returned, read back.
    """
    newer = latest_versions(changed_comments)
    if stored is not None:
        known = stored.groupBy("comment_id").agg(F.max("retrieved_on").alias("known"))
        newer = newer.join(known, F.col("id") == F.col("comment_id"), "left").where(
            "known IS NULL OR retrieved_on > known").select(*changed_comments.columns)
    newer = session.saved(newer, "newer-comments")  # read several times below, and bodies are shuffled to find them
    merged = score_corpus(model, newer, submissions, keep=("retrieved_on",)).select(*SCORED_COLUMNS, "retrieved_on")
    counted = with_story(drop_marked(newer), submissions).select("id")
    marks = newer.join(counted, "id", "left_anti").select(F.col("id").alias("comment_id"), "retrieved_on")
    merged = merged.unionByName(marks, allowMissingColumns=True)
    if stored is not None:
        kept = stored.join(newer.select(F.col("id").alias("comment_id")), "comment_id", "left_anti")
        merged = kept.select(*merged.columns).unionByName(merged)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def scored_rows(stored: DataFrame) -> DataFrame:
    """The scored table without the marks of dropped versions."""
    return stored.where("pos IS NOT NULL")
