"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``comments``,
``submissions``, ``comment_labels``, ``comment_dump`` and ``state_shapes`` (one
Parquet file each) and returns a DataFrame. Queries that write take a fresh
folder under the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schemas, session
from threadpulse.functions import scalar as sc
from threadpulse.functions import text as tx
from threadpulse.operators import aggregate as agg
from threadpulse.operators import model as ml
from threadpulse.operators import prepare as pr
from threadpulse.operators.tokenize import sanitize, with_terms
from threadpulse.plans import jobs
from threadpulse.sources.tables import read_labels, read_submissions, read_table, table_path


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return session.spread(read_table(spark, data_dir, "comments"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, table_path(data_dir, "comment_labels"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.attach_labels(_labels(spark, data_dir), _comments(spark, data_dir))


def _per_comment(spark: SparkSession, data_dir: str, result) -> DataFrame:
    return _comments(spark, data_dir).select("id", "retrieved_on", result.alias("result"))


# Sources and sinks ------------------------------------------------------------


def read_submissions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_submissions(spark, table_path(data_dir, "submissions"))


def read_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir)


def merge_comment_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated comments table: the newest crawl of every id."""
    out = session.fresh_path(spark, "comments-latest")
    pr.latest_versions(read_table(spark, data_dir, "comments")).write.parquet(out)
    return spark.read.schema(schemas.COMMENTS).parquet(out)


# Preparation -----------------------------------------------------------------

def project_inputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.project_inputs(read_table(spark, data_dir, "comments"))


def binarize_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.binarize_labels(_labels(spark, data_dir))


def drop_marked_comments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.drop_marked(read_table(spark, data_dir, "comments")).select("id", "retrieved_on", "body")


def keep_state_flairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "comments").select(
        "id", "retrieved_on", F.col("author_flair_text").alias("state"))
    return pr.keep_state_flairs(c, "state")


def attach_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.attach_labels(_labels(spark, data_dir), read_table(spark, data_dir, "comments"))


def validate_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.label_profile(_labels(spark, data_dir), read_table(spark, data_dir, "comments"))


def attach_submissions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.attach_submissions(read_table(spark, data_dir, "comments"),
                                 read_table(spark, data_dir, "submissions"))


def scoring_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.scoring_corpus(read_table(spark, data_dir, "comments"),
                             read_table(spark, data_dir, "submissions"))


def sample_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined corpus at the job's fraction (1.0, so every pair)."""
    c = read_table(spark, data_dir, "comments").select(
        F.col("id").alias("comment_id"), "retrieved_on", "link_id")
    pairs = pr.attach_stories(c, read_table(spark, data_dir, "submissions"))
    return pr.sample_corpus(pairs).select("comment_id", "retrieved_on", "title", "s_score")


def split_train_test_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.assign_half(_labelled(spark, data_dir)).select("id", "half")


def day_span_query(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = pr.scoring_corpus(read_table(spark, data_dir, "comments"),
                               read_table(spark, data_dir, "submissions"))
    days = corpus.select(sc.epoch_to_day("created_utc").alias("day"))
    return agg.day_span(agg.exclude_days(days))


# Scalar functions ------------------------------------------------------------

def strip_link_prefix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments").select(
        "id", "retrieved_on", "link_id", sc.strip_id_prefix("link_id").alias("story_id"))


def epoch_to_day_query(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return read_table(spark, data_dir, "comments").select(
        "id", "retrieved_on", "created_utc", sc.epoch_to_day("created_utc", tz).alias("day"))


def month_and_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    day = sc.epoch_to_day("created_utc")
    return read_table(spark, data_dir, "comments").select(
        "id", "retrieved_on", sc.month_of(day).alias("month"), sc.year_of(day).alias("year"))


# Tokenizer -------------------------------------------------------------------

def normalize_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_comment(spark, data_dir, tx.normalize_breaks("body"))


def strip_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_comment(spark, data_dir, tx.strip_links("body"))


def normalize_mentions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_comment(spark, data_dir, tx.normalize_mentions("body"))


def _empty_if_null(arr):
    return F.coalesce(arr, F.array().cast("array<string>"))


def split_words_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_comment(spark, data_dir, _empty_if_null(tx.split_words("body")))


def detach_punctuation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _comments(spark, data_dir).select("id", "retrieved_on", tx.split_words("body").alias("w"))
    return words.select("id", "retrieved_on", _empty_if_null(tx.detach_punctuation("w")).alias("result"))


def fold_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _comments(spark, data_dir).select("id", "retrieved_on", tx.split_words("body").alias("w"))
    detached = words.select("id", "retrieved_on", tx.detach_punctuation("w").alias("d"))
    return detached.select("id", "retrieved_on", _empty_if_null(tx.fold_tokens("d")).alias("result"))


def sanitize_comments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four sanitized strings of every comment body."""
    return sanitize(_comments(spark, data_dir), "body", keep=["id", "retrieved_on"])


def _rendered(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return sanitize_comments_query(spark, data_dir).select(
        "id", "retrieved_on", F.col(which).alias("result"))


def parsed_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rendered(spark, data_dir, "parsed")


def unigrams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rendered(spark, data_dir, "unigrams")


def bigrams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rendered(spark, data_dir, "bigrams")


def trigrams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rendered(spark, data_dir, "trigrams")


def term_bag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(_comments(spark, data_dir), "body", keep=["id", "retrieved_on"])


def labelled_training_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.training_table(_labelled(spark, data_dir))


# Vocabulary, vectors and models -----------------------------------------------

def fit_vocabulary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms and their labelled-row counts; an empty one is an error."""
    training = ml.training_table(_labelled(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = session.saved(ml.fit_vocabulary(training), "vocabulary")
    finally:
        training.unpersist()
    if vocab.isEmpty():
        raise ml.EmptyVocabularyError(
            f"no term occurs in at least {ml.MIN_DOCS} labelled comments")
    return vocab


# Largest vocabulary, in bytes of term text, that is broadcast to the row counts.
BROADCAST_VOCABULARY_BYTES = 64 * 1024 * 1024


def _vectorizer(training: DataFrame) -> CountVectorizerModel:
    """The vectorizer fitted on labelled rows, which are cached only while it is fitted."""
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ml.vocabulary_model(ml.fit_vocabulary(training))
    finally:
        training.unpersist()


def _long_vectors(vectors: DataFrame, keep: list[str], vectorizer: CountVectorizerModel) -> DataFrame:
    """One row per input row and vocabulary term in its ``features``, with the term's count.

    The vectorizer has counted the terms of each row, so nothing is shuffled to count them.
    Its vocabulary is on the driver and has at most ``MAX_TERMS`` terms: it is broadcast to
    name them when its text is small enough, and joined by shuffle otherwise.
    """
    terms = vectorizer.vocabulary
    names = vectors.sparkSession.createDataFrame(list(enumerate(terms)), "index int, term string")
    if sum(len(t.encode("utf-8")) for t in terms) <= BROADCAST_VOCABULARY_BYTES:
        names = F.broadcast(names)
    counts = vectors.select(*keep, F.unwrap_udt("features").alias("v")).select(
        *keep, F.explode(F.arrays_zip("v.indices", "v.values")).alias("t"))
    return (counts.select(*keep, F.col("t.indices").alias("index"), F.col("t.values").cast("long").alias("count"))
            .join(names, "index").select(*keep, "term", "count"))


def vectorize_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of labelled comments over the vocabulary, in long form."""
    training = ml.training_table(_labelled(spark, data_dir))
    vectorizer = _vectorizer(training)
    return _long_vectors(vectorizer.transform(training), ["id", "labeldjt"], vectorizer)


def _terms_to_score(comments: DataFrame) -> DataFrame:
    """Terms of the comments to score, before they are joined to stories: bodies aren't shuffled."""
    narrow = pr.drop_marked(comments).select(F.col("id").alias("comment_id"), "link_id", "body")
    return with_terms(narrow, "body", keep=["comment_id", "link_id"])


def corpus_term_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of every corpus comment over the labelled vocabulary."""
    comments = _comments(spark, data_dir)
    vectorizer = _vectorizer(ml.training_table(_labelled(spark, data_dir)))
    vectors = vectorizer.transform(_terms_to_score(comments)).select("comment_id", "link_id", "features")
    corpus = pr.attach_stories(vectors, read_table(spark, data_dir, "submissions"), hot_ids=pr.hot_story_ids(comments))
    return _long_vectors(corpus, ["comment_id"], vectorizer)


def _metrics_frame(spark: SparkSession, trained: ml.TrainedModels, cols: list[str], ddl: str) -> DataFrame:
    return spark.createDataFrame([tuple(m[c] for c in cols) for m in trained.metrics], ddl)


def train_classifiers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = ml.train_models(_labelled(spark, data_dir), cross_validation=False, with_train_auc=True)
    return _metrics_frame(spark, trained, ["polarity", "vocabulary_size", "train_rows", "train_auc"],
                          "polarity string, vocabulary_size bigint, train_rows bigint, train_auc double")


def cross_validate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = ml.train_models(_labelled(spark, data_dir), cross_validation=True)
    return _metrics_frame(spark, trained, ["polarity", "reg_param", "cv_auc"],
                          "polarity string, reg_param double, mean_auc double")


def evaluate_holdout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = ml.train_models(_labelled(spark, data_dir), cross_validation=False)
    return _metrics_frame(spark, trained, ["polarity", "test_rows", "holdout_auc"],
                          "polarity string, test_rows bigint, auc double")


def score_probabilities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = _comments(spark, data_dir)
    trained = ml.train_models(pr.attach_labels(_labels(spark, data_dir), comments),
                              cross_validation=False)
    scored = jobs.score_corpus(trained.model, comments, read_table(spark, data_dir, "submissions"))
    return scored.select("comment_id", "p_pos", "p_neg")


def threshold_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the corpus that each classifier flags at thresholds from 0.05 to 0.95."""
    return agg.threshold_sweep(score_probabilities_query(spark, data_dir), [f"{n / 100:.2f}" for n in range(5, 100, 5)])


def label_agreement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the job's cut-offs reproduce the hand labels of held-out comments."""
    labelled = _labelled(spark, data_dir)
    model = ml.train_models(labelled, cross_validation=False).model
    test = pr.assign_half(ml.training_table(labelled)).where("half = 'test'")
    return agg.label_agreement(ml.score(model, test, keep=["positive", "negative"]))


def corpus_losses_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.losses_by_month(read_table(spark, data_dir, "comments"), read_table(spark, data_dir, "submissions"))


def save_and_reload_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save vocabulary and classifiers together, reload, and compare scores."""
    inputs = jobs.load_inputs(spark, data_dir)
    trained = jobs.train(inputs["comments"], inputs["comment_labels"])
    path = ml.save_model(trained.model, session.fresh_path(spark, "sentiment-models"))
    reloaded = ml.load_model(path)
    scores = _terms_to_score(inputs["comments"]).select(
        "comment_id", "link_id", ml.probabilities(trained.model)("terms").alias("mem"), ml.probabilities(reloaded)("terms").alias("p"))
    rescored = scores.select("comment_id", "link_id", "p.p_pos", "p.p_neg", (F.col("p") == F.col("mem")).alias("same"))
    corpus = pr.attach_stories(rescored, inputs["submissions"], hot_ids=pr.hot_story_ids(inputs["comments"]))
    return corpus.select("comment_id", "p_pos", "p_neg", "same")


# Jobs ------------------------------------------------------------------------

def train_sentiment_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.train_sentiment_models(spark, data_dir)


def score_comments_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.score_comments_job(spark, data_dir)


def sentiment_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sentiment_report_job(spark, data_dir)


def daily_model_sentiment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_model_sentiment(spark, data_dir)
