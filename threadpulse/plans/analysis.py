"""Questions about the comments and the classifiers, beyond the job's nine reports.

Each function takes a session and the folder of input tables, and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import session
from threadpulse.functions.scalar import epoch_to_day, strip_id_prefix, vector_element
from threadpulse.operators import aggregate as agg
from threadpulse.operators import model as ml
from threadpulse.operators import prepare as pr
from threadpulse.operators.threads import reply_depths
from threadpulse.operators.tokenize import with_terms
from threadpulse.plans import jobs
from threadpulse.sources.tables import read_table


def _month(day: Column) -> tuple[Column, Column]:
    return F.year(day).alias("year"), F.month(day).alias("month")


def sentiment_by_reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of positive and negative comments by depth in the reply tree.

    The newest version of each comment counts, once, if the corpus rules keep it. Depth is NULL
    where the chain of parents doesn't end at a story. Comments that don't count still give
    their replies a depth.
    """
    inputs = jobs.load_inputs(spark, data_dir)
    comments = session.saved(pr.latest_versions(inputs["comments"]), "newest-comments")
    flagged = jobs.score_once(jobs.saved_or_trained(spark, data_dir), comments, inputs["submissions"])
    depths = reply_depths(comments.select("id", "parent_id")).withColumnRenamed("id", "comment_id")
    return flagged.join(depths, "comment_id", "left").groupBy("depth").agg(F.count("*").alias("comments"), *agg.shares())


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vocabulary term adds to the log-odds of either classifier."""
    inputs = jobs.load_inputs(spark, data_dir)
    trained = jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False)
    return spark.createDataFrame(trained.term_weights()).drop("position")


def vocabulary_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the wording of each month's corpus comments the labelled vocabulary knows."""
    inputs = jobs.load_inputs(spark, data_dir)
    training = ml.training_table(pr.attach_labels(inputs["comment_labels"], inputs["comments"]))
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectorizer = ml.vocabulary_model(ml.fit_vocabulary(training))
    finally:
        training.unpersist()
    narrow = pr.drop_marked(inputs["comments"]).select(F.col("id").alias("comment_id"), "link_id", "created_utc", "body")
    keep = ["comment_id", "link_id", "created_utc"]
    used = with_terms(narrow, "body", keep=keep).select(*keep, ml.term_use(vectorizer)("terms").alias("_use")).select(*keep, "_use.*")
    corpus = pr.attach_stories(used, inputs["submissions"], hot_ids=pr.hot_story_ids(inputs["comments"]))
    return corpus.groupBy(*_month(epoch_to_day("created_utc"))).agg(
        F.count("*").alias("comments"), F.sum("terms").alias("terms"), F.sum("known_terms").alias("known_terms"),
        F.try_divide(F.sum("known_terms"), F.sum("terms")).alias("coverage"),
        F.count_if(F.col("known_terms") == 0).alias("unknown_comments"))


# Numbers that could be features beside the terms.
FEATURE_SETS = {"terms": [], "terms+comment_score": ["c_score"], "terms+story_score": ["s_score"]}


def score_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of both classifiers with and without a score as one more feature.

    All feature sets share the rows (labelled comments with a story), the split and the
    vocabulary. The newest version of a story gives its score; a missing score counts as 0.
    """
    inputs = jobs.load_inputs(spark, data_dir)
    labelled = pr.attach_labels(inputs["comment_labels"], inputs["comments"], keep=("score",)).select(
        "id", "body", "labeldjt", strip_id_prefix("link_id").alias("story"), F.coalesce("score", F.lit(0)).alias("c_score"))
    rows = pr.binarize_labels(with_terms(labelled, "body", keep=["id", "labeldjt", "story", "c_score"])).persist(StorageLevel.MEMORY_AND_DISK)
    stories = pr.latest_versions(inputs["submissions"]).select(F.col("id").alias("story"), F.coalesce("score", F.lit(0)).alias("s_score"))
    vectors = None
    try:
        vectorizer = ml.vocabulary_model(ml.fit_vocabulary(rows))
        vectors = pr.assign_half(vectorizer.transform(rows.join(stories, "story"))).select(
            "half", "features", "c_score", "s_score", "positive", "negative")
        vectors = vectors.repartition(ml.partitions_for(rows.count(), spark.sparkContext.defaultParallelism)).persist(StorageLevel.MEMORY_AND_DISK)
        n = vectors.count()

        def quality(case: tuple[str, str]) -> tuple[str, str, float | None]:
            polarity, name = case
            numbers = VectorAssembler(inputCols=["features", *FEATURE_SETS[name]], outputCol="inputs").transform(vectors)
            train, test = (numbers.where(F.col("half") == half) for half in ("train", "test"))
            fitted = ml.classifier(polarity).setFeaturesCol("inputs").fit(train)
            scored = fitted.transform(test).select(vector_element(f"{ml.POLARITIES[polarity]}_probability", 1).alias("s"), polarity)
            return polarity, name, ml.area_under_roc(scored, "s", polarity)

        with ThreadPoolExecutor(max_workers=3) as pool:
            found = list(pool.map(quality, [(p, name) for p in ml.POLARITIES for name in FEATURE_SETS])) if n else [
                (p, name, None) for p in ml.POLARITIES for name in FEATURE_SETS]
    finally:
        rows.unpersist()
        if vectors is not None:
            vectors.unpersist()
    plain = {polarity: auc for polarity, name, auc in found if name == "terms"}
    return spark.createDataFrame(
        [(p, name, n, auc, None if auc is None or plain[p] is None else auc - plain[p]) for p, name, auc in found],
        "polarity string, feature_set string, labelled_rows long, auc double, gain double")


def explain_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms make a state's comments score higher or lower than the whole corpus.

    Counts are summed as vectors, one a state, so a corpus row is never split into its terms.
    """
    inputs = jobs.load_inputs(spark, data_dir)
    trained = jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False)
    narrow = pr.drop_marked(inputs["comments"]).select(
        F.col("id").alias("comment_id"), "link_id", F.col("author_flair_text").alias("state"), "body")
    vectors = trained.model.stages[0].transform(with_terms(narrow, "body", keep=["comment_id", "link_id", "state"]))
    corpus = pr.attach_stories(vectors.drop("terms"), inputs["submissions"], hot_ids=pr.hot_story_ids(inputs["comments"]))
    # Rows outside the states make up a group of their own; all groups together are the corpus.
    state = F.when(F.col("state").isin(pr.US_STATES), F.col("state"))
    sums = session.saved(corpus.groupBy(state.alias("state")).agg(
        F.count("*").alias("comments"), vector_to_array(Summarizer.sum(F.col("features"))).alias("uses")), "term-use-by-state")
    uses = sums.select("state", "comments", F.posexplode("uses").alias("position", "uses"))
    by_term = uses.groupBy("position").agg(
        (F.sum("uses") / F.sum("comments")).alias("corpus_use"),
        F.collect_list(F.struct("state", "comments", (F.col("uses") / F.col("comments")).alias("state_use"))).alias("states"))
    weights = spark.createDataFrame(trained.term_weights()).groupBy("position", "term").agg(
        *[F.max(F.when(F.col("polarity") == polarity, F.col("weight"))).alias(f"{prefix}_weight") for polarity, prefix in ml.POLARITIES.items()])
    # The saved sums are small files, but hold a number for every state and term: they must not be broadcast.
    compared = by_term.join(weights.hint("merge"), "position").select(
        "term", "corpus_use", "pos_weight", "neg_weight", F.inline("states")).where("state IS NOT NULL")
    more = F.col("state_use") - F.col("corpus_use")
    return compared.select("state", "term", "comments", "state_use", "corpus_use",
                           (more * F.col("pos_weight")).alias("pos_effect"), (more * F.col("neg_weight")).alias("neg_effect"))


def corrected_sentiment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall, monthly and state shares, corrected for the errors that held-out labels show.

    Of positive comments a share ``hit_rate`` is flagged, of others a share ``false_rate``. So the
    flagged share lies between the two, and where it lies gives the true share.
    """
    inputs = jobs.load_inputs(spark, data_dir)
    labelled = pr.attach_labels(inputs["comment_labels"], inputs["comments"])
    model = ml.train_models(labelled, cross_validation=False).model
    test = pr.assign_half(ml.training_table(labelled)).where("half = 'test'")
    judged = agg.apply_thresholds(ml.score(model, test, keep=["positive", "negative"]))
    rates = judged.agg(*[F.avg(F.when(F.col(label) == value, F.col(flag))).alias(f"{flag}_{name}")
                         for label, flag in ml.POLARITIES.items() for value, name in ((1, "hit"), (0, "false"))]).first()
    scored = session.saved(jobs.score_corpus(model, inputs["comments"], inputs["submissions"]).select(
        "created_utc", "state", "pos", "neg"), "flagged-corpus")
    cells = scored.groupBy(F.date_format(epoch_to_day("created_utc"), "yyyy-MM").alias("month"), "state").agg(
        F.count("*").alias("comments"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    reports = {"overall": F.lit("all"), "month": F.col("month"), "state": F.when(F.col("state").isin(pr.US_STATES), F.col("state"))}
    keys = cells.select("comments", "pos", "neg", F.explode(F.array(*[
        F.struct(F.lit(name).alias("report"), key.alias("group_key")) for name, key in reports.items()])).alias("g"))
    grouped = keys.where("g.group_key IS NOT NULL").groupBy("g.report", "g.group_key").agg(
        F.sum("comments").alias("comments"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    rows = grouped.select("report", "group_key", "comments", F.explode(F.array(*[F.struct(
        F.lit(polarity).alias("polarity"), (F.col(flag) / F.col("comments")).alias("flagged_share"),
        F.lit(rates[f"{flag}_hit"]).cast("double").alias("hit_rate"), F.lit(rates[f"{flag}_false"]).cast("double").alias("false_rate"))
        for polarity, flag in ml.POLARITIES.items()])).alias("r"))
    return rows.select("report", "group_key", "r.polarity", "comments", "r.flagged_share", "r.hit_rate", "r.false_rate").withColumn(
        "corrected_share", corrected_share(F.col("flagged_share"), F.col("hit_rate"), F.col("false_rate")))


def corrected_share(flagged: Column, hit: Column, false: Column) -> Column:
    """The true share behind a flagged one, in [0, 1]; NULL unless hits are more likely than false flags."""
    return F.when(hit > false, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (flagged - false) / (hit - false))))


def comments_to_label_next(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` unlabelled corpus comments closest to a cut-off of the classifiers.

    The newest version of each comment counts. Of comments with the same body only the one with
    the smallest id is listed, and none whose id has a label already.
    """
    inputs = jobs.load_inputs(spark, data_dir)
    model = jobs.train(inputs["comments"], inputs["comment_labels"], cross_validation=False).model
    labelled = inputs["comment_labels"].select(F.col("Input_id").alias("id"))
    newest = pr.with_story(pr.drop_marked(pr.latest_versions(inputs["comments"])), inputs["submissions"])
    distinct = newest.join(labelled, "id", "left_anti").groupBy("body").agg(F.min("id").alias("id"))
    scored = ml.score(model, with_terms(distinct, "body", keep=["id", "body"]))
    distance = F.least(F.abs(F.col("p_pos") - agg.POS_THRESHOLD), F.abs(F.col("p_neg") - agg.NEG_THRESHOLD))
    listed = scored.withColumn("distance", distance).orderBy("distance", "id").limit(n)
    # At most n rows, so one task may number them.
    return listed.select(F.expr("CAST(row_number() OVER (ORDER BY distance, id) AS INT)").alias("rank"), "id", "body", "p_pos", "p_neg", "distance")
