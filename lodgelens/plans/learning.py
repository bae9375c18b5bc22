"""Lexicon-free text models: sentiment classification and complaint topic modelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from lodgelens.functions.labels import is_negative, is_rated_high, is_rated_low
from lodgelens.functions.language import primary_code, two_letter_code
from lodgelens.functions.measures import share_of_group
from lodgelens.operators import subjects
from lodgelens.operators import topics as mixture
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.partitioning import repartition_small_scan
from lodgelens.operators.sentiment.learned import learn_term_weights, with_learned_score
from lodgelens.plans.languages import DEFAULT_TEST_FROM
from lodgelens.sources.warehouse import UnfinishedJob, Warehouse
from lodgelens.staging import stage

UNKNOWN_LANGUAGE = "und"

_SCORE_BINS = 1_000


def sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = DEFAULT_TEST_FROM,
    retrain: bool = True,
) -> DataFrame:
    """Train a sentiment model on star ratings and write each text's score to ``model_scores``.

    The ``sentiment_model`` table stores a weight for each informative unigram and bigram. Training
    uses reviews created before ``test_from``, labelling 4-5 stars as positive and 1-2 stars as
    negative. The job reports per-language ROC AUC on the later reviews. If ``retrain`` is False,
    the saved model is used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    texts = warehouse.read("hotel_reviews").filter(isnotnull("text"))
    texts = repartition_small_scan(
        texts.select("review_id", "created_date", "rating", "text", "language")
    )
    is_labelled = is_rated_high() | is_rated_low()
    is_held_out = col("created_date") >= test_from

    model = warehouse.table("sentiment_model")
    if retrain:
        train_df = texts.filter(is_labelled & ~is_held_out)
        model.replace(learn_term_weights(train_df, is_rated_high()))
    scores = with_learned_score(texts, model.read(), "model_score")
    predictions = warehouse.table("model_scores").replace(scores).frame

    test_df = predictions.filter(is_labelled & is_held_out).withColumn(
        "positive", is_rated_high()
    )
    eval_metrics = {
        row.language: row.quality.asDict()
        for row in _compute_roc_auc(test_df).collect()
    }
    warehouse.report("sentiment_model", by_language=eval_metrics)
    return predictions.drop("language")


def _compute_roc_auc(test_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per two-letter language code from a histogram of the scores."""
    language = coalesce(two_letter_code("language"), lit(UNKNOWN_LANGUAGE)).alias(
        "language"
    )
    bins = test_df.groupBy(
        language, floor(col("model_score") * _SCORE_BINS).alias("bin")
    ).agg(
        count_if("positive").alias("positives"),
        count_if(~col("positive")).alias("negatives"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("language").orderBy("bin")
    )
    concordant_pairs = col("positives") * (cumulative_negatives - col("negatives") / 2)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    eval_metrics = struct(
        positives.alias("positive_rows"),
        negatives.alias("negative_rows"),
        try_divide(F.sum("pairs_won"), positives.cast("double") * negatives).alias(
            "auc"
        ),
    )
    return (
        bins.withColumn("pairs_won", concordant_pairs)
        .groupBy("language")
        .agg(eval_metrics.alias("quality"))
    )


def complaint_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: int = 6,
    tolerance: float = 0.001,
    most_passes: int = 100,
) -> DataFrame:
    """Fit a topic model on negative reviews and return each hotel's topic distribution.

    A review is negative if it has 1-2 stars or a negative score. Its subjects are the targets of
    its complaint words, and co-occurring subjects are grouped into at most ``topics`` topics per
    language. The model is written to ``complaint_topic_words``. The job reports convergence
    statistics and fails if the fit does not reach ``tolerance`` within ``most_passes`` iterations.

    Returns one row per hotel, language and topic, with the topic's top words and negative review
    count. Reviews that mention no complaint have no topic.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_complaint = coalesce(is_rated_low() | is_negative(), lit(False))
    language = coalesce(primary_code("language"), lit(UNKNOWN_LANGUAGE))
    reviews = (
        warehouse.read("hotel_reviews")
        .filter(isnotnull("text"))
        .select(
            "hotel_id",
            language.alias("language"),
            is_complaint.alias("complains"),
            "text",
        )
    )
    texts = repartition_small_scan(reviews)

    word_roles = subjects.classify_word_roles(texts, col("complains"))
    terms = array_append("subjects", subjects.term(lit(""))).alias("terms")
    complaints = subjects.with_subjects(texts.filter("complains"), word_roles)
    complaints = stage(complaints.select("hotel_id", "language", terms)).frame
    fit = mixture.fit_topics(complaints, topics, tolerance, most_passes)
    warehouse.report(
        "complaint_topics",
        converged=fit.converged,
        passes=fit.passes,
        last_gain=fit.last_gain,
    )
    if not fit.converged:
        raise UnfinishedJob(f"the topics haven't settled in {fit.passes} passes")
    model = warehouse.table("complaint_topic_words").replace(fit.model).frame

    topic_counts = (
        mixture.with_topic(complaints.filter(isnotnull("hotel_id")), model, topics)
        .groupBy("hotel_id", "language", "topic")
        .agg(count("*").alias("review_count"))
    )
    labelled = lookup_join(
        topic_counts, mixture.build_topic_labels(model), ["language", "topic"]
    )
    share = share_of_group("review_count", "hotel_id")
    return labelled.select(
        "hotel_id", "language", "topic", "topic_words", "review_count", share
    )
