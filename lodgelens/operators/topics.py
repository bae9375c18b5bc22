"""Topic modelling for short texts with a mixture of unigrams (Nigam et al., 2000).

Each text is assumed to have a single topic, which suits reviews. Topics are modelled per language,
as they would otherwise just separate the languages. All languages are fitted together, with one
scan per expectation-maximisation (EM) iteration. Texts with the same terms form one weighted row.

Terms have the form 'language:word'. Every text also contains the empty word as a sentinel, so the
counts for that term are document counts.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    get,
    lit,
    log,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from lodgelens.operators.dictionary import Dictionary
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_per_group, with_running_weight
from lodgelens.staging import stage

_SMOOTHING = 0.05
_WORDS_PER_LABEL = 5


class TopicFitResult(NamedTuple):
    """EM fit result. ``model`` holds each term's ``counts``: expected document counts by topic."""

    model: DataFrame
    converged: bool
    passes: int
    last_gain: float


def _language_of_term() -> Column:
    return substring_index("term", ":", 1)


def _word_of_term() -> Column:
    return substring_index("term", ":", -1)


def fit_topics(
    texts: DataFrame, topics: int, tolerance: float, most_passes: int
) -> TopicFitResult:
    """Run EM on ``terms`` until the relative log-likelihood gain falls below ``tolerance``."""
    model = _initialize_model(texts, topics)
    log_likelihood = -math.inf
    distinct_texts = stage(
        texts.groupBy(sort_array("terms").alias("terms")).count()
    ).frame
    weight = col("count")
    counts = array(
        *(F.sum(col("memberships")[topic] * weight) for topic in range(topics))
    )
    total_agg = F.sum(when(_word_of_term() == "", col("likelihood")))
    for iteration in range(1, max(most_passes, 1) + 1):
        assigned = _with_memberships(distinct_texts, model, topics).withColumn(
            "term", explode("terms")
        )
        aggs = counts.alias("counts"), F.sum(col("likelihood") * weight).alias(
            "likelihood"
        )
        staged = stage(
            assigned.groupBy("term").agg(*aggs), total=coalesce(total_agg, lit(0.0))
        )
        model = staged.frame.drop("likelihood")
        total = staged.figures["total"]
        gain = min((total - log_likelihood) / max(-total, 1), 1)
        log_likelihood = total
        if gain < tolerance:
            break
    return TopicFitResult(model, gain < tolerance, iteration, gain)


def _initialize_model(texts: DataFrame, topics: int) -> DataFrame:
    """Seed the model by assigning each language's words to topics round-robin, by frequency."""
    term_counts = texts.select(explode("terms").alias("term")).groupBy("term").count()
    by_language = term_counts.withColumn("language", _language_of_term())
    ranked = with_running_weight(
        by_language, ["language"], [desc("count"), "term"], lit(1)
    )
    initial_counts = (
        ((col("weight_before") % topics == topic) | (_word_of_term() == "")).cast(
            "double"
        )
        for topic in range(topics)
    )
    return ranked.select("term", array(*initial_counts).alias("counts"))


def with_topic(texts: DataFrame, model: DataFrame, topics: int) -> DataFrame:
    """Add each text's most likely ``topic`` (1-based), or null if it has only the empty word."""
    best_topic = array_position("memberships", array_max("memberships")).cast("int")
    topic = when(size("terms") > 1, best_topic)
    return _with_memberships(texts, model, topics).select(
        *texts.columns, topic.alias("topic")
    )


def build_topic_labels(model: DataFrame) -> DataFrame:
    """Return the top ``topic_words`` per language and topic. A word labels only its main topic."""
    words = model.filter(_word_of_term() != "").select(
        _language_of_term().alias("language"),
        _word_of_term().alias("word"),
        array_position("counts", array_max("counts")).cast("int").alias("topic"),
        array_max("counts").alias("texts"),
    )
    keys = ["language", "topic"]
    top_words = top_per_group(words, keys, [desc("texts"), "word"], _WORDS_PER_LABEL)
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy(*keys).agg(
        array_join(sorted_words, ", ").alias("topic_words")
    )


def _with_memberships(texts: DataFrame, model: DataFrame, topics: int) -> DataFrame:
    """Add each text's log ``likelihood`` and ``memberships`` (posterior topic probabilities)."""
    log_weights = Dictionary(
        _with_log_weights(model, topics), col("term"), col("log_weights")
    )
    log_joint = col("_evidence")
    odds = col("_odds")
    memberships = transform(odds, lambda x: x / col("_total"))
    return (
        log_weights.look_up(texts, "terms", "_log_weights")
        .withColumn("_evidence", _elementwise_sum(col("_log_weights")))
        .withColumn(
            "_odds", transform(log_joint, lambda x: exp(x - array_max(log_joint)))
        )
        .withColumn("_total", aggregate(odds, lit(0.0), lambda acc, x: acc + x))
        .withColumn("likelihood", array_max(log_joint) + log("_total"))
        .select(*texts.columns, memberships.alias("memberships"), "likelihood")
    )


def _elementwise_sum(arrays: Column) -> Column:
    first = get(arrays, 0)
    rest = F.slice(arrays, lit(2), size(arrays))
    return aggregate(rest, first, lambda xs, ys: zip_with(xs, ys, lambda x, y: x + y))


def _with_log_weights(model: DataFrame, topics: int) -> DataFrame:
    """Add each word's log probability per topic, or the log topic priors for the empty word."""
    smoothed = model.select(
        "term",
        transform("counts", lambda count: count + _SMOOTHING).alias("counts"),
        _language_of_term().alias("language"),
        (_word_of_term() != "").alias("is_word"),
    )
    topic_sums = [F.sum(col("counts")[topic]) for topic in range(topics)]
    totals = when(col("is_word"), array(*topic_sums)).otherwise(
        array_repeat(sum(topic_sums), topics)
    )
    keys = ["language", "is_word"]
    with_totals = lookup_join(
        smoothed, smoothed.groupBy(keys).agg(totals.alias("totals")), keys
    )
    log_probs = zip_with("counts", "totals", lambda count, total: log(count / total))
    return with_totals.withColumn("log_weights", log_probs)
