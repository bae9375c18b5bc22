"""Vietnamese sentiment scoring based on a lexicon of weighted phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lodgelens.functions.text import WORD_CHARACTERS, compose, words
from lodgelens.operators.dictionary import MAX_INLINE_TERMS, Dictionary

# The built-in lexicon: ten positive and ten negative phrases with their weights.
BUILT_IN_LEXICON = {
    "tốt": 1.0,
    "tuyệt": 1.2,
    "tuyệt vời": 1.5,
    "đẹp": 0.8,
    "thuận tiện": 0.8,
    "ngon": 0.7,
    "rõ ràng": 0.5,
    "dễ chịu": 1.0,
    "thoải mái": 1.0,
    "thân thiện": 1.2,
    "tệ": -1.0,
    "kém": -0.8,
    "dở": -0.7,
    "bẩn": -1.2,
    "đắt": -0.8,
    "không tốt": -1.0,
    "tồi": -1.2,
    "ồn": -0.6,
    "chậm": -0.5,
    "không hài lòng": -1.0,
}

# The sum of weights at which a score reaches 1.
FULL_SCALE = 3.0


def _normalize_score(total: Column) -> Column:
    score = coalesce(total, lit(0.0)) / FULL_SCALE
    return F.round(greatest(lit(-1.0), least(lit(1.0), score)), 3)


def with_lexicon_score(
    df: DataFrame, text: Column | str, into: str = "score"
) -> DataFrame:
    """Score text with the built-in lexicon.

    A phrase counts once if it occurs as a substring, even inside a word, plus once per exact token
    match. As a result, 'không tốt' scores mildly positive. Stored scores depend on this rule;
    ``with_phrase_score`` is the stricter alternative.
    """
    phrase_scores = [
        _count_phrase_matches(phrase) * weight
        for phrase, weight in BUILT_IN_LEXICON.items()
    ]
    # A single chained sum would generate a method too large for the JVM to compile.
    total = aggregate(array(*phrase_scores), lit(0.0), lambda acc, x: acc + x)
    lowercased = df.withColumn("_lowered", lower(text))
    return lowercased.withColumn(into, _normalize_score(total)).drop("_lowered")


def _count_phrase_matches(phrase: str) -> Column:
    """Count matches without tokenizing. The regex only runs if the text contains the first word."""
    text, (first, *rest) = col("_lowered"), phrase.split()
    if rest:
        count = text.rlike(f"[^{WORD_CHARACTERS}]+".join([first, *rest])).cast("int")
    else:
        token_pattern = f"{first}(?<![{WORD_CHARACTERS}]{first})(?![{WORD_CHARACTERS}])"
        count = regexp_count(text, lit(token_pattern)) + 1
    return when(text.contains(first), count).otherwise(0)


def with_phrase_score(
    df: DataFrame,
    text: Column | str,
    lexicon: DataFrame,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Add ``match_count`` and ``score`` from a (phrase, weight) lexicon, matching whole words.

    Matches nested in a longer match are ignored. Candidate n-grams are only generated for the
    first words and lengths of lexicon phrases, so the cost is nearly independent of lexicon size.
    """
    phrase_words = split("phrase", " ")
    first_words = lexicon.groupBy(phrase_words[0].alias("word")).agg(
        sort_array(collect_set(size(phrase_words)), asc=False).alias("lengths")
    )
    lengths = Dictionary(first_words, col("word"), col("lengths"), max_inline_terms)
    weights = Dictionary(lexicon, col("phrase"), col("weight"), max_inline_terms)

    tokenized = df.withColumn("_words", words(compose(lower(text))))
    candidates = (
        lengths.look_up(tokenized, "_words", "_lengths")
        .withColumn("_spans", flatten(array_compact(transform("_lengths", _ngrams_at))))
        .withColumn("_phrases", col("_spans.phrase"))
    )
    with_totals = weights.look_up(candidates, "_phrases", "_weights").withColumn(
        "_tally", _tally()
    )
    return with_totals.select(
        *df.columns,
        col("_tally.matches").cast("bigint").alias("match_count"),
        _normalize_score(col("_tally.total")).alias("score"),
    )


def _ngrams_at(lengths: Column, start: Column) -> Column:
    """Return the n-grams of the given lengths that begin at ``start`` and fit within the text."""
    return transform(
        F.filter(lengths, lambda length: start + length <= size("_words")),
        lambda length: struct(
            (start + length).alias("end"),
            array_join(F.slice("_words", start + 1, length), " ").alias("phrase"),
        ),
    )


def _tally() -> Column:
    """Count the matches and sum their weights, skipping nested matches.

    Spans are ordered by start, longest first, so a nested span never ends after the last match.
    """

    def make_state(end: Column, match_count: Column, total: Column) -> Column:
        return struct(
            end.alias("end"), match_count.alias("matches"), total.alias("total")
        )

    def add_span(acc: Column, span: Column) -> Column:
        is_new_match = span["weight"].isNotNull() & (span["end"] > acc["end"])
        updated = make_state(
            span["end"], acc["matches"] + 1, acc["total"] + span["weight"]
        )
        return when(is_new_match, updated).otherwise(acc)

    spans = arrays_zip(col("_spans.end").alias("end"), col("_weights").alias("weight"))
    return aggregate(spans, make_state(lit(0), lit(0), lit(0.0)), add_span)
