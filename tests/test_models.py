"""Test the models against held-out rows, synthetic data and exact solutions."""

import random
import re
import string
import unicodedata
from datetime import date

import numpy as np
import pandas as pd
import pytest

from lodgelens.functions.language import COUNTRY_LABELS
from lodgelens.plans import languages, learning, scorers_sql
from lodgelens.plans.opinions import reviewer_adjusted_ratings
from lodgelens.plans.origins import country_stats
from lodgelens.plans.shared_sql import LANGUAGE_GROUP, words
from lodgelens.plans.vocabulary import lexicon_suggestions
from lodgelens.sources.warehouse import UnfinishedJob, Warehouse
from tests.support import assert_same_rows, query_duckdb, sample_dir, tuples

EARLY, LATE = date(2024, 6, 1), date(2025, 6, 1)


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def held_out(pdf):
    return pdf[pdf["created_date"].fillna(EARLY) >= languages.DEFAULT_TEST_FROM]


def test_language_detection_accuracy_on_held_out_reviews(spark, data_dir, out):
    result = languages.language_detect(spark, data_dir, out)
    inputs = query_duckdb(
        data_dir, "SELECT review_id, language, created_date, text FROM hotel_reviews"
    )
    assert_same_rows(result.drop("detected_language"), inputs)

    pdf = held_out(to_pandas(result)).assign(
        code=lambda df: df["language"].str.strip().str.lower()
    )
    test_pdf = pdf[
        pdf["code"].str.fullmatch("[a-z]{2}", na=False) & (pdf["text"].str.len() >= 40)
    ]
    is_correct = test_pdf["detected_language"] == test_pdf["code"]
    by_code = is_correct.groupby(test_pdf["code"]).agg(
        test_rows="size", accuracy="mean"
    )
    assert (
        is_correct.mean() > 0.97
        and by_code.query("test_rows >= 20")["accuracy"].min() > 0.85
    )
    reported = Warehouse(spark, data_dir, out).last_report("language_detect")[
        "by_language"
    ]
    pd.testing.assert_frame_equal(
        pd.DataFrame.from_dict(reported, "index"), by_code, check_names=False
    )


def test_detector_trains_only_on_reviews_before_cutoff_and_is_reusable(
    spark, given, out
):
    def detect_languages(rows, **options):
        reviews = [
            {"language": code, "text": text, "created_date": day}
            for code, text, day in rows
        ]
        result = languages.language_detect(
            spark, given(hotel_reviews=reviews), out, **options
        )
        return {row.text: row.detected_language for row in result.collect()}

    labelled_rows = [
        ("vi", "phòng rất đẹp", EARLY),
        (" RU", "хороший номер", EARLY),
        ("uk", "номер", LATE),
    ]
    assert list(
        map(detect_languages(labelled_rows).get, ["phòng rất đẹp", "номер"])
    ) == ["vi", "ru"]
    expected = {
        unicodedata.normalize("NFD", "RẤT ĐẸP"): "vi",
        "хорошо": "ru",
        "10/10": "en",
        None: "en",
    }
    assert (
        detect_languages([(None, text, None) for text in expected], retrain=False)
        == expected
    )


def test_detected_vietnamese_is_routed_to_lexicon_scorer(spark, data_dir):
    def is_vietnamese(text):
        normalized = unicodedata.normalize("NFC", text.lower())
        return len(re.findall("[ăđơưẠ-ỹ]", normalized)) > 0.05 * len(normalized)

    result = languages.score_reviews_detected(spark, data_dir)
    pdf = to_pandas(result)
    long_reviews = pdf[pdf["text"].str.len() >= 40]
    lexicon_share = (
        (long_reviews["route"] == "lexicon")
        .groupby(long_reviews["text"].map(is_vietnamese))
        .mean()
    )
    assert lexicon_share[True] > 0.97 and lexicon_share[False] < 0.01

    scorable_filter = "review_id IS NOT NULL AND text IS NOT NULL"
    other_language_source = (
        f"hotel_reviews WHERE {scorable_filter} AND {LANGUAGE_GROUP} = 'other'"
    )
    both_scores_sql = f"""
        WITH {scorers_sql.numbered_texts_cte(other_language_source)}
        SELECT review_id, text, vi.score AS lexicon, en.score AS compound FROM texts
        JOIN ({scorers_sql.LEXICON_SCORE_BY_ROW}) vi USING (n)
        JOIN ({scorers_sql.COMPOUND_SCORE_BY_ROW}) en USING (n)"""
    route_by_text = dict(zip(pdf["text"], pdf["route"]))
    expected = [
        (
            row["review_id"],
            row["text"],
            route_by_text[row["text"]],
            row[route_by_text[row["text"]]],
        )
        for row in query_duckdb(data_dir, both_scores_sql).to_pylist()
    ]
    assert tuples(result) == sorted(expected)


def test_inferred_origins_agree_with_regional_codes(spark, data_dir, out):
    pdf = to_pandas(languages.infer_missing_origins(spark, data_dir, out))
    codes = pdf["language"].str.strip().str.lower()
    expected_labels = codes.str.extract("^([a-z]{2})[-_]")[0].map(COUNTRY_LABELS)
    test_mask = expected_labels.notna() & (pdf["text"].str.len() >= 40)
    assert (
        test_mask.sum() > 50
        and (pdf["country_label"] == expected_labels)[test_mask].mean() > 0.97
    )

    counts_df = Warehouse(spark, data_dir, out).read("hotel_country_stats_inferred")
    declared_df = counts_df.where("declared_count > 0").drop("inferred_count")
    assert tuples(declared_df) == tuples(country_stats(spark, data_dir))
    assert to_pandas(counts_df)["inferred_count"].sum() == len(pdf)


def compute_auc(pdf):
    positive, negative = (
        pdf["model_score"][pdf["rating"].isin(ratings)].to_numpy()
        for ratings in ((4, 5), (1, 2))
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_sentiment_model_auc_on_held_out_reviews(spark, data_dir, out):
    pdf = to_pandas(learning.sentiment_model(spark, data_dir, out))
    assert pdf["model_score"].between(-1, 1).all()
    assert pdf.groupby("text")["model_score"].nunique().max() == 1
    assert compute_auc(held_out(pdf)) > 0.85

    warehouse = Warehouse(spark, data_dir, out)
    stored_pdf = held_out(to_pandas(warehouse.read("model_scores")))
    english_pdf = stored_pdf[stored_pdf["language"].str.strip().str.lower() == "en"]
    reported_auc = warehouse.last_report("sentiment_model")["by_language"]["en"]["auc"]
    assert reported_auc == pytest.approx(compute_auc(english_pdf), abs=0.005)


def test_learned_word_weights_agree_with_lexicon(spark, data_dir, out):
    result = lexicon_suggestions(spark, data_dir, out, suggestions=10)
    frequent_tokens_sql = f"""
        SELECT token, count(*) AS review_count
        FROM (
            SELECT unnest(list_distinct({words("text")})) AS token FROM hotel_reviews
            WHERE rating BETWEEN 1 AND 5 AND {LANGUAGE_GROUP} = 'en')
        GROUP BY token HAVING review_count >= 30"""
    assert_same_rows(
        result.select("token", "review_count"),
        query_duckdb(data_dir, frequent_tokens_sql),
    )
    known_terms = to_pandas(result).dropna()
    assert (
        len(known_terms) > 20
        and (known_terms["learned_weight"] * known_terms["lexicon_weight"] > 0).mean()
        > 0.9
    )

    warehouse = Warehouse(spark, data_dir, out)
    suggested_tokens = {
        row.token for row in warehouse.read("lexicon_suggestions").collect()
    }
    assert len(suggested_tokens) == 10
    assert suggested_tokens.isdisjoint(
        row.term for row in warehouse.read("english_lexicon").collect()
    )


def test_synthetic_complaint_topics_are_recovered_per_language(spark, given):
    topic_vocabularies = {
        ("noisy", "en"): "noise loud traffic karaoke sleepless",
        ("filthy", "en"): "dirty stains mould hair smell",
        ("unkind", "en"): "rude ignored shouted unhelpful arrogant",
        ("bruyant", "fr"): "bruit vacarme klaxons travaux insomnie",
        ("sale", "fr"): "taches poussière cafards moisi odeur",
    }
    rng, reviews = random.Random(6), []
    for (hotel, language), vocabulary in topic_vocabularies.items():
        review = {"hotel_id": hotel, "language": language}
        for _ in range(60):
            complaint = " ".join(rng.sample(vocabulary.split(), 3))
            reviews.append(review | {"rating": 1, "text": f"the hotel {complaint}"})
            reviews.append(review | {"rating": 5, "text": "the hotel"})
    reviews.append(
        {
            "hotel_id": "vague",
            "language": "en",
            "sentiment_score": -0.9,
            "text": "the hotel",
        }
    )

    topics_pdf = to_pandas(
        learning.complaint_topics(spark, given(hotel_reviews=reviews))
    )
    assert topics_pdf.groupby("hotel_id")["share"].sum().to_numpy() == pytest.approx(1)
    assert topics_pdf.query("hotel_id == 'vague'")["topic"].isna().tolist() == [True]
    assert topics_pdf.groupby(["language", "topic"])["hotel_id"].nunique().max() == 1
    for row in topics_pdf.dropna().itertuples():
        assert set(row.topic_words.split(", ")) <= set(
            topic_vocabularies[row.hotel_id, row.language].split()
        )


def test_topic_words_are_subjects_shared_by_positive_and_negative_reviews(spark, given):
    subjects = {
        "a": "bed mattress pillow",
        "b": "breakfast coffee eggs",
        "c": "staff porter maid",
    }
    opinions = {1: ["awful", "poor", "dreadful"], 5: ["great", "lovely", "superb"]}
    rng, reviews = random.Random(7), []
    for hotel, rating in [
        (hotel, rating) for hotel in subjects for rating in opinions
    ] * 60:
        noun_a, noun_b = rng.sample(subjects[hotel].split(), 2)
        adjective_a, adjective_b = rng.choices(opinions[rating], k=2)
        text = f"We arrived late. The {noun_a} seemed utterly {adjective_a}, and what a {adjective_b} {noun_b}!"
        reviews.append(
            {"hotel_id": hotel, "language": "en", "rating": rating, "text": text}
        )

    topic_rows = (
        learning.complaint_topics(spark, given(hotel_reviews=reviews))
        .dropna()
        .collect()
    )
    for hotel, nouns in subjects.items():
        labels = ", ".join(
            row.topic_words for row in topic_rows if row.hotel_id == hotel
        )
        assert set(labels.split(", ")) == set(nouns.split())


def test_models_do_not_truncate_large_vocabularies(spark, given, out):
    rng = random.Random(8)
    texts = [
        ". ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(300))
        for _ in range(40)
    ]
    review = {"hotel_id": "1", "language": "en", "created_date": date(2020, 1, 1)}
    reviews = [
        review | {"text": text, "rating": 1 if n < 8 else 5}
        for n, text in enumerate(texts)
    ]
    data_dir = given(hotel_reviews=reviews * 30)
    warehouse = Warehouse(spark, data_dir, out)
    scores_df = learning.sentiment_model(spark, data_dir, out)
    assert scores_df.where("(model_score > 0) != (rating = 5)").isEmpty()
    assert warehouse.read("sentiment_model").count() == 40 * (300 + 299)
    learning.complaint_topics(spark, data_dir, out)
    assert warehouse.read("complaint_topic_words").count() == 8 * 300 + 1


@pytest.mark.parametrize(
    "job, limit",
    [
        (learning.complaint_topics, {"most_passes": 1}),
        (reviewer_adjusted_ratings, {"most_steps": 1}),
    ],
)
def test_non_convergence_is_reported_and_raises(spark, out, job, limit):
    with pytest.raises(UnfinishedJob):
        job(spark, sample_dir("sf0.001"), out, **limit)
    assert not Warehouse(spark, out, out).last_report(job.__name__)["converged"]


def compute_exact_adjusted_ratings(data_dir):
    valid_ratings_sql = "SELECT hotel_id, user_id, rating FROM hotel_reviews WHERE rating BETWEEN 1 AND 5"
    pdf = query_duckdb(data_dir, valid_ratings_sql).to_pandas().dropna()
    hotel_dummies, reviewer_dummies = (
        pd.get_dummies(pdf[column], dtype=float) for column in ("hotel_id", "user_id")
    )
    design_matrix = np.hstack([hotel_dummies, reviewer_dummies])
    mean = pdf["rating"].mean()
    ridge_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    offsets = np.linalg.solve(ridge_matrix, design_matrix.T @ (pdf["rating"] - mean))
    return dict(zip(hotel_dummies.columns, mean + offsets))


@pytest.mark.parametrize("tables", ["sample", "awkward", "regulars"])
def test_adjusted_ratings_converge_to_exact_solution(
    spark, given, out, awkward_dir, data_dir, tables
):
    # Repeat reviewers each rate two hotels, forming a chain where simpler solvers converge slowly.
    chained_reviews = [
        {
            "hotel_id": str(reviewer + hotel_offset),
            "user_id": str(reviewer),
            "rating": 3 + hotel_offset * (reviewer % 3 - 1),
        }
        for reviewer in range(12)
        for hotel_offset in [0] * 150 + [1] * 40
    ]
    dataset_dirs = {
        "awkward": awkward_dir,
        "regulars": given(hotel_reviews=chained_reviews),
    }
    data_dir = dataset_dirs.get(tables, data_dir)
    result = reviewer_adjusted_ratings(spark, data_dir, out)
    adjusted = {row.hotel_id: row.adjusted_rating for row in result.collect()}
    assert adjusted == pytest.approx(
        compute_exact_adjusted_ratings(data_dir), rel=0.0005
    )
    assert Warehouse(spark, data_dir, out).last_report("reviewer_adjusted_ratings")[
        "converged"
    ]


@pytest.mark.parametrize(
    "job",
    [
        languages.language_detect,
        languages.score_reviews_detected,
        languages.infer_missing_origins,
        learning.sentiment_model,
        learning.complaint_topics,
        lexicon_suggestions,
        reviewer_adjusted_ratings,
    ],
    ids=lambda job: job.__name__,
)
def test_models_handle_edge_cases_and_empty_tables(spark, awkward_dir, empty_dir, job):
    assert job(spark, awkward_dir).collect()
    assert not job(spark, empty_dir).collect()
