"""DuckDB SQL equivalents of the ``opinions`` plans."""

from lodgelens.plans.shared_sql import LANGUAGE_GROUP, label, trim

STARS_BY_LABEL = f"""
    SELECT *, review_count / sum(review_count) OVER (PARTITION BY language_group, rating) AS share
    FROM (
        SELECT {LANGUAGE_GROUP} AS language_group, rating,
            {label("sentiment_score", "Unscored")} AS sentiment_label, count(*) AS review_count
        FROM hotel_reviews GROUP BY ALL)"""

STAR_SENTIMENT_GAPS = """
    SELECT hotel_id, count(*) AS review_count,
        if(count(DISTINCT rating) > 1 AND count(DISTINCT sentiment_score) > 1,
            corr(rating, sentiment_score), NULL) AS correlation,
        count(*) FILTER (rating >= 4 AND sentiment_score < -0.3) AS high_but_negative,
        count(*) FILTER (rating <= 2 AND sentiment_score > 0.3) AS low_but_positive,
        (high_but_negative + low_but_positive) / review_count AS contradiction_share
    FROM hotel_reviews
    WHERE hotel_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND sentiment_score IS NOT NULL
    GROUP BY hotel_id"""

_BY_HELPFULNESS = "ORDER BY votes DESC, created_date DESC NULLS LAST, review_id, text"

MOST_HELPFUL_REVIEWS = f"""
    SELECT hotel_id, sentiment_label,
        row_number() OVER (PARTITION BY hotel_id, sentiment_label {_BY_HELPFULNESS})::INT
            AS position,
        review_id, votes, created_date, text
    FROM (
        SELECT *, {label("sentiment_score")} AS sentiment_label, ifnull(helpful_votes, 0) AS votes
        FROM hotel_reviews
        WHERE hotel_id IS NOT NULL AND review_id IS NOT NULL AND {trim("text")} <> ''
            AND abs(sentiment_score) > 0.3
        QUALIFY 1 = row_number() OVER (
            PARTITION BY hotel_id, sentiment_label, review_id {_BY_HELPFULNESS}))
    QUALIFY position <= 3"""
