"""DuckDB SQL equivalents of the ``vocabulary`` plans."""

from lodgelens.plans.scorers_sql import numbered_texts_cte
from lodgelens.plans.shared_sql import LANGUAGE_GROUP, whitespace_tokens, words

TERM_COUNTS = f"""
    WITH {numbered_texts_cte("hotel_reviews")}
    SELECT language_group, token, count(*) AS occurrences, count(DISTINCT n) AS review_count,
        count(DISTINCT n) FILTER (sentiment_score > 0.3) AS positive_reviews,
        count(DISTINCT n) FILTER (sentiment_score < -0.3) AS negative_reviews
    FROM (
        SELECT n, sentiment_score, {LANGUAGE_GROUP} AS language_group,
            unnest({words("text")}) AS token
        FROM texts)
    GROUP BY ALL"""

PRAISE_AND_COMPLAINTS = f"""
    WITH {numbered_texts_cte(f"hotel_reviews WHERE hotel_id IS NOT NULL AND {LANGUAGE_GROUP} = 'en'")},
    tokens AS (
        SELECT n, hotel_id, lower(unnest(tokens)) AS term, generate_subscripts(tokens, 1) AS place
        FROM (SELECT n, hotel_id, {whitespace_tokens("text")} AS tokens FROM texts)),
    mentions AS (
        SELECT * FROM tokens JOIN english_lexicon USING (term)
        QUALIFY kind = 'valence' AND 0 = count(*) FILTER (kind = 'negator') OVER (
            PARTITION BY n ORDER BY place RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING))
    SELECT hotel_id, if(weight > 0, 'praise', 'complaint') AS side,
        row_number() OVER (PARTITION BY hotel_id, side ORDER BY count(DISTINCT n) DESC, term)::INT
            AS position,
        term, count(DISTINCT n) AS review_count
    FROM mentions GROUP BY hotel_id, side, term QUALIFY position <= 3"""
