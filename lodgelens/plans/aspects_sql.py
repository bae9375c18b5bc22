"""DuckDB reference queries for ``aspects``."""

from lodgelens.plans.aspects import ASPECT_WORDS
from lodgelens.plans.scorers_sql import COMPOUND_SCORE_BY_ROW, numbered_texts_cte
from lodgelens.plans.shared_sql import LANGUAGE_GROUP, words

ASPECT_RATINGS = """
    WITH documents AS MATERIALIZED (
        SELECT row_number() OVER () AS n, hotel_id, additional_ratings FROM hotel_reviews
        WHERE hotel_id IS NOT NULL
            AND if(json_valid(additional_ratings),
                json_type(additional_ratings) = 'OBJECT', false)),
    members AS (
        SELECT hotel_id, m.key AS aspect, m.value::VARCHAR AS mark
        FROM documents, json_each(additional_ratings) m
        QUALIFY m.id = max(m.id) OVER (PARTITION BY n, m.key))
    SELECT hotel_id, aspect, count(*) AS mark_count, avg(mark::INT) AS average_mark,
        count(*) FILTER (mark IN ('1', '2')) AS low_marks,
        sum(sum(mark::INT)) OVER (PARTITION BY aspect) / sum(count(*)) OVER (PARTITION BY aspect)
            AS overall_mark
    FROM members WHERE mark IN ('1', '2', '3', '4', '5') GROUP BY hotel_id, aspect"""

_ASPECTS = ", ".join(
    f"('{aspect}', {list(keywords)})" for aspect, keywords in ASPECT_WORDS.items()
)
_ASPECT_KEYWORDS = [
    keyword for keywords in ASPECT_WORDS.values() for keyword in keywords
]
_CLAUSES = f"""(
    WITH sentences AS (
        SELECT hotel_id, unnest(regexp_extract_all(text, '[^.!?;\\n]+[.!?;\\n]*')) AS text
        FROM hotel_reviews WHERE hotel_id IS NOT NULL AND {LANGUAGE_GROUP} = 'en'),
    statements AS MATERIALIZED (
        SELECT row_number() OVER () AS statement_no, hotel_id, string_split(text, ',') AS parts
        FROM (
            SELECT hotel_id, unnest(regexp_split_to_array(text, '(?i) but ')) AS text
            FROM sentences)),
    parts AS (
        SELECT statement_no, hotel_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
        FROM statements),
    counted AS (
        SELECT *, count(*) FILTER (list_has_any({words("text")}, {_ASPECT_KEYWORDS}))
            OVER (PARTITION BY statement_no ORDER BY place) AS naming_parts
        FROM parts)
    SELECT hotel_id, string_agg(text, ',' ORDER BY place) AS text
    FROM counted GROUP BY hotel_id, statement_no, greatest(naming_parts, 1))"""

ASPECT_SCORES = f"""
    WITH {numbered_texts_cte(_CLAUSES)}
    SELECT hotel_id, aspect, count(*) AS mention_count, avg(score) AS average_sentiment,
        count(*) FILTER (score > 0.3) AS positive_mentions,
        count(*) FILTER (score < -0.3) AS negative_mentions
    FROM texts JOIN ({COMPOUND_SCORE_BY_ROW}) USING (n)
    JOIN (VALUES {_ASPECTS}) AS aspects (aspect, names) ON list_has_any({words("text")}, names)
    GROUP BY hotel_id, aspect"""
