"""DuckDB SQL equivalents of the ``scorers`` plans.

The scoring fragments read from a ``texts`` CTE with a row number column ``n``.
"""

from lodgelens.operators.sentiment.vietnamese import BUILT_IN_LEXICON
from lodgelens.plans import shared_sql as sql

_PHRASES = ", ".join(
    f"('{phrase}', {weight})" for phrase, weight in BUILT_IN_LEXICON.items()
)


def numbered_texts_cte(reviews: str) -> str:
    return f"texts AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM {reviews})"


LEXICON_SCORE_BY_ROW = f"""
    SELECT n, round(greatest(-1, least(1, sum(weight * (
        contains(array_to_string(tokens, ' '), phrase)::INT
        + len(list_filter(tokens, lambda token: token = phrase)))) / 3)), 3)::DOUBLE AS score
    FROM (SELECT n, list_append({sql.words("text")}, '') AS tokens FROM texts),
        (VALUES {_PHRASES}) AS lexicon (phrase, weight)
    GROUP BY n"""


def _apply_modifier(valence: str, offset: int, damping: float) -> str:
    kind, weight = (
        f"lag({column}, {offset}) OVER in_text" for column in ("kind", "weight")
    )
    return f"""CASE {kind}
        WHEN 'booster' THEN {valence} + if({valence} < 0, -1, 1) * {weight} * {damping}
        WHEN 'negator' THEN {valence} * {weight} ELSE {valence} END"""


COMPOUND_SCORE_BY_ROW = rf"""
    WITH tokens AS (
        SELECT n, has_small, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (
            SELECT n, regexp_matches(text, '\p{{Ll}}') AS has_small,
                {sql.whitespace_tokens("text")} AS tokens
            FROM texts)),
    valued AS (
        SELECT n, place, kind,
            weight + if(has_small AND token = upper(token) AND token <> lower(token),
                sign(weight) * 0.733, 0) AS v0,
            {_apply_modifier("v0", 1, 1)} AS v1,
            {_apply_modifier("v1", 2, 0.95)} AS v2,
            {_apply_modifier("v2", 3, 0.9)} AS v3,
            min(place) FILTER (lower(token) = 'but') OVER (PARTITION BY n) AS contrast
        FROM tokens LEFT JOIN english_lexicon ON term = lower(token)
        WINDOW in_text AS (PARTITION BY n ORDER BY place)),
    sums AS (
        SELECT n,
            sum(v3 * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END)
                AS total
        FROM valued WHERE kind = 'valence' GROUP BY n)
    SELECT n, round(s / sqrt(s * s + 15), 3) AS score
    FROM (
        SELECT n, len(string_split(text, '!')) - 1 AS exclamations,
            len(string_split(text, '?')) - 1 AS questions,
            least(exclamations, 4) * 0.292
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18
                    ELSE 0 END AS emphasis,
            if(abs(total) > 1e-9, total + sign(total) * emphasis, 0) AS s
        FROM texts LEFT JOIN sums USING (n))"""

LEXICON_SCORES = f"""
    WITH {numbered_texts_cte("hotel_reviews")}
    SELECT review_id, score FROM texts JOIN ({LEXICON_SCORE_BY_ROW}) USING (n)"""

COMPOUND_SCORES = f"""
    WITH {numbered_texts_cte("hotel_reviews")}
    SELECT review_id, score FROM texts JOIN ({COMPOUND_SCORE_BY_ROW}) USING (n)"""

PHRASE_SCORES = f"""
    WITH {numbered_texts_cte(f"hotel_reviews WHERE text IS NOT NULL AND {sql.LANGUAGE_GROUP} = 'vi'")},
    starts AS (
        SELECT n, tokens, generate_subscripts(tokens, 1) AS head
        FROM (SELECT n, {sql.words("nfc_normalize(lower(text))")} AS tokens FROM texts)),
    spans AS (
        SELECT n, head, head + size - 1 AS tail, array_to_string(tokens[head:tail], ' ') AS phrase
        FROM starts, (SELECT DISTINCT len(string_split(phrase, ' ')) AS size FROM phrase_lexicon)
        WHERE tail <= len(tokens)),
    found AS (SELECT n, head, tail, weight FROM spans JOIN phrase_lexicon USING (phrase)),
    counted AS (
        SELECT n, weight FROM found short ANTI JOIN found long
            ON short.n = long.n AND long.head <= short.head AND short.tail <= long.tail
            AND long.tail - long.head > short.tail - short.head)
    SELECT review_id, hotel_id, count(weight) AS match_count,
        round(greatest(-1, least(1, coalesce(sum(weight), 0) / 3)), 3) AS score
    FROM texts LEFT JOIN counted USING (n) GROUP BY n, review_id, hotel_id"""


def rescored_reviews_sql(reviews: str) -> str:
    """Build SQL that rescores ``reviews`` and adds the ``route`` and ``stored_score`` columns."""
    return rf"""(
    WITH {numbered_texts_cte(reviews)}
    SELECT texts.* EXCLUDE (n, sentiment_score), texts.sentiment_score AS stored_score,
        CASE WHEN review_id IS NULL OR text IS NULL THEN NULL
            WHEN {sql.LANGUAGE_CODE} LIKE 'vi%' THEN 'lexicon'
            WHEN {sql.LANGUAGE_CODE} LIKE 'en%' THEN 'compound'
            WHEN 20 * len(regexp_extract_all(lower(text), '[ăđơư\x{{1EA0}}-\x{{1EF9}}]'))
                > length(lower(text)) THEN 'lexicon'
            ELSE 'compound' END AS route,
        CASE route WHEN 'lexicon' THEN vi.score WHEN 'compound' THEN en.score
            ELSE stored_score END AS sentiment_score
    FROM texts
    JOIN ({LEXICON_SCORE_BY_ROW}) vi USING (n)
    JOIN ({COMPOUND_SCORE_BY_ROW}) en USING (n))"""


ACCURACY_BY_LANGUAGE = f"""
    SELECT nullif(regexp_extract({sql.LANGUAGE_CODE}, '^([a-z]{{1,4}})([-_]|$)', 1), '') AS lang_code, route,
        count(*) AS review_count,
        count(*) FILTER (sentiment_score * sign(rating - 3) > 0.3) AS agreeing,
        count(*) FILTER (sentiment_score * sign(rating - 3) < -0.3) AS contradicting,
        count(*) FILTER (sentiment_score = 0) AS scoring_zero, agreeing / review_count AS accuracy
    FROM {rescored_reviews_sql("hotel_reviews")}
    WHERE route IS NOT NULL AND rating IN (1, 2, 4, 5) GROUP BY lang_code, route"""
