"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Functions take the SQL text of a column or a table and return an expression or a query.
"""

RUN_AT = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
VALID_POSITION = """(
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0))"""
CITIES = """(
    SELECT hotel_id, min(parent_geo) AS city FROM hotels_core
    WHERE hotel_id IS NOT NULL GROUP BY hotel_id)"""
MEAN_AGGREGATES = """
    avg(rating) AS average_rating,
    avg(sentiment_score) AS average_sentiment,
    count(*) FILTER (sentiment_score > 0.3) / count(*) AS positive_ratio"""


def metrics(reviews: str) -> str:
    return f"SELECT hotel_id, count(*) AS review_count, {MEAN_AGGREGATES} FROM {reviews} GROUP BY hotel_id"


RATED_METRICS = metrics("hotel_reviews WHERE rating IS NOT NULL")


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def folded(name: str) -> str:
    return f"replace(strip_accents(lower({trim(name)})), 'đ', 'd')"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]+')"


def whitespace_tokens(text: str) -> str:
    return f"""list_filter(
        list_transform(
            regexp_split_to_array({text}, '{WHITESPACE_PATTERN}+'),
            lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
        lambda token: token <> '')"""


LANGUAGE_CODE = f"lower({trim('language')})"
LANGUAGE_GROUP = f"CASE WHEN left({LANGUAGE_CODE}, 2) IN ('vi', 'en') THEN left({LANGUAGE_CODE}, 2) ELSE 'other' END"


def country(code: str = LANGUAGE_CODE) -> str:
    return f"""CASE WHEN regexp_full_match({code}, '[a-z]{{1,4}}') THEN CASE {code}
        WHEN 'vi' THEN 'Vietnam' WHEN 'en' THEN 'English-speaking' WHEN 'ru' THEN 'Russia'
        WHEN 'ko' THEN 'Korea' WHEN 'ja' THEN 'Japan' WHEN 'zh' THEN 'China' WHEN 'fr' THEN 'France'
        WHEN 'de' THEN 'Germany' WHEN 'es' THEN 'Spain' WHEN 'it' THEN 'Italy'
        ELSE 'Other/Unknown' END END"""


def label(score: str, null_label: str = "Neutral") -> str:
    return f"""CASE WHEN {score} IS NULL THEN '{null_label}' WHEN {score} > 0.3 THEN 'Positive'
        WHEN {score} < -0.3 THEN 'Negative' ELSE 'Neutral' END"""


def as_id(cell: str) -> str:
    return rf"regexp_replace(nullif({trim(cell)}, ''), '^([0-9]+)\.0+$', '\1')"


def as_integer(cell: str) -> str:
    return rf"try_cast(regexp_extract({trim(cell)}, '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)"


def as_double(cell: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    parsed = f"try_cast(regexp_extract({trim(cell)}, '{pattern}') AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def as_date(cell: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"
    parsed = f"try_cast(regexp_extract({trim(cell)}, '{pattern}', 1) AS DATE)"
    return f"CASE WHEN year({parsed}) > 0 THEN {parsed} END"


TYPED_HOTELS = f"""
    SELECT row_no, {as_id("locationid")} AS hotel_id, name, parentgeo AS parent_geo,
        {as_id("parentgeoid")} AS parent_geo_id,
        {as_double("latitude")} AS latitude, {as_double("longitude")} AS longitude,
        NULL::DOUBLE AS average_rating, NULL::BIGINT AS review_count, 'excel' AS source,
        {RUN_AT} AS created_at, {RUN_AT} AS last_updated
    FROM raw_hotels"""


def typed_reviews(sheet: str = "raw_reviews") -> str:
    return f"""
    SELECT row_no, {as_id("id")} AS review_id, {as_id("locationid")} AS hotel_id,
        {as_id("userid")} AS user_id, username, language, {as_integer("rating")} AS rating,
        additionalratings AS additional_ratings, {as_date("createddate")} AS created_date,
        {as_integer("helpfulvotes")} AS helpful_votes, title, text,
        {as_date("staydate")} AS stay_date, triptype AS trip_type,
        NULL::DOUBLE AS sentiment_score, {RUN_AT} AS ingested_at
    FROM {sheet}"""


def latest_per_key_sql(source_sql: str, key: str) -> str:
    return f"""
    SELECT * FROM ({source_sql}) WHERE {key} IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY {key})"""
