"""DuckDB SQL equivalents of the ``origins`` plans."""

from lodgelens.plans.shared_sql import CITIES, LANGUAGE_CODE, country

LABELLED_REVIEWS = f"""(
    SELECT *, {country()} AS country_label FROM hotel_reviews WHERE country_label IS NOT NULL)"""

COUNTRY_COUNTS = f"""
    SELECT hotel_id, country_label, count(*) AS review_count FROM {LABELLED_REVIEWS} GROUP BY ALL"""

REGIONAL_COUNTRY_COUNTS = f"""
    SELECT hotel_id, {country("cut")} AS country_label, count(*) AS review_count,
        count(*) FILTER (cut <> code) AS recovered_count
    FROM (SELECT hotel_id, {LANGUAGE_CODE} AS code, regexp_extract(code, '^[^-_]*') AS cut
        FROM hotel_reviews)
    WHERE country_label IS NOT NULL GROUP BY ALL"""

LANGUAGE_VALUES = f"""
    SELECT language, count(*) AS review_count, count(text) AS with_text,
        nullif(regexp_extract({LANGUAGE_CODE}, '^[a-z]{{1,4}}$'), '') AS lang_code,
        {country()} AS country_label,
        CASE left({LANGUAGE_CODE}, 2) WHEN 'vi' THEN 'lexicon' WHEN 'en' THEN 'compound' ELSE 'detect' END
            AS scorer
    FROM hotel_reviews GROUP BY language"""

ORIGIN_MIX = f"""
    SELECT hotel_id, country_label, count(*) AS review_count,
        count(*) / sum(count(*)) OVER (PARTITION BY hotel_id) AS share,
        avg(rating) AS average_rating,
        row_number() OVER (PARTITION BY hotel_id ORDER BY count(*) DESC, country_label) = 1
            AS is_top
    FROM {LABELLED_REVIEWS} WHERE hotel_id IS NOT NULL GROUP BY hotel_id, country_label"""

CITY_ORIGINS_BY_YEAR = f"""
    WITH years AS (
        SELECT city, year(created_date)::INT AS review_year, country_label, count(*) AS review_count
        FROM {LABELLED_REVIEWS} JOIN {CITIES} USING (hotel_id)
        WHERE city IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL)
    SELECT y.*,
        y.review_count / sum(y.review_count) OVER (PARTITION BY y.city, y.review_year) AS share,
        coalesce(p.review_count, 0) AS previous_count, y.review_count / p.review_count - 1 AS growth
    FROM years y LEFT JOIN years p
        ON y.city = p.city AND y.country_label = p.country_label
        AND y.review_year = p.review_year + 1"""
