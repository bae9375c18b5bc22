"""DuckDB SQL equivalent of the n-gram profiles in ``languages``."""

from lodgelens.plans.shared_sql import LANGUAGE_CODE

NGRAM_PROFILES = rf"""
    WITH words AS (
        SELECT {LANGUAGE_CODE} AS lang_code,
            '_' || unnest(regexp_extract_all(lower(text), '\p{{L}}+')) || '_' AS word
        FROM hotel_reviews WHERE regexp_full_match(lang_code, '[a-z][a-z]')),
    grams AS (
        SELECT lang_code, substring(word, head, gram_length) AS gram, gram_length
        FROM (SELECT *, unnest(generate_series(1, length(word))) AS head FROM words),
            (VALUES (1), (2), (3)) AS lengths (gram_length)
        WHERE length(gram) = gram_length AND gram <> '_')
    SELECT lang_code, gram, gram_length, count(*) AS occurrences,
        count(*) / sum(count(*)) OVER (PARTITION BY lang_code, gram_length) AS share
    FROM grams GROUP BY lang_code, gram, gram_length"""
