"""DuckDB SQL for the expected output of the ``alerts`` stream after all files are processed."""

NEGATIVE_REVIEW_RUNS = """
    WITH gaps AS (
        SELECT *,
            created_date - lag(created_date) OVER (PARTITION BY hotel_id ORDER BY created_date)
            AS gap
        FROM hotel_reviews
        WHERE hotel_id IS NOT NULL AND review_id IS NOT NULL AND created_date IS NOT NULL
            AND sentiment_score < -0.3),
    runs AS (
        SELECT *,
            count(*) FILTER (gap > 7) OVER (PARTITION BY hotel_id ORDER BY created_date) AS run
        FROM gaps)
    SELECT hotel_id, min(created_date) AS first_date, max(created_date) AS last_date,
        count(DISTINCT review_id) AS review_count, min(sentiment_score) AS worst_score
    FROM runs GROUP BY hotel_id, run HAVING review_count >= 3"""
