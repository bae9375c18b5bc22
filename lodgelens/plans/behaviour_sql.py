"""DuckDB reference queries for ``behaviour``."""

from lodgelens.plans.shared_sql import MEAN_AGGREGATES

MONTHLY_TREND = f"""
    WITH months AS (
        SELECT date_trunc('month', created_date)::DATE AS review_month, count(*) AS review_count,
            count(DISTINCT hotel_id) AS hotel_count, count(DISTINCT user_id) AS reviewer_count,
            {MEAN_AGGREGATES}
        FROM hotel_reviews WHERE created_date IS NOT NULL GROUP BY review_month)
    SELECT m.*, ifnull(ago.review_count, 0) AS year_ago_count,
        (sum(m.review_count) OVER (ORDER BY m.review_month))::BIGINT AS cumulative_count
    FROM months m LEFT JOIN months ago ON ago.review_month = m.review_month - INTERVAL 1 YEAR"""

ROLLING_RATINGS = """
    WITH rated AS (
        SELECT hotel_id, date_trunc('month', created_date)::DATE AS written, rating
        FROM hotel_reviews
        WHERE hotel_id IS NOT NULL AND created_date IS NOT NULL AND rating IS NOT NULL)
    SELECT hotel_id, review_month,
        count(*) FILTER (age = 0) AS month_count, avg(rating) FILTER (age = 0) AS month_rating,
        count(*) FILTER (age < 12) AS trailing_count,
        avg(rating) FILTER (age < 12) AS trailing_rating,
        count(*) FILTER (age >= 12) AS earlier_count,
        avg(rating) FILTER (age >= 12) AS earlier_rating
    FROM (
        SELECT *, date_diff('month', written, review_month) AS age
        FROM (SELECT DISTINCT hotel_id, written AS review_month FROM rated)
        JOIN rated USING (hotel_id))
    WHERE age BETWEEN 0 AND 23 GROUP BY ALL"""

COHORTS = """
    WITH dated AS (
        SELECT user_id, rating, year(created_date)::INT AS review_year,
            min(review_year) OVER (PARTITION BY user_id) AS cohort_year
        FROM hotel_reviews WHERE user_id IS NOT NULL AND created_date IS NOT NULL)
    SELECT cohort_year, review_year, count(DISTINCT user_id) AS reviewer_count,
        count(*) AS review_count, avg(rating) AS average_rating,
        reviewer_count / min(members) AS retention
    FROM dated
    JOIN (SELECT cohort_year, count(DISTINCT user_id) AS members FROM dated GROUP BY ALL)
        USING (cohort_year)
    GROUP BY cohort_year, review_year"""

BURSTS = """
    WITH reviews AS (
        SELECT DISTINCT hotel_id, review_id, created_date FROM hotel_reviews
        WHERE review_id IS NOT NULL)
    SELECT hotel_id, burst_date, count(*) FILTER (burst_date - created_date <= 2) AS recent_count,
        count(*) - recent_count AS baseline_count
    FROM (SELECT DISTINCT hotel_id, created_date AS burst_date FROM reviews)
    JOIN reviews USING (hotel_id)
    WHERE burst_date - created_date BETWEEN 0 AND 92
    GROUP BY hotel_id, burst_date HAVING recent_count >= 6 AND recent_count * 6 >= baseline_count"""
