-- Users of each first month that rate again in later months.
WITH active AS (
    SELECT DISTINCT userId, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
firsts AS (SELECT userId, min(month) AS cohort_month FROM active GROUP BY userId),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS users, cohort_users, count(*) / cohort_users::DOUBLE AS share
FROM active JOIN firsts USING (userId) JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, cohort_users
