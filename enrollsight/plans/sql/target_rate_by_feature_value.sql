-- Rows, positives and positive rate per coded feature value.
SELECT 'city' AS feature, city AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY city
UNION ALL
SELECT 'gender' AS feature, gender AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY gender
UNION ALL
SELECT 'relevent_experience' AS feature, relevent_experience AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY relevent_experience
UNION ALL
SELECT 'enrolled_university' AS feature, enrolled_university AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY enrolled_university
UNION ALL
SELECT 'education_level' AS feature, education_level AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY education_level
UNION ALL
SELECT 'major_discipline' AS feature, major_discipline AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY major_discipline
UNION ALL
SELECT 'experience' AS feature, experience AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY experience
UNION ALL
SELECT 'company_size' AS feature, company_size AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY company_size
UNION ALL
SELECT 'company_type' AS feature, company_type AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY company_type
UNION ALL
SELECT 'last_new_job' AS feature, last_new_job AS value, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS rate
FROM aug_train GROUP BY last_new_job
