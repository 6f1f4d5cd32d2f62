-- NULL count of every labelled column.
SELECT 'enrollee__id' AS column_name, count(*) AS rows, count(*) - count(enrollee__id) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(enrollee__id) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'target' AS column_name, count(*) AS rows, count(*) - count(target) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(target) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(city) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'city_development_index' AS column_name, count(*) AS rows, count(*) - count(city_development_index) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(city_development_index) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(gender) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'relevent_experience' AS column_name, count(*) AS rows, count(*) - count(relevent_experience) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(relevent_experience) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'enrolled_university' AS column_name, count(*) AS rows, count(*) - count(enrolled_university) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(enrolled_university) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'education_level' AS column_name, count(*) AS rows, count(*) - count(education_level) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(education_level) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'major_discipline' AS column_name, count(*) AS rows, count(*) - count(major_discipline) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(major_discipline) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'experience' AS column_name, count(*) AS rows, count(*) - count(experience) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(experience) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'company_size' AS column_name, count(*) AS rows, count(*) - count(company_size) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(company_size) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'company_type' AS column_name, count(*) AS rows, count(*) - count(company_type) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(company_type) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'last_new_job' AS column_name, count(*) AS rows, count(*) - count(last_new_job) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(last_new_job) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
UNION ALL
SELECT 'training_hours' AS column_name, count(*) AS rows, count(*) - count(training_hours) AS nulls,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(training_hours) AS DOUBLE) / count(*) END AS null_share
FROM aug_train
