-- Count, mean, sample standard deviation, min and max of each feature's non-NULL values.
SELECT 'city' AS feature, count(city) AS n, avg(city) AS mean,
       CASE WHEN count(city) >= 2 THEN stddev_samp(city) END AS stddev, min(city) AS min_value, max(city) AS max_value
FROM aug_train
UNION ALL
SELECT 'city_development_index' AS feature, count(city_development_index) AS n, avg(city_development_index) AS mean,
       CASE WHEN count(city_development_index) >= 2 THEN stddev_samp(city_development_index) END AS stddev, min(city_development_index) AS min_value, max(city_development_index) AS max_value
FROM aug_train
UNION ALL
SELECT 'gender' AS feature, count(gender) AS n, avg(gender) AS mean,
       CASE WHEN count(gender) >= 2 THEN stddev_samp(gender) END AS stddev, min(gender) AS min_value, max(gender) AS max_value
FROM aug_train
UNION ALL
SELECT 'relevent_experience' AS feature, count(relevent_experience) AS n, avg(relevent_experience) AS mean,
       CASE WHEN count(relevent_experience) >= 2 THEN stddev_samp(relevent_experience) END AS stddev, min(relevent_experience) AS min_value, max(relevent_experience) AS max_value
FROM aug_train
UNION ALL
SELECT 'enrolled_university' AS feature, count(enrolled_university) AS n, avg(enrolled_university) AS mean,
       CASE WHEN count(enrolled_university) >= 2 THEN stddev_samp(enrolled_university) END AS stddev, min(enrolled_university) AS min_value, max(enrolled_university) AS max_value
FROM aug_train
UNION ALL
SELECT 'education_level' AS feature, count(education_level) AS n, avg(education_level) AS mean,
       CASE WHEN count(education_level) >= 2 THEN stddev_samp(education_level) END AS stddev, min(education_level) AS min_value, max(education_level) AS max_value
FROM aug_train
UNION ALL
SELECT 'major_discipline' AS feature, count(major_discipline) AS n, avg(major_discipline) AS mean,
       CASE WHEN count(major_discipline) >= 2 THEN stddev_samp(major_discipline) END AS stddev, min(major_discipline) AS min_value, max(major_discipline) AS max_value
FROM aug_train
UNION ALL
SELECT 'experience' AS feature, count(experience) AS n, avg(experience) AS mean,
       CASE WHEN count(experience) >= 2 THEN stddev_samp(experience) END AS stddev, min(experience) AS min_value, max(experience) AS max_value
FROM aug_train
UNION ALL
SELECT 'company_size' AS feature, count(company_size) AS n, avg(company_size) AS mean,
       CASE WHEN count(company_size) >= 2 THEN stddev_samp(company_size) END AS stddev, min(company_size) AS min_value, max(company_size) AS max_value
FROM aug_train
UNION ALL
SELECT 'company_type' AS feature, count(company_type) AS n, avg(company_type) AS mean,
       CASE WHEN count(company_type) >= 2 THEN stddev_samp(company_type) END AS stddev, min(company_type) AS min_value, max(company_type) AS max_value
FROM aug_train
UNION ALL
SELECT 'last_new_job' AS feature, count(last_new_job) AS n, avg(last_new_job) AS mean,
       CASE WHEN count(last_new_job) >= 2 THEN stddev_samp(last_new_job) END AS stddev, min(last_new_job) AS min_value, max(last_new_job) AS max_value
FROM aug_train
UNION ALL
SELECT 'training_hours' AS feature, count(training_hours) AS n, avg(training_hours) AS mean,
       CASE WHEN count(training_hours) >= 2 THEN stddev_samp(training_hours) END AS stddev, min(training_hours) AS min_value, max(training_hours) AS max_value
FROM aug_train
