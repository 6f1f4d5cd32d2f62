-- Pearson correlation of each filled feature with the target.
SELECT 'city' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(city, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(city, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'city_development_index' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(city_development_index, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(city_development_index, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'gender' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(gender, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(gender, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'relevent_experience' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(relevent_experience, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(relevent_experience, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'enrolled_university' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(enrolled_university, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(enrolled_university, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'education_level' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(education_level, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(education_level, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'major_discipline' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(major_discipline, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(major_discipline, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'experience' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(experience, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(experience, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'company_size' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(company_size, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(company_size, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'company_type' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(company_type, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(company_type, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'last_new_job' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(last_new_job, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(last_new_job, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
UNION ALL
SELECT 'training_hours' AS feature, count(*) AS n,
       CASE WHEN stddev_pop(coalesce(training_hours, 0.0)) > 0 AND stddev_pop(target) > 0 THEN corr(coalesce(training_hours, 0.0), target) END AS correlation
FROM aug_train WHERE target IS NOT NULL
