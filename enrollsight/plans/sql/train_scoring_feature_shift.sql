-- Mean and NULL share of each feature in both tables.
SELECT 'city' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(city) AS m, CAST(count(*) - count(city) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(city) AS m, CAST(count(*) - count(city) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'city_development_index' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(city_development_index) AS m, CAST(count(*) - count(city_development_index) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(city_development_index) AS m, CAST(count(*) - count(city_development_index) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'gender' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(gender) AS m, CAST(count(*) - count(gender) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(gender) AS m, CAST(count(*) - count(gender) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'relevent_experience' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(relevent_experience) AS m, CAST(count(*) - count(relevent_experience) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(relevent_experience) AS m, CAST(count(*) - count(relevent_experience) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'enrolled_university' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(enrolled_university) AS m, CAST(count(*) - count(enrolled_university) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(enrolled_university) AS m, CAST(count(*) - count(enrolled_university) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'education_level' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(education_level) AS m, CAST(count(*) - count(education_level) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(education_level) AS m, CAST(count(*) - count(education_level) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'major_discipline' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(major_discipline) AS m, CAST(count(*) - count(major_discipline) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(major_discipline) AS m, CAST(count(*) - count(major_discipline) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'experience' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(experience) AS m, CAST(count(*) - count(experience) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(experience) AS m, CAST(count(*) - count(experience) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'company_size' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(company_size) AS m, CAST(count(*) - count(company_size) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(company_size) AS m, CAST(count(*) - count(company_size) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'company_type' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(company_type) AS m, CAST(count(*) - count(company_type) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(company_type) AS m, CAST(count(*) - count(company_type) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'last_new_job' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(last_new_job) AS m, CAST(count(*) - count(last_new_job) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(last_new_job) AS m, CAST(count(*) - count(last_new_job) AS DOUBLE) / count(*) AS z FROM aug_test) s
UNION ALL
SELECT 'training_hours' AS feature, t.m AS train_mean, s.m AS score_mean, s.m - t.m AS mean_gap, t.z AS train_null_share, s.z AS score_null_share
FROM (SELECT avg(training_hours) AS m, CAST(count(*) - count(training_hours) AS DOUBLE) / count(*) AS z FROM aug_train) t,
     (SELECT avg(training_hours) AS m, CAST(count(*) - count(training_hours) AS DOUBLE) / count(*) AS z FROM aug_test) s
