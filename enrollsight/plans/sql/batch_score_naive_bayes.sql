-- Naive Bayes trained on the training side scores every row to score.
WITH filled AS (
  SELECT enrollee__id, target, CAST(CAST(concat('0x', substr(md5(concat('42', ':', CAST(enrollee__id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
         coalesce(city, 0.0) AS city,
       coalesce(city_development_index, 0.0) AS city_development_index,
       coalesce(gender, 0.0) AS gender,
       coalesce(relevent_experience, 0.0) AS relevent_experience,
       coalesce(enrolled_university, 0.0) AS enrolled_university,
       coalesce(education_level, 0.0) AS education_level,
       coalesce(major_discipline, 0.0) AS major_discipline,
       coalesce(experience, 0.0) AS experience,
       coalesce(company_size, 0.0) AS company_size,
       coalesce(company_type, 0.0) AS company_type,
       coalesce(last_new_job, 0.0) AS last_new_job,
       coalesce(training_hours, 0.0) AS training_hours
  FROM aug_train
),
classes(label) AS (VALUES (0.0), (1.0)),
sums AS (
  SELECT target AS label, count(*) AS n_c,
         sum(city) AS s0,
         sum(city_development_index) AS s1,
         sum(gender) AS s2,
         sum(relevent_experience) AS s3,
         sum(enrolled_university) AS s4,
         sum(education_level) AS s5,
         sum(major_discipline) AS s6,
         sum(experience) AS s7,
         sum(company_size) AS s8,
         sum(company_type) AS s9,
         sum(last_new_job) AS s10,
         sum(training_hours) AS s11
  FROM filled WHERE bucket < 80 GROUP BY target
),
model AS (
  SELECT c.label,
         ln((coalesce(s.n_c, 0) + 1.0) / ((SELECT count(*) FROM filled WHERE bucket < 80) + 2.0)) AS log_prior,
         ln((coalesce(s.s0, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t0, ln((coalesce(s.s1, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t1, ln((coalesce(s.s2, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t2, ln((coalesce(s.s3, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t3, ln((coalesce(s.s4, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t4, ln((coalesce(s.s5, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t5, ln((coalesce(s.s6, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t6, ln((coalesce(s.s7, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t7, ln((coalesce(s.s8, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t8, ln((coalesce(s.s9, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t9, ln((coalesce(s.s10, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t10, ln((coalesce(s.s11, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t11
  FROM classes c LEFT JOIN sums s ON s.label = c.label
),
m0 AS (SELECT * FROM model WHERE label = 0.0),
m1 AS (SELECT * FROM model WHERE label = 1.0),
f AS (SELECT enrollee__id, coalesce(city, 0.0) AS city,
       coalesce(city_development_index, 0.0) AS city_development_index,
       coalesce(gender, 0.0) AS gender,
       coalesce(relevent_experience, 0.0) AS relevent_experience,
       coalesce(enrolled_university, 0.0) AS enrolled_university,
       coalesce(education_level, 0.0) AS education_level,
       coalesce(major_discipline, 0.0) AS major_discipline,
       coalesce(experience, 0.0) AS experience,
       coalesce(company_size, 0.0) AS company_size,
       coalesce(company_type, 0.0) AS company_type,
       coalesce(last_new_job, 0.0) AS last_new_job,
       coalesce(training_hours, 0.0) AS training_hours FROM aug_test)
SELECT f.enrollee__id AS enroll_id, CASE WHEN (m1.log_prior + m1.t0 * f.city + m1.t1 * f.city_development_index + m1.t2 * f.gender + m1.t3 * f.relevent_experience + m1.t4 * f.enrolled_university + m1.t5 * f.education_level + m1.t6 * f.major_discipline + m1.t7 * f.experience + m1.t8 * f.company_size + m1.t9 * f.company_type + m1.t10 * f.last_new_job + m1.t11 * f.training_hours) > (m0.log_prior + m0.t0 * f.city + m0.t1 * f.city_development_index + m0.t2 * f.gender + m0.t3 * f.relevent_experience + m0.t4 * f.enrolled_university + m0.t5 * f.education_level + m0.t6 * f.major_discipline + m0.t7 * f.experience + m0.t8 * f.company_size + m0.t9 * f.company_type + m0.t10 * f.last_new_job + m0.t11 * f.training_hours) THEN 1.0 ELSE 0.0 END AS pred
FROM f, m0, m1
