-- Naive Bayes over ten seeded splits (seed 42 + run), then the mean row.
WITH runs AS (SELECT range AS run, range + 42 AS seed FROM range(10)),
filled AS (
  SELECT r.run, r.seed, a.target,
         CAST(CAST(concat('0x', substr(md5(concat(CAST(r.seed AS VARCHAR), ':', CAST(a.enrollee__id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
         coalesce(a.city, 0.0) AS city,
       coalesce(a.city_development_index, 0.0) AS city_development_index,
       coalesce(a.gender, 0.0) AS gender,
       coalesce(a.relevent_experience, 0.0) AS relevent_experience,
       coalesce(a.enrolled_university, 0.0) AS enrolled_university,
       coalesce(a.education_level, 0.0) AS education_level,
       coalesce(a.major_discipline, 0.0) AS major_discipline,
       coalesce(a.experience, 0.0) AS experience,
       coalesce(a.company_size, 0.0) AS company_size,
       coalesce(a.company_type, 0.0) AS company_type,
       coalesce(a.last_new_job, 0.0) AS last_new_job,
       coalesce(a.training_hours, 0.0) AS training_hours
  FROM aug_train a, runs r
),
classes(label) AS (VALUES (0.0), (1.0)),
sums AS (
  SELECT run, target AS label, count(*) AS n_c,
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
  FROM filled WHERE bucket < 80 GROUP BY run, target
),
totals AS (SELECT r.run, (SELECT count(*) FROM filled f WHERE f.run = r.run AND f.bucket < 80) AS n FROM runs r),
model AS (
  SELECT t.run, c.label,
         ln((coalesce(s.n_c, 0) + 1.0) / (t.n + 2.0)) AS log_prior,
         ln((coalesce(s.s0, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t0, ln((coalesce(s.s1, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t1, ln((coalesce(s.s2, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t2, ln((coalesce(s.s3, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t3, ln((coalesce(s.s4, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t4, ln((coalesce(s.s5, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t5, ln((coalesce(s.s6, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t6, ln((coalesce(s.s7, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t7, ln((coalesce(s.s8, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t8, ln((coalesce(s.s9, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t9, ln((coalesce(s.s10, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t10, ln((coalesce(s.s11, 0.0) + 1.0) / (coalesce(s0 + s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 + s10 + s11, 0.0) + 12.0)) AS t11
  FROM totals t CROSS JOIN classes c LEFT JOIN sums s ON s.run = t.run AND s.label = c.label
),
pred AS (
  SELECT f.run, f.seed, f.target AS label, CASE WHEN (m1.log_prior + m1.t0 * f.city + m1.t1 * f.city_development_index + m1.t2 * f.gender + m1.t3 * f.relevent_experience + m1.t4 * f.enrolled_university + m1.t5 * f.education_level + m1.t6 * f.major_discipline + m1.t7 * f.experience + m1.t8 * f.company_size + m1.t9 * f.company_type + m1.t10 * f.last_new_job + m1.t11 * f.training_hours) > (m0.log_prior + m0.t0 * f.city + m0.t1 * f.city_development_index + m0.t2 * f.gender + m0.t3 * f.relevent_experience + m0.t4 * f.enrolled_university + m0.t5 * f.education_level + m0.t6 * f.major_discipline + m0.t7 * f.experience + m0.t8 * f.company_size + m0.t9 * f.company_type + m0.t10 * f.last_new_job + m0.t11 * f.training_hours) THEN 1.0 ELSE 0.0 END AS prediction
  FROM filled f
  JOIN model m0 ON m0.run = f.run AND m0.label = 0.0
  JOIN model m1 ON m1.run = f.run AND m1.label = 1.0
  WHERE f.bucket >= 80
),
per_run AS (
  SELECT r.run, r.seed, count(p.label) AS n,
         count(*) FILTER (WHERE p.prediction = 1 AND p.label = 1) AS tp,
         count(*) FILTER (WHERE p.prediction = 1 AND p.label = 0) AS fp,
         count(*) FILTER (WHERE p.prediction = 0 AND p.label = 1) AS fn,
         count(*) FILTER (WHERE p.prediction = 0 AND p.label = 0) AS tn
  FROM runs r LEFT JOIN pred p ON p.run = r.run
  GROUP BY r.run, r.seed
),
rates AS (
  SELECT CAST(run AS INTEGER) AS run, CAST(seed AS INTEGER) AS seed, n AS n_holdout, CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / n END AS accuracy, CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2 END AS auc_hard
  FROM per_run
)
SELECT * FROM rates
UNION ALL
SELECT NULL, NULL, NULL, avg(accuracy), avg(auc_hard) FROM rates
