-- Every filled feature mapped from its [min, max] over the table to [-1, 1].
WITH r AS (
  SELECT min(coalesce(city, 0.0)) AS lo0, max(coalesce(city, 0.0)) AS hi0,
       min(coalesce(city_development_index, 0.0)) AS lo1, max(coalesce(city_development_index, 0.0)) AS hi1,
       min(coalesce(gender, 0.0)) AS lo2, max(coalesce(gender, 0.0)) AS hi2,
       min(coalesce(relevent_experience, 0.0)) AS lo3, max(coalesce(relevent_experience, 0.0)) AS hi3,
       min(coalesce(enrolled_university, 0.0)) AS lo4, max(coalesce(enrolled_university, 0.0)) AS hi4,
       min(coalesce(education_level, 0.0)) AS lo5, max(coalesce(education_level, 0.0)) AS hi5,
       min(coalesce(major_discipline, 0.0)) AS lo6, max(coalesce(major_discipline, 0.0)) AS hi6,
       min(coalesce(experience, 0.0)) AS lo7, max(coalesce(experience, 0.0)) AS hi7,
       min(coalesce(company_size, 0.0)) AS lo8, max(coalesce(company_size, 0.0)) AS hi8,
       min(coalesce(company_type, 0.0)) AS lo9, max(coalesce(company_type, 0.0)) AS hi9,
       min(coalesce(last_new_job, 0.0)) AS lo10, max(coalesce(last_new_job, 0.0)) AS hi10,
       min(coalesce(training_hours, 0.0)) AS lo11, max(coalesce(training_hours, 0.0)) AS hi11
  FROM aug_train
)
SELECT a.enrollee__id, a.target AS label,
       [CASE WHEN r.hi0 = r.lo0 THEN 0.0 ELSE 2 * (coalesce(a.city, 0.0) - r.lo0) / (r.hi0 - r.lo0) - 1 END,
        CASE WHEN r.hi1 = r.lo1 THEN 0.0 ELSE 2 * (coalesce(a.city_development_index, 0.0) - r.lo1) / (r.hi1 - r.lo1) - 1 END,
        CASE WHEN r.hi2 = r.lo2 THEN 0.0 ELSE 2 * (coalesce(a.gender, 0.0) - r.lo2) / (r.hi2 - r.lo2) - 1 END,
        CASE WHEN r.hi3 = r.lo3 THEN 0.0 ELSE 2 * (coalesce(a.relevent_experience, 0.0) - r.lo3) / (r.hi3 - r.lo3) - 1 END,
        CASE WHEN r.hi4 = r.lo4 THEN 0.0 ELSE 2 * (coalesce(a.enrolled_university, 0.0) - r.lo4) / (r.hi4 - r.lo4) - 1 END,
        CASE WHEN r.hi5 = r.lo5 THEN 0.0 ELSE 2 * (coalesce(a.education_level, 0.0) - r.lo5) / (r.hi5 - r.lo5) - 1 END,
        CASE WHEN r.hi6 = r.lo6 THEN 0.0 ELSE 2 * (coalesce(a.major_discipline, 0.0) - r.lo6) / (r.hi6 - r.lo6) - 1 END,
        CASE WHEN r.hi7 = r.lo7 THEN 0.0 ELSE 2 * (coalesce(a.experience, 0.0) - r.lo7) / (r.hi7 - r.lo7) - 1 END,
        CASE WHEN r.hi8 = r.lo8 THEN 0.0 ELSE 2 * (coalesce(a.company_size, 0.0) - r.lo8) / (r.hi8 - r.lo8) - 1 END,
        CASE WHEN r.hi9 = r.lo9 THEN 0.0 ELSE 2 * (coalesce(a.company_type, 0.0) - r.lo9) / (r.hi9 - r.lo9) - 1 END,
        CASE WHEN r.hi10 = r.lo10 THEN 0.0 ELSE 2 * (coalesce(a.last_new_job, 0.0) - r.lo10) / (r.hi10 - r.lo10) - 1 END,
        CASE WHEN r.hi11 = r.lo11 THEN 0.0 ELSE 2 * (coalesce(a.training_hours, 0.0) - r.lo11) / (r.hi11 - r.lo11) - 1 END] AS features
FROM aug_train a, r
