-- First rule each labelled row breaks; valid when none.
SELECT enrollee__id, reason IS NULL AS valid, reason
FROM (
  SELECT enrollee__id,
         CASE WHEN enrollee__id IS NULL THEN 'null_id'
              WHEN target IS NULL OR target NOT IN (0, 1) THEN 'bad_target'
              WHEN coalesce(isnan(city) OR isinf(city), false) OR coalesce(isnan(city_development_index) OR isinf(city_development_index), false) OR coalesce(isnan(gender) OR isinf(gender), false) OR coalesce(isnan(relevent_experience) OR isinf(relevent_experience), false) OR coalesce(isnan(enrolled_university) OR isinf(enrolled_university), false) OR coalesce(isnan(education_level) OR isinf(education_level), false) OR coalesce(isnan(major_discipline) OR isinf(major_discipline), false) OR coalesce(isnan(experience) OR isinf(experience), false) OR coalesce(isnan(company_size) OR isinf(company_size), false) OR coalesce(isnan(company_type) OR isinf(company_type), false) OR coalesce(isnan(last_new_job) OR isinf(last_new_job), false) OR coalesce(isnan(training_hours) OR isinf(training_hours), false) THEN 'non_finite_feature'
              WHEN coalesce(city < 0, false) OR coalesce(city_development_index < 0, false) OR coalesce(gender < 0, false) OR coalesce(relevent_experience < 0, false) OR coalesce(enrolled_university < 0, false) OR coalesce(education_level < 0, false) OR coalesce(major_discipline < 0, false) OR coalesce(experience < 0, false) OR coalesce(company_size < 0, false) OR coalesce(company_type < 0, false) OR coalesce(last_new_job < 0, false) OR coalesce(training_hours < 0, false) THEN 'negative_feature'
         END AS reason
  FROM aug_train
)
