-- Id and the ordered twelve-feature vector of every row to score, NULL features as 0.0.
SELECT enrollee__id,
       [coalesce(city, 0.0), coalesce(city_development_index, 0.0), coalesce(gender, 0.0), coalesce(relevent_experience, 0.0), coalesce(enrolled_university, 0.0), coalesce(education_level, 0.0), coalesce(major_discipline, 0.0), coalesce(experience, 0.0), coalesce(company_size, 0.0), coalesce(company_type, 0.0), coalesce(last_new_job, 0.0), coalesce(training_hours, 0.0)] AS features
FROM aug_test
