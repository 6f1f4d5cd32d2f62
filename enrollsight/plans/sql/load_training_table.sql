-- Every labelled row, unchanged.
SELECT enrollee__id, city, city_development_index, gender, relevent_experience, enrolled_university, education_level, major_discipline, experience, company_size, company_type, last_new_job, training_hours, target
FROM aug_train
