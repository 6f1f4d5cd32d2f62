-- Label and the twelve features of every labelled row.
SELECT target, city, city_development_index, gender, relevent_experience, enrolled_university, education_level, major_discipline, experience, company_size, company_type, last_new_job, training_hours
FROM aug_train
