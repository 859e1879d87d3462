SELECT * FROM study_cases
