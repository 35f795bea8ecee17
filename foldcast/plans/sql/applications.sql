-- The training and the current rows of the full screening spec, with its nineteen features.
SELECT
    fit_or_predict = 'fit' AS is_training,
    applicant_id, application_year, outcome,
    home_region, school, age, first_in_family, is_reapplicant,
    IF(isnan(gpa_total), NULL, gpa_total) AS gpa_total,
    IF(isnan(gpa_science), NULL, gpa_science) AS gpa_science,
    test_score,
    IF(isnan(research_hours), NULL, research_hours) AS research_hours,
    IF(isnan(service_hours), NULL, service_hours) AS service_hours,
    major, has_honors, grades_a, grades_b, grades_c, grades_d, grades_f, form_version,
    IF(isnan(panel_rating), NULL, panel_rating) AS panel_rating
FROM applicants LEFT JOIN applicant_academics USING (applicant_id, application_year)
WHERE cohort IN ('regular', 'early')
    AND CASE fit_or_predict WHEN 'fit' THEN outcome IS NOT NULL WHEN 'predict' THEN is_eligible END
