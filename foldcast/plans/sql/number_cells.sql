-- One row per application and numeric feature, with that feature's training mean.
SELECT *, avg(given) FILTER (is_training) OVER (PARTITION BY feature) AS training_mean
FROM (
    SELECT
        is_training, applicant_id, application_year,
        COLUMNS('^(age|gpa_.*|test_score|.*_hours|grades_.|form_version|panel_rating)$')::DOUBLE
    FROM ({{applications}})
) UNPIVOT INCLUDE NULLS (
    given FOR feature IN (COLUMNS(* EXCLUDE (is_training, applicant_id, application_year))))
