SELECT
    feature,
    n_distinct,
    feature IN ('home_region', 'school', 'major') OR (n_distinct = 2 AND feature NOT LIKE 'grades%')
        AS is_categorical
FROM (
    SELECT count(DISTINCT COLUMNS(* EXCLUDE (applicant_id, application_year, outcome)))
    FROM ({{training_matrix}})
) UNPIVOT (n_distinct FOR feature IN (COLUMNS(*)))
