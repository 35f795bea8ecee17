-- One row per application and categorical feature.
SELECT * FROM (
    SELECT is_training, applicant_id, application_year, coalesce(
        COLUMNS('^(home_region|school|first_in_family|is_reapplicant|major|has_honors)$')::VARCHAR,
        'nan') AS "\0"
    FROM ({{applications}})
) UNPIVOT (level_name FOR feature IN (
    home_region, school, first_in_family, is_reapplicant, major, has_honors))
