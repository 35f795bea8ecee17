WITH levels AS ({{training_levels}}),
cells AS (
    SELECT applicant_id, application_year, feature, coalesce(given, training_mean, 0) AS number
    FROM ({{number_cells}})
    UNION ALL
    SELECT applicant_id, application_year, feature, coalesce(levels.level_code, missing_code)
    FROM ({{level_cells}})
    LEFT JOIN levels USING (feature, level_name)
    JOIN (SELECT feature, level_code AS missing_code FROM levels WHERE level_name = 'nan')
        USING (feature)
)
SELECT * FROM cells PIVOT (any_value(number) FOR feature IN (
    'home_region', 'school', 'age', 'first_in_family', 'is_reapplicant', 'gpa_total', 'gpa_science',
    'test_score', 'research_hours', 'service_hours', 'major', 'has_honors', 'grades_a', 'grades_b',
    'grades_c', 'grades_d', 'grades_f', 'form_version', 'panel_rating'))
