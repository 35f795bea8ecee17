WITH layouts AS (
    SELECT feature, list(level_name ORDER BY level_name = 'nan', level_name) AS levels
    FROM ({{training_levels}})
    GROUP BY feature
)
SELECT
    applicant_id,
    application_year,
    feature,
    len(levels)::INT AS n_indicators,
    IF(list_contains(levels, level_name), feature || '_' || level_name, NULL) AS hot_column,
    list_position(levels, level_name) - 1 AS hot_position
FROM ({{level_cells}}) JOIN layouts USING (feature)
WHERE NOT is_training
