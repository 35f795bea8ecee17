SELECT
    feature,
    level_name,
    (row_number() OVER (PARTITION BY feature ORDER BY level_name) - 1)::INT AS level_code,
    count(applicant_id) AS n_rows,
    count(applicant_id) / nullif(sum(count(applicant_id)) OVER (PARTITION BY feature), 0) AS share
FROM (
    SELECT feature, level_name, applicant_id FROM ({{level_cells}}) WHERE is_training
    UNION ALL
    SELECT
        unnest(
            ['home_region', 'school', 'first_in_family', 'is_reapplicant', 'major', 'has_honors']),
        'nan',
        NULL
)
GROUP BY feature, level_name
