SELECT
    applicant_id,
    application_year,
    feature,
    coalesce(given, training_mean) AS feature_value,
    given IS NULL AS was_missing
FROM ({{number_cells}})
WHERE training_mean IS NOT NULL
