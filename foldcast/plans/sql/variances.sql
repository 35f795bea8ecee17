SELECT *, column_variance > 0 AS kept
FROM (
    SELECT
        feature || '_' || levels.level_name AS column_name,
        feature,
        var_pop((cells.level_name = levels.level_name)::INT) AS column_variance
    FROM ({{training_levels}}) AS levels JOIN ({{level_cells}}) AS cells USING (feature)
    WHERE is_training
    GROUP BY ALL
    UNION ALL
    SELECT
        feature, feature, IF(count(DISTINCT given) = 1, 0, var_pop(coalesce(given, training_mean)))
    FROM ({{number_cells}})
    WHERE is_training AND training_mean IS NOT NULL
    GROUP BY feature
)
