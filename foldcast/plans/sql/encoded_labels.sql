SELECT
    applicant_id,
    application_year,
    outcome,
    class_index,
    list_transform(
        IF(n_classes > 2, range(n_classes), [1]), lambda place: (place = class_index)::INT
    ) AS indicators,
    outcome AS decoded
FROM (
    SELECT
        *,
        (dense_rank() OVER (ORDER BY outcome) - 1)::INT AS class_index,
        count(DISTINCT outcome) OVER () AS n_classes
    FROM ({{training_matrix}})
)
