SELECT
    ((DATE '2018-01-21' - fold_end_date) // 7)::INT AS fold,
    fold_end_date + 7 AS outcome_date,
    fold_end_date - 56 AS input_start,
    fold_end_date AS input_end,
    count(internal_user_id) AS n_boxes,
    count(DISTINCT internal_user_id) AS n_customers
FROM ({{fold_ends}})
LEFT JOIN (SELECT * FROM menu_order_boxes WHERE status = 'shipped')
    ON delivery_date BETWEEN fold_end_date - 56 AND fold_end_date
GROUP BY fold_end_date
