SELECT DISTINCT ON (internal_user_id, delivery_schedule_name, status)
    DATE '2018-01-28' AS as_of_date, internal_user_id, delivery_schedule_name, status, delivery_date
FROM menu_order_boxes
WHERE delivery_schedule_type = 'normal' AND delivery_date <= DATE '2018-01-28'
ORDER BY delivery_date
