-- The boxes on the first date of their slot, once for every date by which they were delivered.
SELECT *, status = 'shipped' AS shipped, as_of_date - delivery_date <= 28 AS recent
FROM ({{weekly_dates}})
JOIN (
    SELECT * FROM menu_order_boxes
    WHERE delivery_schedule_name IS NOT NULL AND status IS NOT NULL
    QUALIFY delivery_date = min(delivery_date) FILTER (delivery_schedule_type = 'normal')
        OVER (PARTITION BY internal_user_id, delivery_schedule_name, status)
) ON delivery_date BETWEEN DATE '2017-01-01' AND as_of_date
