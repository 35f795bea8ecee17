-- The shipped boxes of the normal schedule, once for every date by which they were delivered.
SELECT *
FROM ({{all_dates}}) JOIN menu_order_boxes ON delivery_date <= as_of_date
WHERE status = 'shipped' AND delivery_schedule_type = 'normal'
