SELECT as_of_date, internal_user_id, max(nth_delivery) AS n_boxes_delivered
FROM ({{weekly_dates}}) JOIN menu_order_boxes ON delivery_date <= as_of_date
WHERE status = 'shipped'
GROUP BY ALL
