SELECT
    as_of_date,
    internal_user_id,
    min(delivery_date) AS first_delivery_date,
    min(menu_order_placed)::DATE AS first_order_billed_date,
    max(delivery_date) AS most_recent_delivery_date
FROM ({{regular_boxes}})
WHERE as_of_date IN ({{weekly_dates}})
GROUP BY ALL
