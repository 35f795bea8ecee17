-- A row for each shipped box and each support ticket of the input window.
SELECT
    internal_user_id,
    1 AS n_shipped,
    datediff(:end_date, delivery_date) AS days_since_box,
    NULL AS n_tickets
FROM menu_order_boxes
WHERE status = 'shipped' AND delivery_date BETWEEN :start_date AND :end_date
UNION ALL
SELECT internal_user_id, NULL, NULL, 1
FROM service_logs
WHERE date(logged_at) BETWEEN :start_date AND :end_date
