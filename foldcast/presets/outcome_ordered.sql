-- The customers who get a box after the input window and by the outcome date.
SELECT internal_user_id
FROM menu_order_boxes
WHERE status = 'shipped' AND delivery_date > :end_date AND delivery_date <= :outcome_date
