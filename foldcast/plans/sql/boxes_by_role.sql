SELECT
    fold_end_date,
    internal_user_id,
    sum(gov)::DECIMAL(28, 2) AS sum_gov,
    sum(dessert_plates)::BIGINT AS sum_dessert_plates,
    avg(transit_time) AS avg_transit_time,
    max(nth_delivery) AS max_nth_delivery,
    min(delivery_date) AS min_delivery_date,
    bool_or(has_overridden_shipping_address) AS any_has_overridden_shipping_address,
    bool_and(has_overridden_delivery_date) AS all_has_overridden_delivery_date
FROM ({{fold_ends}})
JOIN menu_order_boxes ON delivery_date BETWEEN fold_end_date - 56 AND fold_end_date
GROUP BY ALL
