SELECT
    as_of_date,
    internal_user_id,
    nullif(count(*) FILTER (shipped), 0) AS num_deliveries,
    count(*) FILTER (status = 'canceled') AS num_canceled_orders,
    count(DISTINCT shipping_address_line_1 || shipping_zip_code) FILTER (shipped)
        AS num_addresses_delivered,
    avg(transit_time) FILTER (shipped) AS avg_transit_time,
    (sum(gov) FILTER (shipped))::DECIMAL(28, 2) AS total_gov,
    avg(gov) FILTER (shipped) AS avg_gov,
    (sum(subscription_plates) FILTER (shipped))::BIGINT AS total_subscription_plates,
    (sum(dessert_plates) FILTER (shipped))::BIGINT AS total_dessert_plates,
    avg(subscription_plates) FILTER (shipped) AS avg_plates_per_box,
    count(*) FILTER (shipped AND num_2_portion_main_plates > 0) AS num_2_serving_boxes,
    count(*) FILTER (shipped AND num_3_portion_main_plates > 0) AS num_3_serving_boxes,
    count(*) FILTER (shipped AND num_4_portion_main_plates > 0) AS num_4_serving_boxes
FROM ({{counted_boxes}})
GROUP BY ALL
