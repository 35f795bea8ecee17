SELECT
    as_of_date,
    internal_user_id,
    count(*) FILTER (recent AND shipped) AS num_deliveries_month,
    count(*) FILTER (recent AND status = 'canceled') AS num_canceled_orders_month,
    count(DISTINCT shipping_address_line_1 || shipping_zip_code) FILTER (recent AND shipped)
        AS num_addresses_delivered_month,
    coalesce(sum(gov) FILTER (recent AND shipped), 0)::DECIMAL(28, 2) AS total_gov_month,
    coalesce(avg(gov) FILTER (recent AND shipped), 0) AS avg_gov_month,
    coalesce(sum(dessert_plates) FILTER (recent AND shipped), 0)::BIGINT
        AS total_dessert_plates_month
FROM ({{counted_boxes}})
GROUP BY ALL
