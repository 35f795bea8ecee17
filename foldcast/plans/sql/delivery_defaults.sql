WITH usual AS (
    SELECT
        as_of_date,
        internal_user_id,
        max(delivery_date) FILTER (NOT has_overridden_delivery_date) AS usual_date,
        first(shipping_address_id ORDER BY delivery_date DESC, shipping_address_id DESC NULLS LAST)
            FILTER (NOT has_overridden_shipping_address AND delivery_date IS NOT NULL) AS address_id
    FROM ({{weekly_dates}}) JOIN menu_order_boxes ON locked_at::DATE <= as_of_date
    GROUP BY ALL
),
housed AS (
    SELECT usual.*, list_filter(addresses, lambda entry: entry.id = address_id)[1] AS home
    FROM usual LEFT JOIN user_accounts USING (internal_user_id)
)
SELECT
    as_of_date, internal_user_id, rpad(dayname(usual_date), 9, ' ') AS preferred_delivery_day,
    home.city AS city, home.state AS state, home.zip_code AS zip_code
FROM housed
