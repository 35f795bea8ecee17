-- The built-in eligibility rule in Spark SQL, as a starting point for a rule of one's own.
-- Both logs are reduced to one row per customer before they are joined.
SELECT
    internal_user_id,
    -- Day 3 of the epoch was a Sunday.
    floor((unix_date(:end_date) - 3) / 7) - floor((unix_date(join_date) - 3) / 7)
        AS weeks_since_activation,
    n_boxes_delivered
FROM (
    SELECT *, date(convert_timezone('UTC', 'America/New_York', source_created_at)) AS join_date
    FROM user_accounts
)
JOIN (
    SELECT internal_user_id, max(nth_delivery) AS n_boxes_delivered
    FROM menu_order_boxes
    WHERE status = 'shipped' AND delivery_date <= :end_date AND nth_delivery IS NOT NULL
    GROUP BY internal_user_id
) USING (internal_user_id)
JOIN (
    SELECT internal_user_id
    FROM subscription_events
    WHERE date(subscription_changed_at) <= :end_date
    GROUP BY internal_user_id
    HAVING max(subscription_changed_at) = max(subscription_changed_at)
        FILTER (WHERE subscription_status_change_event <> 'cancelation')
) USING (internal_user_id)
WHERE NOT endswith(email, '@mealco.example')
    AND exists(discounts, held ->
        held.category IN ('corporate', 'employee') AND date(held.created_at) <= :end_date
    ) IS NOT TRUE
