WITH active AS (
    SELECT DISTINCT as_of_date, internal_user_id
    FROM ({{latest_changes}})
    WHERE subscription_status_change_event != 'cancelation'
),
facts AS (
    SELECT
        as_of_date,
        internal_user_id,
        timezone('America/New_York', timezone('UTC', source_created_at))::DATE AS join_date,
        -- Every as-of date is a Sunday, and so is the join date less its day of the week.
        ((as_of_date - (join_date - dayofweek(join_date)::INT)) // 7)::BIGINT
            AS weeks_since_activation,
        ends_with(email, '@mealco.example') AS company_email,
        (
            SELECT max(nth_delivery) FROM menu_order_boxes AS box
            WHERE box.internal_user_id = active.internal_user_id
                AND status = 'shipped' AND delivery_date <= as_of_date
        ) AS n_boxes_delivered,
        coalesce(len(list_filter(discounts, lambda held:
            held.category IN ('corporate', 'employee') AND held.created_at::DATE <= as_of_date
        )), 0) > 0 AS is_staff
    FROM active JOIN user_accounts USING (internal_user_id)
)
SELECT *, coalesce(NOT (company_email OR is_staff OR n_boxes_delivered IS NULL), false) AS eligible
FROM facts
