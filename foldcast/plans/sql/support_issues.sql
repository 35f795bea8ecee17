WITH pairs AS (
    SELECT
        as_of_date,
        internal_user_id,
        internal_menu_order_id,
        as_of_date - logged_at::DATE AS age,
        -- The categories of the lookup, in the order of the output columns.
        list_position([
            'Delivery issue (did not receive)',
            'Delivery issue (received late)',
            'Box damaged in transit',
            'Change/Skip box',
            'Site usage/Product help',
            'Payment error/credit/refund',
            'Food safety',
            'Nutrition/dietary/ingredient inquiry',
            'Spoiled/Compromised ingredient',
            'Missing/Wrong ingredient',
            'Missing/Wrong meal',
            'Culinary issue: Confusion',
            'Poor/Inadequate value',
            'Culinary issue: taste'
        ], issue_feature) AS category
    FROM ({{weekly_dates}})
    JOIN service_logs AS ticket ON logged_at::DATE BETWEEN DATE '2017-01-01' AND as_of_date
    JOIN issue_groups ON issue_groups.reported_issue = lower(ticket.reported_issue)
    WHERE internal_user_id IS NOT NULL
)
SELECT
    as_of_date,
    internal_user_id,
    count(DISTINCT internal_menu_order_id) AS boxes_with_issues_lifetime,
    count(*) FILTER (category = 1) AS delivery_not_received_lifetime,
    count(*) FILTER (category = 2) AS delivery_late_lifetime,
    count(*) FILTER (category = 3) AS box_damaged_lifetime,
    count(*) FILTER (category = 4) AS box_changes_lifetime,
    count(*) FILTER (category = 5) AS product_help_lifetime,
    count(*) FILTER (category = 6) AS payment_error_lifetime,
    count(*) FILTER (category = 7) AS food_safety_lifetime,
    count(*) FILTER (category = 8) AS nutrition_ingredient_lifetime,
    count(*) FILTER (category = 9) AS spoiled_ingredient_lifetime,
    count(*) FILTER (category = 10) AS missing_ingredient_lifetime,
    count(*) FILTER (category = 11) AS missing_meal_lifetime,
    count(*) FILTER (category = 12) AS culinary_confusion_lifetime,
    count(*) FILTER (category = 13) AS poor_value_lifetime,
    count(*) FILTER (category = 14) AS culinary_taste_lifetime,
    count(DISTINCT internal_menu_order_id) FILTER (age <= 28) AS boxes_with_issues_month,
    count(*) FILTER (category = 1 AND age <= 28) AS delivery_not_received_month,
    count(*) FILTER (category = 2 AND age <= 28) AS delivery_late_month,
    count(*) FILTER (category = 3 AND age <= 28) AS box_damaged_month,
    count(*) FILTER (category = 4 AND age <= 28) AS box_changes_month,
    count(*) FILTER (category = 5 AND age <= 28) AS product_help_month,
    count(*) FILTER (category = 6 AND age <= 28) AS payment_error_month,
    count(*) FILTER (category = 7 AND age <= 28) AS food_safety_month,
    count(*) FILTER (category = 8 AND age <= 28) AS nutrition_ingredient_month,
    count(*) FILTER (category = 9 AND age <= 28) AS spoiled_ingredient_month,
    count(*) FILTER (category = 10 AND age <= 28) AS missing_ingredient_month,
    count(*) FILTER (category = 11 AND age <= 28) AS missing_meal_month,
    count(*) FILTER (category = 12 AND age <= 28) AS culinary_confusion_month,
    count(*) FILTER (category = 13 AND age <= 28) AS poor_value_month,
    count(*) FILTER (category = 14 AND age <= 28) AS culinary_taste_month,
    count(DISTINCT internal_menu_order_id) FILTER (age <= 7) AS boxes_with_issues_week,
    count(*) FILTER (category = 1 AND age <= 7) AS delivery_not_received_week,
    count(*) FILTER (category = 2 AND age <= 7) AS delivery_late_week,
    count(*) FILTER (category = 3 AND age <= 7) AS box_damaged_week,
    count(*) FILTER (category = 4 AND age <= 7) AS box_changes_week,
    count(*) FILTER (category = 5 AND age <= 7) AS product_help_week,
    count(*) FILTER (category = 6 AND age <= 7) AS payment_error_week,
    count(*) FILTER (category = 7 AND age <= 7) AS food_safety_week,
    count(*) FILTER (category = 8 AND age <= 7) AS nutrition_ingredient_week,
    count(*) FILTER (category = 9 AND age <= 7) AS spoiled_ingredient_week,
    count(*) FILTER (category = 10 AND age <= 7) AS missing_ingredient_week,
    count(*) FILTER (category = 11 AND age <= 7) AS missing_meal_week,
    count(*) FILTER (category = 12 AND age <= 7) AS culinary_confusion_week,
    count(*) FILTER (category = 13 AND age <= 7) AS poor_value_week,
    count(*) FILTER (category = 14 AND age <= 7) AS culinary_taste_week
FROM pairs
GROUP BY ALL
