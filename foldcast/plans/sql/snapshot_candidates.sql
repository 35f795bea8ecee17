-- The accounts that belong in a date's snapshot if their subscription is active then.
SELECT as_of_date, internal_user_id
FROM ({{all_dates}})
JOIN user_accounts AS account ON source_created_at <= as_of_date::TIMESTAMP
WHERE NOT ends_with(email, '@mealco.example')
    AND coalesce(len(list_filter(discounts, lambda held:
        held.category = 'employee' AND held.created_at::DATE <= as_of_date)), 0) = 0
    AND EXISTS (
        SELECT 1 FROM menu_order_boxes AS box
        WHERE box.internal_user_id = account.internal_user_id AND delivery_date <= as_of_date
            AND status = 'shipped' AND delivery_schedule_type = 'normal')
