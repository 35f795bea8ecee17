SELECT DISTINCT as_of_date, internal_user_id
FROM ({{weekly_dates}})
JOIN (SELECT internal_user_id, unnest(discounts) AS held FROM user_accounts)
    ON held.created_at::DATE <= as_of_date
WHERE held.category IN ('corporate', 'employee')
