SELECT DISTINCT ON (as_of_date, internal_user_id)
    as_of_date, internal_user_id, card.card_type AS card_type
FROM ({{weekly_dates}})
JOIN (SELECT internal_user_id, unnest(payment_profiles) AS card FROM user_accounts)
    ON card.updated_at::DATE <= as_of_date
WHERE card.card_type IS NOT NULL
ORDER BY card.updated_at DESC, card.card_type DESC
