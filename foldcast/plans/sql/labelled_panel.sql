SELECT *
FROM (SELECT * RENAME (as_of_date AS input_date) FROM ({{weekly_snapshots}}))
JOIN ({{churn_labels}}) USING (input_date, internal_user_id)
WHERE input_date >= DATE '2017-12-24'
