SELECT DISTINCT as_of_date, internal_user_id, subscription_changed_at AS last_changed_at
FROM ({{status_as_of}})
WHERE subscription_status_change_event != 'cancelation'
