-- Each customer's latest status changes on each date, ties included.
SELECT as_of_date, changes.* EXCLUDE (loaded_at)
FROM ({{all_dates}})
JOIN subscription_events AS changes ON subscription_changed_at::DATE <= as_of_date
QUALIFY rank() OVER (
    PARTITION BY as_of_date, internal_user_id ORDER BY subscription_changed_at DESC) = 1
