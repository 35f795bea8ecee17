SELECT
    as_of_date,
    user_id AS internal_user_id,
    count(DISTINCT age) AS num_days_using_website,
    min(age) AS num_days_since_last_web_visit
FROM ({{tracked_events}})
WHERE feed = 'web_page_visits' AND user_id IS NOT NULL
GROUP BY ALL
