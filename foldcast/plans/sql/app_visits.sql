SELECT
    as_of_date,
    external_user_id,
    count(DISTINCT age) FILTER (feed = 'app_screen_views') AS num_days_using_ios,
    min(age) FILTER (feed = 'app_screen_views') AS num_days_since_last_ios_visit,
    count(DISTINCT age) FILTER (feed = 'android_views') AS num_days_using_android,
    min(age) FILTER (feed = 'android_views') AS num_days_since_last_android_visit
FROM ({{tracked_events}})
WHERE feed IN ('app_screen_views', 'android_views') AND external_user_id IS NOT NULL
GROUP BY ALL
