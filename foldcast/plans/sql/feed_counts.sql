WITH tracked AS ({{tracked_events}}),
owned AS (
    SELECT as_of_date, internal_user_id, feed, age
    FROM tracked JOIN user_accounts ON user_id = internal_user_id
    UNION ALL
    SELECT as_of_date, internal_user_id, feed, age
    FROM tracked JOIN user_accounts ON external_user_id = external_id
    WHERE user_id IS NULL
)
SELECT
    as_of_date,
    internal_user_id,
    count(*) FILTER (feed = 'web_page_visits') AS web_page_visits_total,
    count(*) FILTER (feed = 'web_page_visits' AND age <= 28) AS web_page_visits_month,
    count(*) FILTER (feed = 'web_page_visits' AND age <= 7) AS web_page_visits_week,
    count(*) FILTER (feed = 'web_track_events') AS web_track_events_total,
    count(*) FILTER (feed = 'web_track_events' AND age <= 28) AS web_track_events_month,
    count(*) FILTER (feed = 'web_track_events' AND age <= 7) AS web_track_events_week,
    count(*) FILTER (feed = 'app_screen_views') AS app_screen_views_total,
    count(*) FILTER (feed = 'app_screen_views' AND age <= 28) AS app_screen_views_month,
    count(*) FILTER (feed = 'app_screen_views' AND age <= 7) AS app_screen_views_week,
    count(*) FILTER (feed = 'app_track_events') AS app_track_events_total,
    count(*) FILTER (feed = 'app_track_events' AND age <= 28) AS app_track_events_month,
    count(*) FILTER (feed = 'app_track_events' AND age <= 7) AS app_track_events_week,
    count(*) FILTER (feed = 'android_views') AS android_views_total,
    count(*) FILTER (feed = 'android_views' AND age <= 28) AS android_views_month,
    count(*) FILTER (feed = 'android_views' AND age <= 7) AS android_views_week,
    count(*) FILTER (feed = 'android_events') AS android_events_total,
    count(*) FILTER (feed = 'android_events' AND age <= 28) AS android_events_month,
    count(*) FILTER (feed = 'android_events' AND age <= 7) AS android_events_week
FROM owned
GROUP BY ALL
HAVING web_page_visits_total + web_track_events_total + app_screen_views_total
    + app_track_events_total + android_views_total + android_events_total > 0
