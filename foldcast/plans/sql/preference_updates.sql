-- The preference updates, once for every date by which they had happened.
SELECT
    as_of_date,
    user_id AS internal_user_id,
    client_timestamp AS updated_at,
    CASE WHEN json_valid(properties) THEN properties ->> '$.new_dislikes' END AS all_dislikes,
    loaded_at
FROM ({{weekly_dates}}) JOIN tracking_events ON client_timestamp::DATE <= as_of_date
WHERE feed = 'web_track_events' AND event_name = 'Taste Preferences Updated' AND user_id IS NOT NULL
