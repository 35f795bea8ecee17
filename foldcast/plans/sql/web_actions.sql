SELECT
    as_of_date,
    user_id AS internal_user_id,
    count(*) FILTER (event_name = 'Skipped Box') AS num_skips_on_website,
    count(*) FILTER (event_name = 'Unskipped Box') AS num_unskips_on_website,
    count(*) FILTER (event_name = 'Box Recipes Changed') AS num_recipe_changes_on_website
FROM (
    SELECT DISTINCT as_of_date, user_id, event_name, client_timestamp
    FROM ({{tracked_events}})
    WHERE feed = 'web_track_events' AND user_id IS NOT NULL
)
GROUP BY ALL
HAVING num_skips_on_website + num_unskips_on_website + num_recipe_changes_on_website > 0
