SELECT
    as_of_date,
    external_user_id,
    count(*) FILTER (meaning = 'android change') AS num_recipe_changes_on_android,
    count(*) FILTER (meaning = 'android skip') AS num_skips_on_android,
    count(*) FILTER (meaning = 'android unskip') AS num_unskips_on_android,
    count(*) FILTER (meaning = 'ios change') AS num_recipe_changes_on_ios,
    count(*) FILTER (meaning = 'ios skip') AS num_skips_on_ios,
    count(*) FILTER (meaning = 'ios unskip') AS num_unskips_on_ios
FROM (
    SELECT DISTINCT as_of_date, external_user_id, meaning, client_timestamp
    FROM ({{tracked_events}}) JOIN ({{app_action_names}}) USING (feed, event_name)
    WHERE external_user_id IS NOT NULL
)
GROUP BY ALL
