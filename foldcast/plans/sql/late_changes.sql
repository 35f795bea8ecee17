-- Each snapshot in two editions: from the rows loaded by its date, and from all rows.
WITH editions AS (SELECT unnest([false, true]) AS refreshed),
members AS (
    SELECT DISTINCT refreshed, as_of_date, internal_user_id
    FROM ({{snapshot_candidates}})
    JOIN subscription_events USING (internal_user_id)
    JOIN editions ON refreshed OR loaded_at::DATE <= as_of_date
    WHERE subscription_changed_at::DATE <= as_of_date AND as_of_date IN ({{weekly_dates}})
    QUALIFY change_type != 2 AND 1 = rank() OVER (
        PARTITION BY refreshed, as_of_date, internal_user_id ORDER BY subscription_changed_at DESC)
),
sent AS (
    SELECT DISTINCT ON (refreshed, as_of_date, internal_user_id) *
    FROM ({{preference_updates}}) JOIN editions ON refreshed OR loaded_at::DATE <= as_of_date
    ORDER BY updated_at DESC, all_dislikes DESC NULLS LAST
),
apps AS (
    SELECT refreshed, as_of_date, external_user_id AS external_id, [
        count(DISTINCT age) FILTER (feed = 'android_views'),
        coalesce(min(age) FILTER (feed = 'android_views'), 0),
        count(DISTINCT client_timestamp) FILTER (meaning = 'android change'),
        count(DISTINCT client_timestamp) FILTER (meaning = 'android skip'),
        count(DISTINCT client_timestamp) FILTER (meaning = 'android unskip'),
        count(DISTINCT client_timestamp) FILTER (meaning = 'ios change'),
        count(DISTINCT client_timestamp) FILTER (meaning = 'ios skip'),
        count(DISTINCT client_timestamp) FILTER (meaning = 'ios unskip')
    ] AS counts
    FROM ({{tracked_events}})
    LEFT JOIN ({{app_action_names}}) USING (feed, event_name)
    JOIN editions ON refreshed OR loaded_at::DATE <= as_of_date
    GROUP BY refreshed, as_of_date, external_user_id
),
described AS (
    SELECT refreshed, as_of_date, internal_user_id, list_concat(
        list_transform(
            ['beef', 'fish', 'lamb', 'pork', 'poultry', 'shellfish', 'vegetarian'],
            lambda tag: contains(
                coalesce(sent.all_dislikes, kept.all_dislikes, ''), '"' || tag || '"')::BIGINT),
        coalesce(counts, [0, 0, 0, 0, 0, 0, 0, 0])
    ) AS features
    FROM members
    JOIN user_accounts USING (internal_user_id)
    LEFT JOIN sent USING (refreshed, as_of_date, internal_user_id)
    LEFT JOIN ({{stored_preferences}}) AS kept USING (as_of_date, internal_user_id)
    LEFT JOIN apps USING (refreshed, as_of_date, external_id)
),
paired AS (
    SELECT
        as_of_date,
        internal_user_id,
        any_value(features) FILTER (NOT refreshed) AS earlier,
        any_value(features) FILTER (refreshed) AS later
    FROM described
    GROUP BY ALL
)
SELECT
    as_of_date,
    internal_user_id,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    CASE WHEN change_kind = 'changed'
        THEN len(list_filter(range(1, 16), lambda place: earlier[place] != later[place]))::INT
    END AS n_changed_features
FROM paired
WHERE earlier IS DISTINCT FROM later
