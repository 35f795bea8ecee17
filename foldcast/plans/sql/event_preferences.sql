SELECT DISTINCT ON (as_of_date, internal_user_id) * EXCLUDE (loaded_at)
FROM ({{preference_updates}})
ORDER BY updated_at DESC, all_dislikes DESC NULLS LAST
