SELECT
    as_of_date,
    internal_user_id,
    string_agg('"' || tag.slug || '"', ', ' ORDER BY tag.tag_id NULLS LAST, tag.slug)
        AS all_dislikes
FROM ({{weekly_dates}})
JOIN (SELECT internal_user_id, unnest(no_interests) AS tag FROM user_accounts)
    ON tag.updated_at::DATE <= as_of_date
WHERE tag.slug IS NOT NULL
GROUP BY ALL
