SELECT
    as_of_date,
    internal_user_id,
    contains(listed, '"beef"') AS dislikes_beef,
    contains(listed, '"fish"') AS dislikes_fish,
    contains(listed, '"lamb"') AS dislikes_lamb,
    contains(listed, '"pork"') AS dislikes_pork,
    contains(listed, '"poultry"') AS dislikes_poultry,
    contains(listed, '"shellfish"') AS dislikes_shellfish,
    contains(listed, '"vegetarian"') AS dislikes_vegetarian
FROM (
    SELECT
        as_of_date, internal_user_id, coalesce(sent.all_dislikes, kept.all_dislikes, '') AS listed
    FROM ({{event_preferences}}) AS sent
    FULL JOIN ({{stored_preferences}}) AS kept USING (as_of_date, internal_user_id)
)
