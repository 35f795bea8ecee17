WITH members AS ({{snapshot_members}})
SELECT
    horizon_days,
    as_of_date AS input_date,
    internal_user_id,
    NOT EXISTS (
        SELECT 1 FROM members AS later
        WHERE later.internal_user_id = members.internal_user_id
            AND later.as_of_date = members.as_of_date + horizon_days
    ) AS canceled
FROM members
JOIN (VALUES (7), (14), (28)) AS horizons(horizon_days)
    ON as_of_date + horizon_days <= DATE '2018-01-28'
