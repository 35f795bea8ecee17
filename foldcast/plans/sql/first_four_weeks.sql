WITH slots AS (
    SELECT
        as_of_date, internal_user_id, min(delivery_date - dayofweek(delivery_date)::INT) AS sunday
    FROM ({{regular_boxes}})
    GROUP BY as_of_date, internal_user_id, delivery_schedule_name
),
numbered AS (
    SELECT *, (sunday - min(sunday) OVER (PARTITION BY as_of_date, internal_user_id)) // 7 AS week
    FROM slots
)
SELECT
    as_of_date,
    internal_user_id,
    count(*) FILTER (week <= 3) AS num_boxes_first_4_weeks,
    count(*) FILTER (week = 3) AS ordered_week_4
FROM numbered
GROUP BY ALL
