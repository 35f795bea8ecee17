WITH eligible AS (
    SELECT fold_end_date AS as_of_date, * EXCLUDE (fold_end_date) FROM ({{eligible_by_fold}})
    UNION ALL
    SELECT DATE '2018-01-28', * FROM ({{eligible_population}})
),
shipped AS (
    SELECT as_of_date, internal_user_id,
        count(*) FILTER (delivery_date <= as_of_date) AS n_shipped,
        min(as_of_date - delivery_date) FILTER (delivery_date <= as_of_date) AS days_since_box,
        bool_or(delivery_date > as_of_date) AS ordered
    FROM eligible
    JOIN menu_order_boxes USING (internal_user_id)
    WHERE status = 'shipped' AND delivery_date BETWEEN as_of_date - 56 AND as_of_date + 7
    GROUP BY as_of_date, internal_user_id
),
tickets AS (
    SELECT as_of_date, internal_user_id, count(*) AS n_tickets
    FROM eligible
    JOIN service_logs USING (internal_user_id)
    WHERE logged_at::DATE BETWEEN as_of_date - 56 AND as_of_date
    GROUP BY as_of_date, internal_user_id
),
staying AS (SELECT as_of_date - 7 AS as_of_date, internal_user_id, true AS stays FROM eligible)
SELECT
    target,
    as_of_date,
    internal_user_id,
    weeks_since_activation,
    n_boxes_delivered,
    coalesce(n_shipped, 0) AS n_shipped,
    days_since_box,
    coalesce(n_tickets, 0) AS n_tickets,
    CASE as_of_date WHEN '2018-01-28' THEN 'current' WHEN '2018-01-21' THEN 'test' ELSE 'train' END
        AS split_name,
    CASE
        WHEN split_name = 'current' THEN NULL
        WHEN target = 'canceled' THEN stays IS NULL
        ELSE coalesce(ordered, false)
    END AS outcome
FROM (SELECT *, unnest(['canceled', 'ordered']) AS target FROM eligible)
LEFT JOIN shipped USING (as_of_date, internal_user_id)
LEFT JOIN tickets USING (as_of_date, internal_user_id)
LEFT JOIN staying USING (as_of_date, internal_user_id)
