WITH segments AS (
    SELECT
        input_date, first_hit_utm_medium, num_boxes_first_4_weeks,
        count(*) AS n_customers, count(*) FILTER (canceled) AS n_canceled
    FROM ({{churn_labels}})
    JOIN user_accounts USING (internal_user_id)
    JOIN (SELECT *, as_of_date AS input_date FROM ({{first_four_weeks}}))
        USING (internal_user_id, input_date)
    GROUP BY ALL
)
SELECT
    *,
    n_canceled / n_customers AS churn_rate,
    n_canceled / nullif(sum(n_canceled) OVER (PARTITION BY input_date), 0) AS share_of_cancellations
FROM segments
