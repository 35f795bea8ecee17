-- The rank-sum form of the AUC, with tied scores sharing their mean rank.
WITH contests AS (
    SELECT
        *,
        unnest(['hold', 'invite', 'reject']) AS class_name,
        unnest([predicted_hold, predicted_invite, predicted_reject]) AS score
    FROM past_predictions
    WHERE split_name = 'test' AND outcome IS NOT NULL
        AND NOT (isnan(predicted_hold) OR isnan(predicted_invite) OR isnan(predicted_reject))
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM contests
    WINDOW rising AS (PARTITION BY algorithm_id, application_year, class_name ORDER BY score)
),
by_class AS (
    SELECT
        algorithm_id,
        application_year,
        class_name,
        count(*) FILTER (outcome = class_name) AS n_positive,
        count(*) FILTER (outcome != class_name) AS n_negative,
        (avg(mean_rank) FILTER (outcome = class_name) - (n_positive + 1) / 2)
            / nullif(n_negative, 0) AS auc
    FROM ranked
    GROUP BY algorithm_id, application_year, class_name
)
SELECT *, IF(count(auc) OVER classes = 3, avg(auc) OVER classes, NULL) AS macro_auc
FROM by_class
WINDOW classes AS (PARTITION BY algorithm_id, application_year)
