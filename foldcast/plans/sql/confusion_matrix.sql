SELECT
    algorithm_id,
    split_name,
    true_class,
    predicted_class,
    count(*) FILTER (outcome = true_class AND likeliest = predicted_class) AS n_rows,
    n_rows / nullif(count(*) FILTER (outcome = true_class), 0) AS share_of_true
FROM (
    SELECT *, unnest(['hold', 'invite', 'reject']) AS predicted_class
    FROM (SELECT *, unnest(['hold', 'invite', 'reject']) AS true_class FROM ({{classified_scores}}))
)
GROUP BY algorithm_id, split_name, true_class, predicted_class
