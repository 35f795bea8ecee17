SELECT algorithm_id, due.* EXCLUDE (is_training, outcome, algorithm_id)
FROM (
    SELECT *, unnest((SELECT list(DISTINCT algorithm_id) FROM past_predictions)) AS algorithm_id
    FROM ({{applications}})
    WHERE NOT is_training
) AS due
ANTI JOIN (SELECT * FROM past_predictions WHERE split_name = 'current')
    USING (algorithm_id, applicant_id, application_year)
