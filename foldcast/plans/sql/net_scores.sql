SELECT
    algorithm_id,
    applicant_id,
    application_year,
    round_even((invite - reject) * 100, 0) / 100 AS score,
    round_even((invite - (1 - invite)) * 100, 0) / 100 AS binary_score
FROM (
    SELECT
        *,
        IF(isnan(predicted_invite), NULL, predicted_invite) AS invite,
        IF(isnan(predicted_reject), NULL, predicted_reject) AS reject
    FROM past_predictions
    WHERE split_name = 'current'
)
