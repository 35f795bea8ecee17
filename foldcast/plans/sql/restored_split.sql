SELECT
    algorithm_id, split_name, applicant_id, application_year, matrix.outcome,
    predicted_hold, predicted_invite, predicted_reject,
    matrix.* EXCLUDE (applicant_id, application_year, outcome)
FROM past_predictions JOIN ({{training_matrix}}) AS matrix USING (applicant_id, application_year)
WHERE split_name IN ('train', 'test')
