-- The invite score of each decided test row, and whether it was invited.
SELECT algorithm_id, predicted_invite AS score, outcome = 'invite' AS invited
FROM past_predictions
WHERE split_name = 'test' AND outcome IS NOT NULL AND NOT isnan(predicted_invite)
