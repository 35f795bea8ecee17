-- The train and test rows with a known outcome and all probabilities, and their likeliest class.
SELECT *, CASE greatest(predicted_hold, predicted_invite, predicted_reject)
    WHEN predicted_hold THEN 'hold' WHEN predicted_invite THEN 'invite' ELSE 'reject'
END AS likeliest
FROM past_predictions
WHERE split_name IN ('train', 'test')
    AND outcome IN ('hold', 'invite', 'reject')
    AND NOT (isnan(predicted_hold) OR isnan(predicted_invite) OR isnan(predicted_reject))
