WITH scores AS (
    SELECT algorithm_id, applicant_id, application_year, predicted_invite
    FROM past_predictions
    WHERE split_name = 'current' AND NOT isnan(predicted_invite)
)
SELECT *, (predicted_invite > cutoff)::INT AS flagged
FROM scores
JOIN (
    SELECT algorithm_id, list_reverse_sort(list(predicted_invite))[count(*) // 10 + 1] AS cutoff
    FROM scores
    GROUP BY algorithm_id
) USING (algorithm_id)
