-- The customers who are no longer eligible on the outcome date.
SELECT internal_user_id FROM eligible WHERE as_of_date = :end_date
EXCEPT
SELECT internal_user_id FROM eligible WHERE as_of_date = :outcome_date
