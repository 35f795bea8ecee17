SELECT as_of_date, internal_user_id FROM ({{snapshot_candidates}})
INTERSECT
SELECT as_of_date, internal_user_id FROM ({{latest_changes}}) WHERE change_type != 2
