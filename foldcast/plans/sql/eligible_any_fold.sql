SELECT DISTINCT internal_user_id FROM ({{eligible_by_fold}})
