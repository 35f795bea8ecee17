SELECT as_of_date AS fold_end_date, internal_user_id, weeks_since_activation, n_boxes_delivered
FROM ({{eligibility_facts}})
WHERE eligible AND as_of_date IN ({{fold_ends}})
