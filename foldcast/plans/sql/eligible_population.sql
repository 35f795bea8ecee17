SELECT internal_user_id, weeks_since_activation, n_boxes_delivered
FROM ({{eligibility_facts}})
WHERE eligible AND as_of_date = DATE '2018-01-28'
